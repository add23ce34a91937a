"""darkstore: quick-commerce sales, customer, delivery and inventory analytics on Spark.

Every analysis is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst can prune columns, push filters into the Parquet scan,
pick join strategies at run time (AQE) and keep the work in whole-stage codegen.

Layout:

* ``sources``    - table schemas, loading, validated ingestion.
* ``functions``  - shared column expressions: exact rounding, current-state orders.
* ``operators``  - the analyses, one module per business area.
* ``plans``      - jobs that build and publish several datasets at once.
* ``streaming``  - Structured Streaming jobs over the raw feeds.
* ``jobs``       - one ``(spark, folder)`` entry point per analysis.
"""

__version__ = "0.1.0"
