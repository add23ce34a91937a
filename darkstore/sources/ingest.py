"""Validated ingestion of the seven raw feeds.

Each file is read with its declared schema; no values are sampled to guess
types. A column stored with another physical type than declared is read as
stored and converted with ``try_cast``, so a value that cannot be read as its
type becomes a rule failure instead of failing the job. Files of one feed may store a column
with different types; they are read in groups of equal types. Each row gets the first
rule it breaks (``failed_rule``) or none; valid rows go unchanged to one typed
table per source, bad rows with their rule to a quarantine table per source, where
converted columns also keep their stored value as text (``raw_<column>``).
Outputs are written with ``overwrite``, so a rerun replaces them.

Each source is scanned twice (once per output), never collected; the report
counts are read back from the written tables, whose row counts Parquet keeps
in its footers.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from darkstore.sources.tables import TABLE_NAMES, schema_of, table_path

# Columns that identify a row of each table and must not be null.
IDENTIFYING_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id", "order_date", "updated_at"),
    "order_items": ("order_id", "line_no", "product_id"),
    "deliveries": ("order_id",),
    "feedback": ("feedback_id", "order_id"),
    "inventory": ("product_id", "store_id", "date"),
}


def _value_rules(name: str) -> list[tuple[str, Column]]:
    """Rules on values beyond types and nulls, as (rule name, column true when broken)."""
    c = F.col
    rules = {
        "order_items": [("quantity_below_1", c("quantity") < 1)],
        "feedback": [("rating_out_of_range", (c("rating") < 1) | (c("rating") > 5))],
        "inventory": [("negative_stock_received", c("stock_received") < 0),
                      ("negative_damaged_stock", c("damaged_stock") < 0)],
    }
    return rules.get(name, [])


def _files_by_types(spark: SparkSession, paths: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """The stored schema of ``paths`` if their types agree, else that of parts of their files with agreeing types.

    Spark reads the footers in parallel. Files are halved until their types agree, so a feed
    whose types changed once takes a few steps, however many files it has.
    """
    try:
        return [(spark.read.option("mergeSchema", True).parquet(*paths).schema, paths)]
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    files = sorted(unquote(f) for f in spark.read.schema("_none int").parquet(*paths).inputFiles())
    half = len(files) // 2
    found: dict[tuple, tuple[T.StructType, list[str]]] = {}
    for schema, part in _files_by_types(spark, files[:half]) + _files_by_types(spark, files[half:]):
        types = tuple(sorted((f.name, f.dataType.simpleString()) for f in schema.fields))
        found.setdefault(types, (schema, []))[1].extend(part)
    return list(found.values())


def read_declared(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Read one feed as its declared schema, with a type rule per column stored as another type.

    Returns the typed DataFrame (plus a flag and the stored value, ``raw_<column>``, per
    converted column) and the type rules. Only the Parquet footers are read to learn the stored types.
    """
    parts = [_read_as_declared(spark, files, schema, name) for schema, files in _files_by_types(spark, [path])]
    typed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (df for df, _ in parts))
    return typed, [(f"bad_type_{c}", F.col(f"_bad_type_{c}")) for c in sorted({c for _, converted in parts for c in converted})]


def _read_as_declared(spark: SparkSession, paths: list[str], schema: T.StructType, name: str) -> tuple[DataFrame, list[str]]:
    """Files of one stored schema as the declared one, and the columns that had to be converted."""
    declared = schema_of(name)
    stored = {f.name: f.dataType for f in schema.fields}
    same = [f for f in declared.fields if stored.get(f.name) == f.dataType]
    if len(same) == len(declared.fields):
        return spark.read.schema(declared).parquet(*paths), []
    cols, converted_columns = [], []
    for f in declared.fields:
        if f.name not in stored:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif stored[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            converted = F.col(f.name).try_cast(f.dataType)
            cols.append(converted.alias(f.name))
            cols.append((F.col(f.name).isNotNull() & ~_same_value(F.col(f.name), converted, stored[f.name], f.dataType))
                        .alias(f"_bad_type_{f.name}"))
            cols.append(F.col(f.name).cast("string").alias(f"raw_{f.name}"))
            converted_columns.append(f.name)
    return spark.read.schema(schema).parquet(*paths).select(*cols), converted_columns


def _same_value(stored: Column, converted: Column, stored_type: T.DataType, declared: T.DataType) -> Column:
    """Whether a conversion kept the value: 4.7 is no integer, though it can be cast to one."""
    if isinstance(declared, T.NumericType):
        exact = "decimal(38,15)"
        same = stored.try_cast(exact) == converted.try_cast(exact)
    elif isinstance(stored_type, T.StringType):
        same = converted.isNotNull()
    else:
        same = converted.try_cast(stored_type) == stored
    return F.coalesce(same, F.lit(False))


def tag_rows(df: DataFrame, name: str, type_rules: list[tuple[str, Column]] = ()) -> DataFrame:
    """Add ``failed_rule``: the first rule the row breaks, null for a valid row."""
    rules = list(type_rules)
    rules += [(f"null_{col}", F.col(col).isNull()) for col in IDENTIFYING_COLUMNS[name]]
    rules += _value_rules(name)
    failed = F.lit(None).cast("string")
    for rule, broken in reversed(rules):
        failed = F.when(F.coalesce(broken, F.lit(False)), F.lit(rule)).otherwise(failed)
    return df.withColumn("failed_rule", failed)


def ingest_raw_tables(spark: SparkSession, folder: str, out_root: str,
                      names=TABLE_NAMES, concurrent_jobs: int = 4) -> DataFrame:
    """Validate every feed in ``folder``; write ``out_root/valid/<table>`` and
    ``out_root/quarantine/<table>``; return counts per table.

    The feeds are independent, so up to ``concurrent_jobs`` of them are validated
    at once, each from its own thread; a small feed then does not leave the
    executors idle while the next one waits.
    """
    if concurrent_jobs < 1:
        raise ValueError("concurrent_jobs must be at least 1")

    def ingest_one(name: str) -> tuple:
        typed, type_rules = read_declared(spark, table_path(folder, name), name)
        tagged = tag_rows(typed, name, type_rules)
        columns = [f.name for f in schema_of(name).fields]
        valid_path = os.path.join(out_root, "valid", name)
        bad_path = os.path.join(out_root, "quarantine", name)
        tagged.where(F.col("failed_rule").isNull()).select(*columns).write.mode("overwrite").parquet(valid_path)
        (tagged.where(F.col("failed_rule").isNotNull()).drop(*[c for c in tagged.columns if c.startswith("_bad_type_")])
         .write.mode("overwrite").parquet(bad_path))
        n_read = spark.read.schema(schema_of(name)).parquet(table_path(folder, name)).count()
        n_valid = spark.read.parquet(valid_path).count()
        n_bad = spark.read.parquet(bad_path).count()
        return name, n_read, n_valid, n_bad

    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        reports = list(pool.map(ingest_one, names))
    # One row per table: a handful of counts.
    return spark.createDataFrame(
        reports, "table_name string, rows_read bigint, rows_valid bigint, rows_quarantined bigint")
