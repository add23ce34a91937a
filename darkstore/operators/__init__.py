"""The analyses, one module per business area.

Each function takes DataFrames with the declared schemas of
``darkstore.sources.tables`` and returns a lazy DataFrame. A ``NAME_SQL``
constant next to a function states the same result in plain SQL (DuckDB
dialect, over the raw tables under their own names); the tests compare the two.
"""
