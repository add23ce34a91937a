"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

from darkstore.sources.tables import TABLE_NAMES


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("d", Decimal(v))
    return (type(v).__name__, v)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(df, folder: str, sql: str):
    """Return a list of differences between the Spark rows and the SQL rows (empty if equal)."""
    cols, expected = duckdb_rows(folder, sql)
    got_df = df.select(*cols)
    got = [tuple(r) for r in got_df.collect()]
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    problems = []
    if len(g) != len(e):
        problems.append(f"row count {len(g)} != {len(e)}")
    for a, b in zip(g, e):
        if a != b:
            problems.append(f"spark {a} != sql {b}")
            if len(problems) > 5:
                break
    return problems
