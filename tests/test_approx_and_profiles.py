"""Approximate statistics against exact brute force, and the table profiles against pandas."""

import math
import os

import pandas as pd
import pytest

from darkstore import jobs
from darkstore.sources.tables import TABLE_NAMES, table_path
from tests.conftest import data_root


def _pdf(folder, name):
    return pd.read_parquet(table_path(folder, name))


def _within_rank_band(values, got, q):
    """``got`` is a value of ``values`` whose rank is within 1% of the exact rank for ``q``."""
    s = sorted(values)
    n = len(s)
    lo = min(max(math.ceil((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return s[lo - 1] <= got <= s[hi - 1] and got in set(s)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("table folder missing")
    return path


def test_approx_distinct_customers_within_five_percent(spark, folder):
    orders = _pdf(folder, "shop_orders")
    orders["month"] = orders["order_date"].dt.strftime("%Y-%m")
    exact = orders.groupby("month").agg(orders=("order_id", "size"), customers=("customer_id", "nunique"))
    got = {r["month"]: r for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for month, row in exact.iterrows():
        assert got[month]["orders"] == row["orders"]
        assert abs(got[month]["approx_customers"] - row["customers"]) <= 0.05 * row["customers"]


def test_approx_delay_quantiles_rank_band(spark, folder):
    d = _pdf(folder, "deliveries").drop_duplicates()
    d = d[d["delivery_time_minutes"].notna()]
    got = {r["delivery_status"]: r for r in jobs.approx_delay_quantiles(spark, folder).collect()}
    groups = {k: g for k, g in d.groupby("delivery_status", dropna=False)}
    assert len(got) == len(groups)
    for status, g in groups.items():
        key = None if (isinstance(status, float) and math.isnan(status)) else status
        row = got[key]
        values = [int(v) for v in g["delivery_time_minutes"]]
        assert row["deliveries"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank_band(values, row[col], q), (status, col)


def test_approx_order_value_quantiles_rank_band(spark, folder):
    o = _pdf(folder, "shop_orders").drop_duplicates()
    o = o[o["updated_at"] == o.groupby("order_id")["updated_at"].transform("max")]
    o["month"] = o["order_date"].dt.strftime("%Y-%m")
    got = {r["month"]: r for r in jobs.approx_order_value_quantiles(spark, folder).collect()}
    for month, g in o.groupby("month"):
        values = list(g["order_total"])
        assert got[month]["orders"] == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            assert _within_rank_band(values, got[month][col], q), (month, col)


def test_null_profile_matches_pandas(spark, folder):
    got = {(r["table_name"], r["column_name"]): r for r in jobs.null_profile(spark, folder).collect()}
    expected = 0
    for name in TABLE_NAMES:
        pdf = _pdf(folder, name)
        for col in pdf.columns:
            expected += 1
            row = got[(name, col)]
            assert row["row_count"] == len(pdf)
            assert row["null_count"] == int(pdf[col].isna().sum())
    assert len(got) == expected


def test_duplicate_report_matches_pandas(spark, folder):
    keys = {"customers": ["customer_id"], "products": ["product_id"], "shop_orders": ["order_id"],
            "order_items": ["order_id", "line_no"], "deliveries": ["order_id"], "feedback": ["feedback_id"],
            "inventory": ["product_id", "store_id", "date"]}
    got = {r["table_name"]: r for r in jobs.duplicate_report(spark, folder).collect()}
    for name, key in keys.items():
        pdf = _pdf(folder, name).astype(object).where(lambda x: x.notna(), "<null>")
        distinct = pdf.drop_duplicates()
        per_key = distinct.groupby(key, dropna=False).size()
        row = got[name]
        assert row["rows"] == len(pdf)
        assert row["distinct_rows"] == len(distinct)
        assert row["repeated_rows"] == len(pdf) - len(distinct)
        assert row["key_values"] == len(per_key)
        assert row["conflicting_keys"] == int((per_key >= 2).sum())
