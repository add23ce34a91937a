"""The star schema, and laws and edge cases of the analyses of causes. All rows built here are made up."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from darkstore import jobs
from darkstore.operators import customers, delivery, feedback, sales
from darkstore.plans.star import DIMENSIONS, build_star_schema
from darkstore.sources.tables import load_tables, read_table, schema_of
from tests.conftest import data_root

NOON = dt.datetime(2024, 1, 1, 12)


def _orders(spark, rows):
    """Rows of (order_id, customer_id, minutes after noon)."""
    return spark.createDataFrame([(o, c, NOON + dt.timedelta(minutes=m), Decimal("10.00"), "Card", NOON) for o, c, m in rows],
                                 schema_of("shop_orders"))


def _deliveries(spark, rows):
    """Rows of (order_id, minutes after noon or None, status)."""
    return spark.createDataFrame([(o, 1, NOON, None if m is None else NOON + dt.timedelta(minutes=m), None if m is None else m, s)
                                  for o, m, s in rows], schema_of("deliveries"))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_reference_finds_one_member_and_a_rerun_replaces(spark, tmp_path, name):
    tables = load_tables(spark, os.path.join(data_root(), name))
    first = {n: t.count() for n, t in build_star_schema(tables, str(tmp_path)).items()}
    star = build_star_schema(tables, str(tmp_path))
    assert {n: t.count() for n, t in star.items()} == first and len(first) == 8
    for fact in (n for n in star if n.startswith("fact_")):
        for dimension in DIMENSIONS:
            key = f"{dimension}_key"
            if key in star[fact].columns:
                assert star[fact].where(F.col(key).isNull()).isEmpty()
                assert star[fact].join(star[f"dim_{dimension}"], key).count() == first[fact]
    known = star["fact_orders"].join(star["dim_customer"].select("customer_key", F.col("customer_id").alias("found")), "customer_key")
    assert known.where("found is not null and found != customer_id").isEmpty()


def test_orders_under_way_are_counted_across_hours_and_midnight(spark):
    minutes = [(1, 10, 0, 700), (2, 10, 0, 1), (3, 10, 1, 2), (4, 10, 715, 730), (5, 10, 719, 2000), (6, 10, 725, 726), (7, 11, 300, 301),
               (8, None, 5, 6), (9, 99, 5, 7), (10, 10, 50, 50), (11, 10, 50, None)]
    orders = _orders(spark, [(o, c, a) for o, c, a, _ in minutes])
    deliveries = _deliveries(spark, [(o, b, "On Time") for o, _, _, b in minutes])
    known = spark.createDataFrame([(10, "n", "s", "a", "North"), (11, "n", "s", "a", "South")], schema_of("customers"))
    found = {(r.zone, r.order_day.day): (r.orders, r.peak_active, r.peak_time) for r in delivery.peak_active_orders(orders, deliveries, known).collect()}

    def at(minute):
        return NOON + dt.timedelta(minutes=minute)

    assert found == {("North", 1): (5, 2, at(0)), ("North", 2): (1, 3, at(725)), ("South", 1): (1, 1, at(300)), (None, 1): (2, 2, at(5))}


def test_correlations_ignore_a_shift_of_all_delays(spark):
    folder = os.path.join(data_root(), "sf0.001")
    deliveries, reviews = read_table(spark, folder, "deliveries"), read_table(spark, folder, "feedback")
    shifted = deliveries.withColumn("delivery_time_minutes", (F.col("delivery_time_minutes") + 100_000).cast("int"))
    rows = [sorted(map(tuple, feedback.delay_rating_correlation(d, reviews).collect()), key=str) for d in (deliveries, shifted)]
    assert rows[0] == rows[1] and len(rows[0]) > 3
    same = deliveries.withColumn("delivery_time_minutes", F.lit(5))
    assert {(r.pearson, r.spearman) for r in feedback.delay_rating_correlation(same, reviews).collect()} == {(None, None)}


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_revenue_parts_and_corrections_add_up(spark, name):
    folder = os.path.join(data_root(), name)
    for r in jobs.revenue_drivers(spark, folder).collect():
        assert abs(r.revenue_change - r.from_customers - r.from_frequency - r.from_order_value) <= Decimal("0.015")
    months = jobs.order_corrections(spark, folder).collect()
    assert months and all(r.current_revenue == r.first_revenue - r.lowered_by + r.raised_by for r in months)


def test_a_month_after_a_gap_has_no_drivers(spark):
    orders = _orders(spark, [(1, 1, 0), (2, 1, 31 * 1440), (3, 2, 31 * 1440), (4, 1, 130 * 1440)])
    assert [tuple(r) for r in sales.revenue_drivers(orders).collect()] == [("2024-02", 10, 10, 0, 0)]


def test_first_orders_with_ties_and_last_days(spark):
    day = 1440
    orders = _orders(spark, [(2, 1, 0), (1, 1, 0), (3, 2, 0), (4, 2, 90 * day), (5, 3, 0), (6, 3, 90 * day + 1), (7, 4, 10 * day), (8, 5, 10 * day + 1),
                             (9, 6, 100 * day), (10, None, 0)])
    deliveries = _deliveries(spark, [(1, 5, " on time"), (2, 5, "Late"), (3, 5, "Slightly Delayed"), (7, None, None)])
    reviews = spark.createDataFrame([(1, 3, 2, 1, "Negative", "Delivery", NOON), (2, 3, 2, 5, "Positive", "Delivery", NOON),
                                     (3, 5, 3, None, None, None, NOON)], schema_of("feedback"))
    found = customers.first_order_experience(orders, deliveries, reviews).collect()
    # Customer 1's first order is the one with the lower id; 2 came back on the last day that counts, 3 after it; 5 and 6 are too new.
    assert Counter((r.delivery, r.review, r.customers, r.returned) for r in found) == Counter(
        [("on time", "none", 1, 1), ("late", "negative", 1, 1), ("unknown", "other", 1, 0), ("unknown", "none", 1, 0)])
