"""Jobs checked on small rows built here (all values are made up for the tests)."""

import datetime as dt
import itertools
import math
import os
import re
import statistics
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from darkstore import jobs
from darkstore.operators import baskets, delivery, regions
from darkstore.plans import refresh
from darkstore.sources import ingest
from darkstore.sources.tables import TABLE_NAMES, read_table, schema_of, table_path
from tests.conftest import data_root


@pytest.mark.parametrize("block_size", [1024, 3, 2])
def test_frequently_bought_together_matches_brute_force(spark, block_size):
    # Made-up baskets: a staple product (1) in most orders, repeated lines, one large basket.
    # A small block size sends the larger baskets through the block-split join.
    lines = []
    for order in range(1, 61):
        products = [1] + [2 + order % 4] + ([7, 8, 9, 10, 11] if order % 10 == 0 else [])
        products += list(range(20, 40)) if order == 30 else []
        for n, product in enumerate(products + [1], start=1):
            lines.append((order, n, product, 1, Decimal("10.00"), Decimal("0")))
    df = spark.createDataFrame(lines, "order_id bigint, line_no int, product_id bigint, quantity int, "
                                      "unit_price decimal(12,2), discount_rate decimal(5,4)")
    got = {(r.product_a, r.product_b): r for r in baskets.frequently_bought_together(df, min_orders=5, block_size=block_size).collect()}
    sets = {}
    for order, _, product, *_ in lines:
        sets.setdefault(order, set()).add(product)
    n = len(sets)
    single = Counter(p for s in sets.values() for p in s)
    pairs = Counter(pair for s in sets.values() for pair in itertools.combinations(sorted(s), 2))
    expected = {k: v for k, v in pairs.items() if v >= 5}
    assert set(got) == set(expected)
    for (a, b), together in expected.items():
        row = got[(a, b)]
        assert row.orders_together == together
        assert row.support == pytest.approx(together / n)
        assert row.confidence_a_to_b == pytest.approx(together / single[a])
        assert row.confidence_b_to_a == pytest.approx(together / single[b])
        assert row.lift == pytest.approx((together / n) / ((single[a] / n) * (single[b] / n)))


def _write(folder, name, table):
    pq.write_table(table, table_path(folder, name))


def test_ingest_quarantines_each_rule_and_reruns_cleanly(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    small = os.path.join(data_root(), "sf0.001")
    for name in TABLE_NAMES:
        if name not in ("order_items", "feedback"):
            pq.write_table(pq.read_table(table_path(small, name)), table_path(str(src), name))
    # Made-up lines: one good, one with quantity 0, one with a null product, one exact repeat of the good one.
    _write(str(src), "order_items", pa.table({
        "order_id": pa.array([1, 2, 3, 1], pa.int64()), "line_no": pa.array([1, 1, 1, 1], pa.int32()),
        "product_id": pa.array([5, 5, None, 5], pa.int64()), "quantity": pa.array([2, 0, 1, 2], pa.int32()),
        "unit_price": pa.array([Decimal("1.00")] * 4, pa.decimal128(12, 2)),
        "discount_rate": pa.array([Decimal("0")] * 4, pa.decimal128(5, 4))}))
    # Made-up reviews with the rating stored as text: '4' reads, 'x' cannot be read as an integer, '9' is out of range.
    _write(str(src), "feedback", pa.table({
        "feedback_id": pa.array([1, 2, 3], pa.int64()), "order_id": pa.array([1, 2, 3], pa.int64()),
        "customer_id": pa.array([1, 2, 3], pa.int64()), "rating": pa.array(["4", "x", "9"]),
        "sentiment": pa.array(["Positive", "Neutral", "Negative"]),
        "feedback_category": pa.array(["Delivery"] * 3),
        "feedback_date": pa.array([dt.datetime(2024, 1, 1)] * 3, pa.timestamp("us"))}))
    out = str(tmp_path / "out")
    for _ in range(2):
        report = {r.table_name: r for r in ingest.ingest_raw_tables(spark, str(src), out).collect()}
    assert set(report) == set(TABLE_NAMES)
    for r in report.values():
        assert r.rows_read == r.rows_valid + r.rows_quarantined
    assert (report["order_items"].rows_valid, report["order_items"].rows_quarantined) == (2, 2)
    assert (report["feedback"].rows_valid, report["feedback"].rows_quarantined) == (1, 2)
    rules = {r.feedback_id: r.failed_rule for r in spark.read.parquet(os.path.join(out, "quarantine", "feedback")).collect()}
    assert rules == {2: "bad_type_rating", 3: "rating_out_of_range"}
    valid = spark.read.parquet(os.path.join(out, "valid", "feedback"))
    assert dict(valid.dtypes)["rating"] == "int"
    assert spark.read.parquet(os.path.join(out, "valid", "order_items")).count() == 2


def test_ingest_gives_the_same_tables_one_feed_at_a_time_or_side_by_side(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    outs = {n: str(tmp_path / f"out{n}") for n in (1, 4)}
    reports = {n: sorted(map(tuple, ingest.ingest_raw_tables(spark, folder, out, concurrent_jobs=n).collect()))
               for n, out in outs.items()}
    assert reports[1] == reports[4]
    for kind in ("valid", "quarantine"):
        for name in TABLE_NAMES:
            a, b = (spark.read.parquet(os.path.join(outs[n], kind, name)) for n in (1, 4))
            assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    with pytest.raises(ValueError):
        ingest.ingest_raw_tables(spark, folder, str(tmp_path / "none"), concurrent_jobs=0)


def test_order_fact_has_one_row_per_current_order(spark):
    folder = os.path.join(data_root(), "odd")
    fact = jobs.order_fact_build(spark, folder)
    assert fact.count() == fact.select("order_id").distinct().count()
    assert fact.count() == read_table(spark, folder, "shop_orders").select("order_id").distinct().count()


def test_ingest_keeps_values_that_cannot_be_converted(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up reviews whose ratings were stored as numbers with a fraction.
    _write(folder, "feedback", pa.table({
        "feedback_id": pa.array([1, 2], pa.int64()), "order_id": pa.array([1, 2], pa.int64()), "rating": pa.array([4.0, 4.7])}))
    report = ingest.ingest_raw_tables(spark, folder, str(tmp_path / "out"), names=("feedback",)).first()
    assert (report.rows_valid, report.rows_quarantined) == (1, 1)
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine" / "feedback")).first()
    assert (bad.feedback_id, bad.failed_rule, bad.raw_rating) == (2, "bad_type_rating", "4.7")


def test_ingest_reads_files_that_store_a_column_with_different_types(spark, tmp_path):
    folder = tmp_path / "raw feeds" / "feedback.parquet"
    folder.mkdir(parents=True)
    # Made-up reviews whose ratings were stored as numbers, then as text, then not at all.
    for number, rating in enumerate((pa.array([5, 9], pa.int32()), pa.array(["4", "good"]), pa.array(["3", None]), pa.array([2, 1], pa.int32()), None)):
        ids = pa.array([2 * number, 2 * number + 1], pa.int64())
        pq.write_table(pa.table({"feedback_id": ids, "order_id": ids} | ({} if rating is None else {"rating": rating})), folder / f"{number}.parquet")
    report = ingest.ingest_raw_tables(spark, str(folder.parent), str(tmp_path / "out"), names=("feedback",)).first()
    assert tuple(report) == ("feedback", 10, 8, 2)
    valid = spark.read.parquet(str(tmp_path / "out" / "valid" / "feedback"))
    assert {(r.feedback_id, r.rating) for r in valid.collect()} == {(0, 5), (2, 4), (4, 3), (5, None), (6, 2), (7, 1), (8, None), (9, None)}
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine" / "feedback"))
    assert {(r.feedback_id, r.failed_rule, r.raw_rating) for r in bad.collect()} == {(1, "rating_out_of_range", None), (3, "bad_type_rating", "good")}


def test_every_customer_has_a_churn_probability(spark):
    folder = os.path.join(data_root(), "sf0.001")
    found = jobs.churn_prediction(spark, folder).collect()
    known = {r.customer_id for r in read_table(spark, folder, "customers").collect()}
    assert {r.customer_id for r in found} == known and len(found) == len(known)
    never = [r.churn_probability for r in found if not r.frequency]
    assert never and min(never) > sum(r.churn_probability for r in found) / len(found)


def test_area_spellings_are_compared_by_unicode_rules(spark):
    names = ["Große Straße", "GROSSE STRASSE", "Οδός", "ΟΔΌΣ", "Pune\u00a0", "pune", "Delhi"]
    customers = spark.createDataFrame([(i, "n", "s", a, "z") for i, a in enumerate(names)], schema_of("customers"))
    found = {r.canonical_area: r.variants for r in regions.area_name_variants(customers).collect()}
    assert found == {"grosse strasse": 2, "οδόσ": 2, "pune": 2}


def test_door_minutes_of_wrong_years_do_not_overflow(spark):
    day = dt.datetime(2024, 1, 1, 12)
    orders = spark.createDataFrame([(i, 1, day, Decimal("1.00"), "Card", day) for i in range(60)], schema_of("shop_orders"))
    late = spark.createDataFrame([(i, 1, day, dt.datetime(9999, 1, 1), 5, "On Time") for i in range(60)], schema_of("deliveries"))
    customers = spark.createDataFrame([(1, "n", "s", "a", "z")], schema_of("customers"))
    row = delivery.fulfillment_efficiency(late, orders, customers).first()
    assert row.avg_order_to_door_minutes == (dt.datetime(9999, 1, 1) - day).total_seconds() / 60


def test_a_failed_refresh_leaves_the_published_datasets(spark, tmp_path, monkeypatch):
    tables, out = {"shop_orders": read_table(spark, os.path.join(data_root(), "sf0.001"), "shop_orders")}, str(tmp_path)
    good = {"page": {"one": lambda: spark.range(3)}}
    monkeypatch.setattr(refresh, "report_pages", lambda *_: good)
    refresh.dashboard_refresh(spark, tables, out)
    before = refresh.published_datasets(spark, out).collect()
    monkeypatch.setattr(refresh, "report_pages", lambda *_: {"page": {**good["page"], "two": lambda: 1 / 0}})
    with pytest.raises(ZeroDivisionError):
        refresh.dashboard_refresh(spark, tables, out)
    assert refresh.published_datasets(spark, out).collect() == before
    assert spark.read.parquet(before[0].path).count() == 3


def test_tasks_of_the_pair_count_follow_its_pairs_and_lines(spark, monkeypatch):
    lines = spark.range(600).selectExpr("id div 6 as order_id", "id % 6 as product_id")  # 100 baskets of 15 pairs
    few = baskets.frequently_bought_together(lines)
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 50)
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 20)
    many = baskets.frequently_bought_together(lines)
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(product_a#\d+L, product_b#\d+L, 30\)", plan) and re.search(r"hashpartitioning\(order_id#\d+L, product_id#\d+L, 30\)", plan)
    assert sorted(few.collect()) == sorted(many.collect()) and few.count() == 15


def test_kmeans_clusters_cover_all_ordering_customers(spark):
    folder = os.path.join(data_root(), "sf0.001")
    seg = jobs.customer_kmeans_segments(spark, folder)
    orders = read_table(spark, folder, "shop_orders")
    assert seg.count() == orders.where("customer_id is not null").select("customer_id").distinct().count()
    # Clusters are apart: variance of log spend and recency is mostly between them, not within.
    rows = [(r.cluster, math.log1p(float(r.monetary)), float(r.recency_days)) for r in seg.collect()]
    assert {r[0] for r in rows} == {0, 1, 2, 3}
    for value in (1, 2):
        of = {c: [r[value] for r in rows if r[0] == c] for c in range(4)}
        within = sum(statistics.pvariance(v) * len(v) for v in of.values()) / len(rows)
        assert within < 0.5 * statistics.pvariance([r[value] for r in rows])


def test_reconcile_flags_each_case(spark):
    from darkstore.operators.checks import reconcile
    # Made-up report rows against made-up computed rows, with a null key on both sides.
    actual = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 3.0), ("c", None)], "k string, v double")
    expected = spark.createDataFrame([("a", 1.0), ("b", 2.5), (None, 3.0), ("d", 4.0), ("c", None)],
                                     "k string, v double")
    got = {r.k: r.status for r in reconcile(actual, expected, ["k"], ["v"], tolerance=0.1).collect()}
    assert got == {"a": "match", "b": "mismatch", None: "match", "c": "match", "d": "missing_actual"}


def test_streaming_monthly_sales_reconciles_with_batch(spark, tmp_path):
    from darkstore.operators import sales
    from darkstore.operators.checks import reconcile
    from darkstore.streaming import feeds
    folder = os.path.join(data_root(), "odd")
    live = feeds.streaming_monthly_sales(spark, table_path(folder, "shop_orders"), str(tmp_path / "out"))
    batch = sales.monthly_sales(read_table(spark, folder, "shop_orders"))
    result = reconcile(live, batch, ["month"], ["total_orders", "revenue", "avg_order_value"])
    assert {r.status for r in result.collect()} == {"match"}
