"""Relations that must hold between analyses, checked on the odd-row and mid-size tables."""

import os
from collections import Counter

import pytest

from darkstore import jobs
from darkstore.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("table folder missing")
    return path


def test_at_risk_customers_count_to_segments(spark, folder):
    per_segment = Counter(r.customer_segment for r in jobs.at_risk_customers(spark, folder).collect())
    expected = {r.customer_segment: r.at_risk_customers for r in jobs.at_risk_by_segment(spark, folder).collect()}
    assert dict(per_segment) == expected


def test_heatmap_orders_equal_kpi_orders(spark, folder):
    heat = sum(r.orders for r in jobs.order_hour_heatmap(spark, folder).collect())
    assert heat == jobs.executive_kpis(spark, folder).first().total_orders


def test_new_and_returning_add_up_to_monthly_customers(spark, folder):
    split = Counter()
    for r in jobs.new_vs_returning(spark, folder).collect():
        split[r.month] += r.customers
    active = {r.month: r.active_customers for r in jobs.customer_growth(spark, folder).collect()
              if r.active_customers > 0}
    assert dict(split) == active


def test_order_frequency_accounts_for_every_order(spark, folder):
    hist = jobs.order_frequency(spark, folder).collect()
    orders = (read_table(spark, folder, "shop_orders").where("customer_id is not null")
              .select("order_id").distinct().count())
    assert sum(r.order_count * r.num_customers for r in hist) == orders


def test_repeat_and_one_time_cover_all_customer_ids(spark, folder):
    total = sum(r.num_customers for r in jobs.repeat_vs_one_time(spark, folder).collect())
    assert total == read_table(spark, folder, "shop_orders").select("customer_id").distinct().count()


def test_category_rollup_sums(spark, folder):
    rows = jobs.category_subcategory_sales(spark, folder).collect()
    subs, cats = Counter(), {}
    for r in rows:
        if r.level == "sub_category":
            subs[r.category] += r.revenue
        elif r.level == "category":
            cats[r.category] = r.revenue
    total = [r.revenue for r in rows if r.level == "total"]
    assert dict(subs) == cats
    assert total == [sum(cats.values())]


def test_regional_zone_rows_sum_their_areas(spark, folder):
    rows = jobs.regional_performance(spark, folder).collect()
    areas, zones = Counter(), {}
    for r in rows:
        if r.level == "area":
            areas[r.zone] += r.orders
        elif r.level == "zone":
            zones[r.zone] = r.orders
    assert dict(areas) == zones


def test_delay_consistency_accounts_for_every_row(spark, folder):
    r = jobs.delay_consistency(spark, folder).first()
    assert r.rows_checked + r.rows_unchecked == read_table(spark, folder, "deliveries").count()


def test_ingest_accounts_for_every_row(spark, folder):
    for r in jobs.ingest_raw_tables(spark, folder).collect():
        assert r.rows_read == r.rows_valid + r.rows_quarantined


def test_upsert_stream_equals_batch_current_state(spark, folder):
    def key(rows):
        return sorted(map(tuple, rows), key=str)
    assert key(jobs.orders_stream_upsert(spark, folder).collect()) == \
        key(jobs.orders_current_state(spark, folder).collect())


def test_report_refresh_publishes_the_analyses(spark, folder):
    published = {(r.page, r.dataset): r.path for r in jobs.dashboard_refresh(spark, folder).collect()}
    assert len(published) == 35
    for page, name in (("overview", "executive_kpis"), ("customers", "cohort_retention"),
                       ("regions", "area_scorecard"), ("sales", "monthly_sales")):
        direct = getattr(jobs, name)(spark, folder)
        stored = spark.read.parquet(published[(page, name)]).select(*direct.columns)
        assert direct.exceptAll(stored).count() == 0 and stored.exceptAll(direct).count() == 0, name
        assert stored.count() == direct.count()


def test_analysis_run_publishes_every_core_analysis(spark, folder):
    report = jobs.sql_analysis_run(spark, folder).collect()
    assert len(report) == 21
    for r in report:
        direct = getattr(jobs, r.analysis)(spark, folder)
        stored = spark.read.parquet(r.path).select(*direct.columns)
        assert r.rows == direct.count(), r.analysis
        assert direct.exceptAll(stored).count() == 0 and stored.exceptAll(direct).count() == 0, r.analysis
