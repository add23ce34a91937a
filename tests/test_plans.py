"""Physical plans stay on the scalable path: no cartesian or nested-loop joins, no row-at-a-time
Python, and scans read only the columns a job needs."""

import os
import re

import pytest

from darkstore import jobs
from tests.conftest import data_root

BATCH_JOBS = [
    "revenue_by_segment", "payment_method_share", "monthly_sales", "nth_highest_order_value", "executive_kpis",
    "month_over_month_growth", "sales_trend", "sales_seasonality", "payment_mix_by_month", "order_hour_heatmap",
    "top_customers", "repeat_vs_one_time", "at_risk_by_segment", "at_risk_customers", "unhappy_high_spenders",
    "segment_profile", "order_frequency", "new_vs_returning", "customer_lifetime_value", "cohort_retention",
    "customer_growth", "customer_360", "rfm_scores", "damage_by_category", "damage_by_month_of_year",
    "damage_by_store", "top_product_per_category", "category_revenue", "category_subcategory_sales",
    "best_worst_sellers", "best_worst_categories", "inventory_trend", "discount_impact", "category_contribution", "stock_sell_through",
    "basket_size_profile", "delivery_status_share", "worst_areas_by_delay", "best_areas_by_delay",
    "delivery_delay_profile", "partner_performance", "fulfillment_efficiency",
    "fulfillment_by_area_or_slot", "sentiment_by_delivery_status",
    "rating_by_delivery_status", "sentiment_by_feedback_category", "rating_by_segment", "top_areas_by_rating",
    "low_sample_ratings", "top_areas_by_revenue", "regional_performance", "regional_growth", "area_scorecard",
    "area_name_variants", "table_census", "null_profile", "duplicate_report", "referential_integrity",
    "delay_consistency", "damage_consistency", "join_fanout", "reconcile_orders_to_lines",
    "approx_distinct_customers_by_month", "approx_delay_quantiles", "approx_order_value_quantiles",
    "frequently_bought_together", "order_drill_through", "basket_pairs_by_category", "stock_low_points", "reorder_reminders",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_pair_joins_or_python(spark, name):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(getattr(jobs, name)(spark, folder))
    for operator in FORBIDDEN:
        assert operator not in plan, operator


def test_scan_reads_only_needed_columns(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(jobs.revenue_by_segment(spark, folder))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert sorted(schemas) == sorted(["order_id:bigint,customer_id:bigint,order_total:decimal(12,2)",
                                      "customer_id:bigint,customer_segment:string"])
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_current_orders_read_only_what_is_used(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(jobs.sales_trend(spark, folder))
    assert set(re.findall(r"ReadSchema: struct<([^>]*)>", plan)) == {
        "order_id:bigint,order_date:timestamp_ntz,order_total:decimal(12,2),updated_at:timestamp_ntz"}
