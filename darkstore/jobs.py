"""One entry point per analysis: ``job(spark, folder) -> DataFrame``.

``folder`` holds the seven source tables as ``<name>.parquet``. Each job reads
only the tables it needs, with their declared schemas, and returns the lazy
result; column pruning and filter push-down reach the Parquet scans.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from darkstore.operators import (approx, baskets, checks, customers, delivery, feedback, models, products,
                                 regions, sales)
from darkstore.plans import facts, refresh, star
from darkstore.session import job_dir
from darkstore.sources import ingest
from darkstore.sources.tables import TABLE_NAMES, load_tables, read_table, table_path
from darkstore.streaming import feeds


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Version of the layout of the jobs' output folders (tables and stream checkpoints).
# A change of an output format bumps it, so no job resumes from a checkpoint or
# reads a table written in an older layout.
LAYOUT_VERSION = 4

# Optional session setting naming a run; jobs of different runs keep separate outputs.
RUN_SETTING = "spark.darkstore.run"


def _out(spark: SparkSession, name: str, folder: str) -> str:
    """The job's output folder in the shared folder, one per source folder.

    Running a job again on the same sources (and run name, if set) reuses the
    folder, so streaming jobs resume from their checkpoint and batch jobs
    replace their tables.
    """
    # A URL is complete as it is; only a plain path depends on the working directory.
    place = folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder)
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    parts = [job_dir(spark, name), f"layout-{LAYOUT_VERSION}"]
    run = spark.conf.get(RUN_SETTING, None)
    if run:
        parts.append(f"run-{run}")
    return os.path.join(*parts, digest)


# Sales

def revenue_by_segment(spark, folder):
    return sales.revenue_by_segment(_t(spark, folder, "shop_orders"), _t(spark, folder, "customers"))


def payment_method_share(spark, folder):
    return sales.payment_method_share(_t(spark, folder, "shop_orders"))


def monthly_sales(spark, folder):
    return sales.monthly_sales(_t(spark, folder, "shop_orders"))


def nth_highest_order_value(spark, folder):
    return sales.nth_highest_order_value(_t(spark, folder, "shop_orders"))


def executive_kpis(spark, folder):
    return sales.executive_kpis(_t(spark, folder, "shop_orders"))


def month_over_month_growth(spark, folder):
    return sales.month_over_month_growth(_t(spark, folder, "shop_orders"))


def sales_trend(spark, folder):
    return sales.sales_trend(_t(spark, folder, "shop_orders"))


def sales_seasonality(spark, folder):
    return sales.sales_seasonality(_t(spark, folder, "shop_orders"))


def payment_mix_by_month(spark, folder):
    return sales.payment_mix_by_month(_t(spark, folder, "shop_orders"))


def order_hour_heatmap(spark, folder):
    return sales.order_hour_heatmap(_t(spark, folder, "shop_orders"))


def revenue_drivers(spark, folder):
    return sales.revenue_drivers(_t(spark, folder, "shop_orders"))


def order_corrections(spark, folder):
    return sales.order_corrections(_t(spark, folder, "shop_orders"))


# Customers

def first_order_experience(spark, folder):
    return customers.first_order_experience(_t(spark, folder, "shop_orders"), _t(spark, folder, "deliveries"),
                                            _t(spark, folder, "feedback"))


def top_customers(spark, folder):
    return customers.top_customers(_t(spark, folder, "shop_orders"), _t(spark, folder, "customers"))


def repeat_vs_one_time(spark, folder):
    return customers.repeat_vs_one_time(_t(spark, folder, "shop_orders"))


def at_risk_by_segment(spark, folder):
    return customers.at_risk_by_segment(_t(spark, folder, "feedback"), _t(spark, folder, "deliveries"),
                                        _t(spark, folder, "customers"))


def at_risk_customers(spark, folder):
    return customers.at_risk_customers(_t(spark, folder, "feedback"), _t(spark, folder, "deliveries"),
                                       _t(spark, folder, "customers"))


def unhappy_high_spenders(spark, folder):
    return customers.unhappy_high_spenders(_t(spark, folder, "shop_orders"), _t(spark, folder, "feedback"),
                                           _t(spark, folder, "customers"))


def segment_profile(spark, folder):
    return customers.segment_profile(_t(spark, folder, "customers"), _t(spark, folder, "shop_orders"))


def order_frequency(spark, folder):
    return customers.order_frequency(_t(spark, folder, "shop_orders"))


def new_vs_returning(spark, folder):
    return customers.new_vs_returning(_t(spark, folder, "shop_orders"))


def customer_lifetime_value(spark, folder):
    return customers.customer_lifetime_value(_t(spark, folder, "shop_orders"), _t(spark, folder, "customers"))


def cohort_retention(spark, folder):
    return customers.cohort_retention(_t(spark, folder, "shop_orders"))


def customer_growth(spark, folder):
    return customers.customer_growth(_t(spark, folder, "shop_orders"))


def customer_360(spark, folder):
    return customers.customer_360(_t(spark, folder, "customers"), _t(spark, folder, "shop_orders"),
                                  _t(spark, folder, "deliveries"), _t(spark, folder, "feedback"))


def rfm_scores(spark, folder):
    return customers.rfm_scores(_t(spark, folder, "shop_orders"))


# Products and stock

def damage_by_category(spark, folder):
    return products.damage_by_category(_t(spark, folder, "inventory"), _t(spark, folder, "products"))


def damage_by_month_of_year(spark, folder):
    return products.damage_by_month_of_year(_t(spark, folder, "inventory"))


def top_product_per_category(spark, folder):
    return products.top_product_per_category(_t(spark, folder, "order_items"), _t(spark, folder, "products"))


def category_revenue(spark, folder):
    return products.category_revenue(_t(spark, folder, "order_items"), _t(spark, folder, "products"))


def category_subcategory_sales(spark, folder):
    return products.category_subcategory_sales(_t(spark, folder, "order_items"), _t(spark, folder, "products"))


def best_worst_categories(spark, folder):
    return products.best_worst_categories(_t(spark, folder, "order_items"), _t(spark, folder, "products"))


def best_worst_sellers(spark, folder):
    return products.best_worst_sellers(_t(spark, folder, "order_items"), _t(spark, folder, "products"))


def damage_by_store(spark, folder):
    return products.damage_by_store(_t(spark, folder, "inventory"))


def basket_size_profile(spark, folder):
    return products.basket_size_profile(_t(spark, folder, "order_items"), _t(spark, folder, "shop_orders"))


def inventory_trend(spark, folder):
    return products.inventory_trend(_t(spark, folder, "inventory"), _t(spark, folder, "products"))


def discount_impact(spark, folder):
    return products.discount_impact(_t(spark, folder, "order_items"))


def category_contribution(spark, folder):
    return products.category_contribution(_t(spark, folder, "order_items"), _t(spark, folder, "products"))


def stock_low_points(spark, folder):
    return products.stock_low_points(_t(spark, folder, "inventory"), _t(spark, folder, "order_items"),
                                     _t(spark, folder, "shop_orders"))


def reorder_reminders(spark, folder):
    return customers.reorder_reminders(_t(spark, folder, "shop_orders"), _t(spark, folder, "order_items"))


def stock_sell_through(spark, folder):
    return products.stock_sell_through(_t(spark, folder, "inventory"), _t(spark, folder, "order_items"),
                                       _t(spark, folder, "shop_orders"))


# Delivery

def delivery_status_share(spark, folder):
    return delivery.delivery_status_share(_t(spark, folder, "deliveries"))


def worst_areas_by_delay(spark, folder):
    return delivery.worst_areas_by_delay(_t(spark, folder, "deliveries"), _t(spark, folder, "shop_orders"),
                                         _t(spark, folder, "customers"))


def best_areas_by_delay(spark, folder):
    return delivery.best_areas_by_delay(_t(spark, folder, "deliveries"), _t(spark, folder, "shop_orders"),
                                        _t(spark, folder, "customers"))


def delivery_delay_profile(spark, folder):
    return delivery.delivery_delay_profile(_t(spark, folder, "deliveries"))


def partner_performance(spark, folder):
    return delivery.partner_performance(_t(spark, folder, "deliveries"))


def fulfillment_by_area_or_slot(spark, folder):
    return delivery.fulfillment_by_area_or_slot(_t(spark, folder, "deliveries"), _t(spark, folder, "shop_orders"),
                                                _t(spark, folder, "customers"))


def fulfillment_efficiency(spark, folder):
    return delivery.fulfillment_efficiency(_t(spark, folder, "deliveries"), _t(spark, folder, "shop_orders"),
                                           _t(spark, folder, "customers"))


# Feedback

def sentiment_by_delivery_status(spark, folder):
    return feedback.sentiment_by_delivery_status(_t(spark, folder, "feedback"), _t(spark, folder, "deliveries"))


def rating_by_delivery_status(spark, folder):
    return feedback.rating_by_delivery_status(_t(spark, folder, "deliveries"), _t(spark, folder, "feedback"))


def sentiment_by_feedback_category(spark, folder):
    return feedback.sentiment_by_feedback_category(_t(spark, folder, "feedback"))


def rating_by_segment(spark, folder):
    return feedback.rating_by_segment(_t(spark, folder, "feedback"), _t(spark, folder, "customers"))


def top_areas_by_rating(spark, folder):
    return feedback.top_areas_by_rating(_t(spark, folder, "feedback"), _t(spark, folder, "customers"))


def low_sample_ratings(spark, folder):
    return feedback.low_sample_ratings(_t(spark, folder, "feedback"), _t(spark, folder, "customers"))


# Regions

def top_areas_by_revenue(spark, folder):
    return regions.top_areas_by_revenue(_t(spark, folder, "shop_orders"), _t(spark, folder, "customers"))


def regional_performance(spark, folder):
    return regions.regional_performance(_t(spark, folder, "shop_orders"), _t(spark, folder, "customers"))


def regional_growth(spark, folder):
    return regions.regional_growth(_t(spark, folder, "shop_orders"), _t(spark, folder, "customers"))


def area_scorecard(spark, folder):
    return regions.area_scorecard(_t(spark, folder, "shop_orders"), _t(spark, folder, "customers"),
                                  _t(spark, folder, "deliveries"), _t(spark, folder, "feedback"))


def area_name_variants(spark, folder):
    return regions.area_name_variants(_t(spark, folder, "customers"))


# Checks

def table_census(spark, folder):
    return checks.table_census(load_tables(spark, folder, TABLE_NAMES))


def null_profile(spark, folder):
    return checks.null_profile(load_tables(spark, folder, TABLE_NAMES))


def duplicate_report(spark, folder):
    return checks.duplicate_report(load_tables(spark, folder, TABLE_NAMES))


def referential_integrity(spark, folder):
    return checks.referential_integrity(load_tables(spark, folder, TABLE_NAMES))


def delay_consistency(spark, folder):
    return checks.delay_consistency(_t(spark, folder, "deliveries"))


def damage_consistency(spark, folder):
    return checks.damage_consistency(_t(spark, folder, "inventory"), _t(spark, folder, "products"))


def join_fanout(spark, folder):
    return checks.join_fanout(_t(spark, folder, "shop_orders"), _t(spark, folder, "customers"), "customer_id")


def reconcile_orders_to_lines(spark, folder):
    return checks.reconcile_orders_to_lines(_t(spark, folder, "shop_orders"), _t(spark, folder, "order_items"))


# Bottlenecks and causes

def peak_active_orders(spark, folder):
    return delivery.peak_active_orders(_t(spark, folder, "shop_orders"), _t(spark, folder, "deliveries"),
                                       _t(spark, folder, "customers"))


def delay_rating_correlation(spark, folder):
    return feedback.delay_rating_correlation(_t(spark, folder, "deliveries"), _t(spark, folder, "feedback"))


# Approximate statistics

def approx_distinct_customers_by_month(spark, folder):
    return approx.approx_distinct_customers_by_month(_t(spark, folder, "shop_orders"))


def approx_delay_quantiles(spark, folder):
    return approx.approx_delay_quantiles(_t(spark, folder, "deliveries"))


def approx_order_value_quantiles(spark, folder):
    return approx.approx_order_value_quantiles(_t(spark, folder, "shop_orders"))


# Baskets

def frequently_bought_together(spark, folder):
    return baskets.frequently_bought_together(_t(spark, folder, "order_items"))


def basket_pairs_by_category(spark, folder):
    return baskets.basket_pairs_by_category(_t(spark, folder, "order_items"), _t(spark, folder, "products"))


# Ingestion and current state

def ingest_raw_tables(spark, folder):
    return ingest.ingest_raw_tables(spark, folder, _out(spark, "ingest_raw_tables", folder))


def orders_current_state(spark, folder):
    path = os.path.join(_out(spark, "orders_current_state", folder), "orders_current")
    return facts.write_table(facts.orders_current_state(_t(spark, folder, "shop_orders")), path)


def order_fact_build(spark, folder):
    fact = facts.order_fact(_t(spark, folder, "shop_orders"), _t(spark, folder, "customers"),
                            _t(spark, folder, "order_items"), _t(spark, folder, "deliveries"),
                            _t(spark, folder, "feedback"))
    return facts.write_table(fact, os.path.join(_out(spark, "order_fact_build", folder), "order_fact"))


def star_schema_build(spark, folder):
    return star.star_schema_build(spark, load_tables(spark, folder), _out(spark, "star_schema_build", folder))


def order_drill_through(spark, folder):
    return facts.order_drill_through(_t(spark, folder, "shop_orders"), _t(spark, folder, "order_items"),
                                     _t(spark, folder, "products"), _t(spark, folder, "customers"),
                                     _t(spark, folder, "deliveries"))


# Publishing

def dashboard_refresh(spark, folder):
    return refresh.dashboard_refresh(spark, load_tables(spark, folder), _out(spark, "dashboard_refresh", folder))


def sql_analysis_run(spark, folder):
    return refresh.sql_analysis_run(spark, load_tables(spark, folder), _out(spark, "sql_analysis_run", folder))


# Streaming

def orders_stream_upsert(spark, folder):
    return feeds.orders_stream_upsert(spark, table_path(folder, "shop_orders"),
                                      _out(spark, "orders_stream_upsert", folder))


def live_order_kpis(spark, folder):
    return feeds.live_order_kpis(spark, table_path(folder, "shop_orders"), _out(spark, "live_order_kpis", folder))


def live_order_tracking(spark, folder):
    return feeds.live_order_tracking(spark, table_path(folder, "shop_orders"), table_path(folder, "deliveries"),
                                     _out(spark, "live_order_tracking", folder))


def live_delivery_monitor(spark, folder):
    return feeds.live_delivery_monitor(spark, table_path(folder, "deliveries"),
                                       _out(spark, "live_delivery_monitor", folder))


def streaming_monthly_sales(spark, folder):
    return feeds.streaming_monthly_sales(spark, table_path(folder, "shop_orders"),
                                         _out(spark, "streaming_monthly_sales", folder))


def live_negative_review_rate(spark, folder):
    return feeds.live_negative_review_rate(spark, table_path(folder, "feedback"), _t(spark, folder, "customers"),
                                           _out(spark, "live_negative_review_rate", folder))


# Models

def customer_kmeans_segments(spark, folder):
    return models.customer_kmeans_segments(_t(spark, folder, "customers"), _t(spark, folder, "shop_orders"))


def churn_prediction(spark, folder):
    return models.churn_prediction(_t(spark, folder, "customers"), _t(spark, folder, "shop_orders"),
                                   _t(spark, folder, "deliveries"), _t(spark, folder, "feedback"))


def delay_causes(spark, folder):
    return models.delay_causes(_t(spark, folder, "deliveries"), _t(spark, folder, "shop_orders"), _t(spark, folder, "customers"))


def demand_forecast(spark, folder):
    return models.demand_forecast(_t(spark, folder, "order_items"), _t(spark, folder, "shop_orders"),
                                  _t(spark, folder, "products"))
