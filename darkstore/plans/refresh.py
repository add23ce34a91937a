"""Jobs that recompute and publish many datasets in one run.

* ``dashboard_refresh`` - every dataset behind the six report pages, each
  written as its own table under ``out_root/versions/<version>/<page>/<dataset>``;
* ``sql_analysis_run`` - the twenty-one core analyses (revenue, delivery, review,
  stock and customer questions), each result set written under ``out_root/<name>``.

Each dataset is a lazy plan over the raw tables. A rerun replaces the published
copies: the refresh by switching to a new version, the analysis run by overwriting. The datasets are independent and
mostly small, so up to ``concurrent_jobs`` of them are written at once, each
from its own thread; Spark runs the jobs side by side and a small dataset no
longer leaves the rest of the executors idle. The analysis run reads the source
tables once per dataset; Spark prunes their columns per plan. The report refresh
first deals the tables with an order_id out by it, once for all datasets: what a
dataset does per order (the latest version, distinct lines, joins) then needs no
shuffle of its own. The returned report has one row
per dataset with its row count, read back from the written table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.operators import customers as cu
from darkstore.operators import delivery as de
from darkstore.operators import feedback as fe
from darkstore.operators import products as pr
from darkstore.operators import regions as re_
from darkstore.operators import sales as sa
from darkstore.plans import facts

Tables = dict[str, DataFrame]

# Rows of the largest table that a task of the report refresh gets at most, on average.
ROWS_PER_TASK = 500_000


def report_pages(t: Tables, current: DataFrame | None = None) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    """The datasets of each report page, as plans over the raw tables ``t``.

    Datasets defined on current orders read ``current`` when given (the order
    feed already collapsed to one row per order, e.g. a kept table); their
    own collapse to current orders then leaves it unchanged. Datasets defined on
    every stored order row read the raw feed.
    """
    o, c, i, p, d, f, inv = (t["shop_orders"], t["customers"], t["order_items"], t["products"],
                             t["deliveries"], t["feedback"], t["inventory"])
    cur = o if current is None else current
    return {
        "overview": {
            "executive_kpis": lambda: sa.executive_kpis(cur),
            "month_over_month_growth": lambda: sa.month_over_month_growth(cur),
            "payment_method_share": lambda: sa.payment_method_share(o),
            "delivery_status_share": lambda: de.delivery_status_share(d),
            "revenue_by_segment": lambda: sa.revenue_by_segment(o, c),
        },
        "sales": {
            "sales_trend": lambda: sa.sales_trend(cur),
            "monthly_sales": lambda: sa.monthly_sales(o),
            "sales_seasonality": lambda: sa.sales_seasonality(cur),
            "payment_mix_by_month": lambda: sa.payment_mix_by_month(cur),
            "order_hour_heatmap": lambda: sa.order_hour_heatmap(cur),
            "category_subcategory_sales": lambda: pr.category_subcategory_sales(i, p),
        },
        "customers": {
            "segment_profile": lambda: cu.segment_profile(c, cur),
            "order_frequency": lambda: cu.order_frequency(o),
            "new_vs_returning": lambda: cu.new_vs_returning(cur),
            "customer_lifetime_value": lambda: cu.customer_lifetime_value(cur, c),
            "cohort_retention": lambda: cu.cohort_retention(cur),
            "customer_growth": lambda: cu.customer_growth(cur),
            "top_customers": lambda: cu.top_customers(o, c),
        },
        "products": {
            "best_worst_sellers": lambda: pr.best_worst_sellers(i, p),
            "best_worst_categories": lambda: pr.best_worst_categories(i, p),
            "damage_by_month_of_year": lambda: pr.damage_by_month_of_year(inv),
            "category_contribution": lambda: pr.category_contribution(i, p),
            "discount_impact": lambda: pr.discount_impact(i),
            "inventory_trend": lambda: pr.inventory_trend(inv, p),
            "stock_sell_through": lambda: pr.stock_sell_through(inv, i, cur),
        },
        "delivery": {
            "delivery_delay_profile": lambda: de.delivery_delay_profile(d),
            "partner_performance": lambda: de.partner_performance(d),
            "fulfillment_efficiency": lambda: de.fulfillment_efficiency(d, cur, c),
            "fulfillment_by_area_or_slot": lambda: de.fulfillment_by_area_or_slot(d, cur, c),
            "sentiment_by_delivery_status": lambda: fe.sentiment_by_delivery_status(f, d),
            "rating_by_delivery_status": lambda: fe.rating_by_delivery_status(d, f),
        },
        "regions": {
            "regional_performance": lambda: re_.regional_performance(cur, c),
            "regional_growth": lambda: re_.regional_growth(cur, c),
            "area_scorecard": lambda: re_.area_scorecard(cur, c, d, f),
            "top_areas_by_revenue": lambda: re_.top_areas_by_revenue(o, c),
        },
    }


def analysis_statements(t: Tables) -> dict[str, Callable[[], DataFrame]]:
    """The twenty-one core analyses, as plans over the raw tables."""
    o, c, i, p, d, f, inv = (t["shop_orders"], t["customers"], t["order_items"], t["products"],
                             t["deliveries"], t["feedback"], t["inventory"])
    return {
        "revenue_by_segment": lambda: sa.revenue_by_segment(o, c),
        "payment_method_share": lambda: sa.payment_method_share(o),
        "top_areas_by_revenue": lambda: re_.top_areas_by_revenue(o, c),
        "delivery_status_share": lambda: de.delivery_status_share(d),
        "sentiment_by_delivery_status": lambda: fe.sentiment_by_delivery_status(f, d),
        "top_customers": lambda: cu.top_customers(o, c),
        "monthly_sales": lambda: sa.monthly_sales(o),
        "top_areas_by_rating": lambda: fe.top_areas_by_rating(f, c),
        "worst_areas_by_delay": lambda: de.worst_areas_by_delay(d, o, c),
        "best_areas_by_delay": lambda: de.best_areas_by_delay(d, o, c),
        "damage_by_category": lambda: pr.damage_by_category(inv, p),
        "damage_by_month_of_year": lambda: pr.damage_by_month_of_year(inv),
        "rating_by_delivery_status": lambda: fe.rating_by_delivery_status(d, f),
        "sentiment_by_feedback_category": lambda: fe.sentiment_by_feedback_category(f),
        "top_product_per_category": lambda: pr.top_product_per_category(i, p),
        "repeat_vs_one_time": lambda: cu.repeat_vs_one_time(o),
        "rating_by_segment": lambda: fe.rating_by_segment(f, c),
        "at_risk_by_segment": lambda: cu.at_risk_by_segment(f, d, c),
        "nth_highest_order_value": lambda: sa.nth_highest_order_value(o),
        "category_revenue": lambda: pr.category_revenue(i, p),
        "unhappy_high_spenders": lambda: cu.unhappy_high_spenders(o, f, c),
    }


def _publish(spark: SparkSession, datasets: list[tuple[str | None, str, Callable[[], DataFrame]]],
             out_root: str, concurrent_jobs: int) -> list[tuple]:
    """Write each ``(group, name, build)`` dataset; one ``(group?, name, rows, path)`` row each, in order."""
    if concurrent_jobs < 1:
        raise ValueError("concurrent_jobs must be at least 1")

    def publish(item):
        group, name, build = item
        path = os.path.join(out_root, *([group] if group else []), name)
        build().write.mode("overwrite").parquet(path)
        return ((group,) if group else ()) + (name, spark.read.parquet(path).count(), path)

    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        return list(pool.map(publish, datasets))


@contextmanager
def _kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, computed once and kept on the executors' disks until the end of the block."""
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        kept.count()  # from now on Spark knows how the kept rows are partitioned and sorted
        yield kept
    finally:
        kept.unpersist()


def dashboard_refresh(spark: SparkSession, tables: Tables, out_root: str,
                      concurrent_jobs: int = 4) -> DataFrame:
    """Recompute every report dataset and publish them together; one report row per dataset.

    Every refresh writes to a version folder of its own. Its report, which names the
    datasets' paths, is written last, and ``published_datasets`` reads the newest one: a
    refresh that fails half-way changes nothing for readers, and readers of the previous
    version are not disturbed. Old versions stay until someone removes them.

    Most datasets need the rows of an order together. The tables with an order_id are dealt
    out by it once and kept for the run; Spark knows how the kept rows lie and shuffles only
    what a dataset sums up by other keys. The current orders are collapsed once, too, and
    written beside the datasets.
    """
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = os.path.join(out_root, "versions", version)
    per_order = {name: table for name, table in tables.items() if "order_id" in table.columns}
    # The same number for all tables, so that their partitions match; it grows with the largest, and a task's memory doesn't.
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     max(table.count() for table in per_order.values()) // ROWS_PER_TASK)
    with ExitStack() as run:
        by_order = tables | {name: run.enter_context(_kept(table.repartition(partitions, "order_id")))
                             for name, table in per_order.items()}
        current = run.enter_context(_kept(facts.orders_current_state(by_order["shop_orders"])))
        current.write.parquet(os.path.join(folder, "_current_orders"))
        datasets = [(page, name, build) for page, builds in report_pages(by_order, current).items()
                    for name, build in builds.items()]
        rows = _publish(spark, datasets, folder, concurrent_jobs)
    # One row per published dataset.
    report = spark.createDataFrame(rows, "page string, dataset string, rows bigint, path string")
    report.coalesce(1).write.parquet(os.path.join(out_root, "reports", f"version={version}"))
    return report


def published_datasets(spark: SparkSession, out_root: str) -> DataFrame:
    """The report of the newest complete refresh: ``page``, ``dataset``, ``rows``, ``path``."""
    reports = spark.read.parquet(os.path.join(out_root, "reports"))
    newest = reports.agg(F.max("version")).first()[0]
    return reports.where(F.col("version") == newest).drop("version")


def sql_analysis_run(spark: SparkSession, tables: Tables, out_root: str,
                     concurrent_jobs: int = 4) -> DataFrame:
    """Run every core analysis and save each result set."""
    datasets = [(None, name, build) for name, build in analysis_statements(tables).items()]
    rows = _publish(spark, datasets, out_root, concurrent_jobs)
    return spark.createDataFrame(rows, "analysis string, rows bigint, path string")
