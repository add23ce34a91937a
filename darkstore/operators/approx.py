"""Approximate statistics for very large histories.

Both sketches are mergeable aggregates, so they run as ordinary partial/final
aggregations with state independent of the data size:

* ``approx_count_distinct`` is HyperLogLog++; a relative standard deviation of
  1% keeps the estimate well inside a 5% error band.
* ``percentile_approx`` is a Greenwald-Khanna summary; with accuracy 10,000 the
  returned value's rank is within n / 10,000 of the exact rank, inside a 1% band.
  It always returns a value present in the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkstore.functions.rows import current_orders, month_text

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: exact order rows and an estimate of distinct ordering customers."""
    return (orders.groupBy(month_text("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
            .orderBy("month"))


def approx_delay_quantiles(deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per stored status: count of delays and approximate p50, p90 and p99."""
    values = deliveries.distinct().where(F.col("delivery_time_minutes").isNotNull())
    q = F.percentile_approx("delivery_time_minutes", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("delivery_status")
            .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
            .select("delivery_status", "deliveries",
                    F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99"))
            .orderBy("delivery_status"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month of current orders: exact count and approximate quartiles and p90 of order_total."""
    q = F.percentile_approx("order_total", [0.25, 0.5, 0.75, 0.9], accuracy)
    money = "decimal(12,2)"
    return (current_orders(orders).groupBy(month_text("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("month", "orders",
                    F.col("_q")[0].cast(money).alias("p25"), F.col("_q")[1].cast(money).alias("p50"),
                    F.col("_q")[2].cast(money).alias("p75"), F.col("_q")[3].cast(money).alias("p90"))
            .orderBy("month"))
