"""Exact cumulative counts over a value without a single-task global window.

``count of rows with value <= v`` for every row is what rank-based scores need
(RFM quintiles). A window ordered over the whole table runs in one task, so
instead:

1. collapse rows to a histogram, one row per distinct value (a hot value is one row);
2. cut the value range into buckets at approximate quantiles (a small array);
3. cumulative counts inside each bucket use a window partitioned by bucket,
   spread over many tasks;
4. the offset of each bucket is a running sum over the per-bucket totals, one
   row per bucket, joined back by bucket id.

The quantiles only balance the buckets; the counts are exact whatever they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cumulative_counts(df: DataFrame, value: str, descending: bool = False,
                      buckets: int = 64, out: str = "cum_count") -> DataFrame:
    """Histogram of ``value`` with, per distinct value v, the number of rows with
    value <= v (``descending``: value >= v). Returns columns ``value``, ``rows``, ``out``.
    Null values are ignored.
    """
    hist = (df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("rows")))
    probs = [i / buckets for i in range(1, buckets)]
    # buckets - 1 boundary values: a fixed-size array whatever the data size.
    bounds = hist.agg(F.percentile_approx(F.col(value), probs, 1000).alias("b")).first()["b"] or []
    v = F.col(value)
    bucket = F.lit(0)
    for b in sorted(set(bounds)):
        bucket = bucket + ((F.lit(b) > v) if descending else (F.lit(b) < v)).cast("int")
    hist = hist.withColumn("_bucket", bucket)
    order = F.desc(value) if descending else F.asc(value)
    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = hist.withColumn("_local", F.sum("rows").over(within))
    totals = hist.groupBy("_bucket").agg(F.sum("rows").alias("_total"))
    # One row per bucket: this window and the join back stay small by construction.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_bucket")
            .select(value, "rows", (F.col("_local") + F.col("_offset")).alias(out)))
