"""Structured Streaming jobs over the raw feeds.

Every job reads a feed with ``readStream`` and its declared schema, keeps its
progress in a checkpoint folder, and writes its result table from
``foreachBatch``. Started again with the same checkpoint, a job resumes where it
stopped: the file source remembers which files it has read and the state store
holds the running aggregates, so nothing is lost or counted twice.

* Windowed counts (monthly sales, quarter-hour delivery punctuality, daily
  negative-review share) are streaming aggregations. Their results have one row
  per time window, which grows with the time span and not with the data, so each
  micro-batch rewrites the whole (small) result table in complete mode.
* Re-sent rows are dropped with ``dropDuplicates`` on the columns that identify a
  row (rows equal there are copies), keeping one state entry per key.
* Orders, and counts that need a join, are kept in tables that a micro-batch only
  appends to (``DeltaTable``): the latest version per order, or sums per window, are
  resolved when the table is read. What a batch writes grows with the batch alone.
* Hourly order KPIs must replace an order's old total when a newer version arrives.
  Each batch looks up the stored versions of its own orders and appends corrections:
  (+1, +total) for versions that are new or newer, (-1, -total) for those they replace.

No watermark is set: late rows are never dropped, as every job here requires.
De-duplication state therefore grows with the number of distinct keys
(deliveries, reviews), spread over the shuffle partitions of the state store;
the order jobs keep no state besides their tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.functions.exact import exact_ratio
from darkstore.functions.rows import current_orders, is_late, month_text
from darkstore.sources.tables import schema_of
from darkstore.streaming.deltas import DeltaTable

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_total", "payment_method", "updated_at"]


def stream_path(path: str) -> str:
    """The file source lists folders; a single file is named by a glob matching only itself."""
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def read_feed(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A feed as a stream with its declared schema, files taken oldest first."""
    reader = spark.readStream.schema(schema_of(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def _run(stream: DataFrame, output_mode: str, checkpoint: str, sink, available_now: bool = True):
    """Run a stream into ``sink(batch_df, batch_id)`` until the input available now is processed."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _replace_table(path: str):
    """A sink that replaces the table at ``path`` with each complete-mode batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return sink


# Monthly sales

def streaming_monthly_sales(spark: SparkSession, orders_path: str, out_root: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Keep ``out_root/monthly_sales`` equal to the monthly sales of every row read so far.

    Every row counts, repeats included, as in the batch monthly report; late rows
    update their month whenever they arrive.
    """
    orders = read_feed(spark, orders_path, "shop_orders", files_per_batch)
    monthly = (orders.groupBy(month_text("order_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("order_total").alias("revenue")))
    table = os.path.join(out_root, "monthly_sales")
    _run(monthly, "complete", os.path.join(out_root, "_checkpoint"), _replace_table(table))
    return (spark.read.parquet(table)
            .select("month", "total_orders", F.col("revenue").cast("decimal(22,2)").alias("revenue"),
                    exact_ratio("revenue", "total_orders", dtype="decimal(14,2)").alias("avg_order_value")))


# Delivery punctuality per quarter hour

def live_delivery_monitor(spark: SparkSession, deliveries_path: str, out_root: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Deliveries, late ones, undelivered ones and mean delay per 15 minutes of promised time."""
    deliveries = read_feed(spark, deliveries_path, "deliveries", files_per_batch).dropDuplicates(["order_id"])
    windows = (deliveries.groupBy(F.window("promised_time", "15 minutes").alias("w"))
               .agg(F.count(F.lit(1)).alias("deliveries"),
                    F.count_if(is_late()).alias("late"),
                    F.count_if(F.col("actual_time").isNull()).alias("undelivered"),
                    F.sum("delivery_time_minutes").alias("delay_sum"),
                    F.count("delivery_time_minutes").alias("delay_count")))
    table = os.path.join(out_root, "delivery_monitor")
    _run(windows, "complete", os.path.join(out_root, "_checkpoint"), _replace_table(table))
    return (spark.read.parquet(table)
            .select(F.col("w.start").alias("window_start"), "deliveries", "late", "undelivered",
                    exact_ratio("delay_sum", "delay_count", dtype="decimal(14,2)").alias("avg_delay")))


# Negative review share per day and area

def _summed(*keys: str):
    """A merge of parts that adds up all columns besides the keys."""
    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(c).cast(t).alias(c) for c, t in rows.dtypes if c not in keys]
        return rows.groupBy(*keys).agg(*sums)
    return merge


def live_negative_review_rate(spark: SparkSession, feedback_path: str, customers: DataFrame,
                              out_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Reviews, negative reviews and their percent per review day and customer area.

    ``customers`` is a static table; each review takes its customer's stored area
    (null for a null or unknown customer). Areas are joined within each batch, where
    Spark splits frequent customers over tasks, and not within the stateful stream.
    """
    reviews = read_feed(spark, feedback_path, "feedback", files_per_batch).dropDuplicates(["feedback_id"])
    areas = customers.select("customer_id", "area").distinct()
    table = DeltaTable(spark, os.path.join(out_root, "negative_reviews"), _summed("review_date", "area"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.join(areas, "customer_id", "left")
                     .select(F.to_date("feedback_date").alias("review_date"), "area", F.lit(1).cast("bigint").alias("reviews"),
                             F.coalesce((F.col("sentiment") == "Negative").cast("bigint"), F.lit(0)).alias("negative")), batch_id)

    _run(reviews, "append", os.path.join(out_root, "_checkpoint"), sink)
    return _current(table, "review_date date, area string, reviews bigint, negative bigint").select(
        "*", exact_ratio("negative", "reviews", factor=100, dtype="decimal(7,2)").alias("negative_pct"))


def _current(table: DeltaTable, schema: str) -> DataFrame:
    """The table's rows; none while its feed has had none."""
    rows = table.read()
    return table.spark.createDataFrame([], schema) if rows is None else rows


# Order upsert and hourly order KPIs

def orders_stream_upsert(spark: SparkSession, orders_path: str, out_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert the order feed into ``out_root/orders_current`` keyed by order_id.

    An incoming row replaces the stored row of its order when its updated_at is
    greater, is inserted when the order is new, and is otherwise ignored.
    """
    orders = read_feed(spark, orders_path, "shop_orders", files_per_batch).select(*ORDER_COLUMNS)
    table = DeltaTable(spark, os.path.join(out_root, "orders_current"), current_orders)
    _run(orders, "append", os.path.join(out_root, "_checkpoint"), table.append)
    return _current(table, schema_of("shop_orders"))


def _hourly_corrections(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Per hour of order_date, what ``incoming`` adds to the orders and revenue of the ``stored`` versions.

    An incoming version counts (+1, +total) when its order is new or it is newer
    than the stored version, and the stored version it replaces is taken out
    (-1, -total). Older or equal incoming versions change nothing.
    """
    hour = F.date_trunc("hour", "order_date").cast("timestamp_ntz")
    incoming = incoming.select("order_id", "updated_at", hour.alias("hour"), "order_total")
    if stored is None:
        return incoming.select(F.col("hour").alias("window_start"), F.lit(1).cast("bigint").alias("orders"),
                               F.col("order_total").cast("decimal(22,2)").alias("revenue"))
    old = stored.select("order_id", F.col("updated_at").alias("old_at"), hour.alias("old_hour"), F.col("order_total").alias("old_total"))
    newer = incoming.join(old, "order_id", "left").where("old_at is null or updated_at > old_at")
    change = F.explode(F.array(
        F.struct(F.col("hour").alias("window_start"), F.lit(1).cast("bigint").alias("orders"), F.col("order_total").cast("decimal(22,2)").alias("revenue")),
        F.struct(F.col("old_hour").alias("window_start"), F.lit(-1).cast("bigint").alias("orders"), (-F.col("old_total")).cast("decimal(22,2)").alias("revenue"))))
    return newer.select(change.alias("c")).select("c.*").where("window_start is not null")


def live_order_kpis(spark: SparkSession, orders_path: str, out_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Orders and revenue per hour of order_date, each order counted once at its latest version.

    Late rows and corrections update past hours whenever they arrive: the job
    keeps the versions of every order (as the upsert does) and appends each
    batch's corrections to the hourly table.
    """
    feed = read_feed(spark, orders_path, "shop_orders", files_per_batch).select("order_id", "order_date", "order_total", "updated_at")
    orders = DeltaTable(spark, os.path.join(out_root, "order_versions"), current_orders)
    kpis = DeltaTable(spark, os.path.join(out_root, "order_kpis"), _summed("window_start"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read three times below
        # Corrections come first: after a stop between the two, the versions before the batch are still known.
        if not kpis.has(batch_id):
            kpis.append(_hourly_corrections(_versions_of(batch, orders.read_parts()), current_orders(batch)), batch_id)
        orders.append(batch, batch_id)
        batch.unpersist()

    _run(feed, "append", os.path.join(out_root, "_checkpoint"), sink)
    return _current(kpis, "window_start timestamp_ntz, orders bigint, revenue decimal(22,2)").where("orders > 0")


def _versions_of(batch: DataFrame, rows: DataFrame | None) -> DataFrame | None:
    """Current stored versions of a batch's orders. Others are left out before any shuffle where the batch is small."""
    if rows is None:
        return None
    return current_orders(rows.join(batch.select("order_id").distinct(), "order_id", "left_semi"))


# Stage of every order, from two feeds

_ORDER_STATE = "struct<updated_at:timestamp_ntz,customer_id:bigint,order_date:timestamp_ntz,order_total:decimal(12,2)>"
_DELIVERY_STATE = "struct<promised_time:timestamp_ntz,actual_time:timestamp_ntz>"


def _latest_states(rows: DataFrame) -> DataFrame:
    """One row per order with its latest version and its delivery, as far as either has come."""
    return rows.groupBy("order_id").agg(F.max("ordered").alias("ordered"), F.max("delivery").alias("delivery"))


def live_order_tracking(spark: SparkSession, orders_path: str, deliveries_path: str, out_root: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """The stage of every order known from the order feed or the delivery feed.

    ``stage`` is 'delivered' once the delivery has an ``actual_time``, 'dispatched' while
    it has none, and 'placed' before there is a delivery. An order's details are those of
    its version with the greatest ``updated_at``, null until a version comes. Both feeds
    run through one query; what they tell about an order is merged by maxima, so neither
    the order of arrival nor the bounds of batches matter, and nothing comes too late.
    """
    orders = read_feed(spark, orders_path, "shop_orders", files_per_batch).select(
        "order_id", F.struct("updated_at", "customer_id", "order_date", "order_total").cast(_ORDER_STATE).alias("ordered"),
        F.lit(None).cast(_DELIVERY_STATE).alias("delivery"))
    deliveries = read_feed(spark, deliveries_path, "deliveries", files_per_batch).select(
        "order_id", F.lit(None).cast(_ORDER_STATE).alias("ordered"),
        F.struct("promised_time", "actual_time").cast(_DELIVERY_STATE).alias("delivery"))
    table = DeltaTable(spark, os.path.join(out_root, "order_states"), _latest_states)
    _run(orders.union(deliveries), "append", os.path.join(out_root, "_checkpoint"), table.append)
    states = _current(table, f"order_id bigint, ordered {_ORDER_STATE}, delivery {_DELIVERY_STATE}")
    stage = (F.when(F.col("delivery.actual_time").isNotNull(), "delivered")
             .when(F.col("delivery").isNotNull(), "dispatched").otherwise("placed"))
    return states.select("order_id", "ordered.customer_id", "ordered.order_date", "ordered.order_total",
                         "delivery.promised_time", "delivery.actual_time", stage.alias("stage"))


# What each stream's final table holds, stated in SQL over views named after the source tables.

ORDERS_STREAM_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id)
SELECT d.order_id, d.customer_id, d.order_date, d.order_total, d.payment_method, d.updated_at
FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu
"""

STREAMING_MONTHLY_SALES_SQL = """
WITH g AS (SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS total_orders,
                  SUM(order_total) AS revenue FROM shop_orders GROUP BY 1),
i AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS x, total_orders AS d FROM g)
SELECT month, total_orders, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(CASE WHEN x < 0 THEN -1 ELSE 1 END * ((2 * abs(x) + d) // (2 * d)) AS DECIMAL(20,0))
            * 0.01 AS DECIMAL(14,2)) AS avg_order_value
FROM i
"""

LIVE_ORDER_KPIS_SQL = """
WITH cur AS (""" + ORDERS_STREAM_UPSERT_SQL + """)
SELECT date_trunc('hour', order_date) AS window_start, COUNT(*) AS orders,
       CAST(SUM(order_total) AS DECIMAL(22,2)) AS revenue
FROM cur GROUP BY 1
"""

LIVE_ORDER_TRACKING_SQL = """
WITH o AS (""" + ORDERS_STREAM_UPSERT_SQL + """),
d AS (SELECT DISTINCT order_id, promised_time, actual_time FROM deliveries)
SELECT COALESCE(o.order_id, d.order_id) AS order_id, o.customer_id, o.order_date, o.order_total,
       d.promised_time, d.actual_time,
       CASE WHEN d.actual_time IS NOT NULL THEN 'delivered' WHEN d.order_id IS NOT NULL THEN 'dispatched'
            ELSE 'placed' END AS stage
FROM o FULL JOIN d ON o.order_id = d.order_id
"""

LIVE_DELIVERY_MONITOR_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries),
g AS (SELECT time_bucket(INTERVAL 15 MINUTE, promised_time) AS window_start, COUNT(DISTINCT order_id) AS deliveries,
             COUNT(DISTINCT order_id) FILTER (WHERE delivery_status IS NOT NULL
                                              AND lower(trim(delivery_status)) <> 'on time') AS late,
             COUNT(DISTINCT order_id) FILTER (WHERE actual_time IS NULL) AS undelivered,
             SUM(delivery_time_minutes) AS s, COUNT(delivery_time_minutes) AS c
      FROM d GROUP BY 1),
i AS (SELECT *, CAST(s AS HUGEINT) * 100 AS x FROM g)
SELECT window_start, deliveries, late, undelivered,
       CAST(CAST(CASE WHEN x < 0 THEN -1 ELSE 1 END * ((2 * abs(x) + c) // NULLIF(2 * c, 0)) AS DECIMAL(20,0))
            * 0.01 AS DECIMAL(14,2)) AS avg_delay
FROM i
"""

LIVE_NEGATIVE_REVIEW_RATE_SQL = """
WITH f AS (SELECT DISTINCT * FROM feedback),
c AS (SELECT DISTINCT customer_id, area FROM customers),
g AS (SELECT CAST(f.feedback_date AS DATE) AS review_date, c.area, COUNT(DISTINCT f.feedback_id) AS reviews,
             COUNT(DISTINCT f.feedback_id) FILTER (WHERE f.sentiment = 'Negative') AS negative
      FROM f LEFT JOIN c ON f.customer_id = c.customer_id GROUP BY 1, 2)
SELECT review_date, area, reviews, negative,
       CAST(CAST((2 * CAST(negative AS HUGEINT) * 10000 + reviews) // (2 * reviews) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(7,2)) AS negative_pct
FROM g
"""
