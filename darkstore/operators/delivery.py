"""Delivery analyses: status mix, delay by area, delay distribution, riders, fulfilment.

Several analyses count joined rows (a re-sent order multiplies its delivery).
Instead of joining row to row, each side is reduced to one row per join key
with its row count and sums; multiplying the counts gives exactly the
joined-row totals without materialising the fan-out, and a hot customer or
order never becomes a skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darkstore.functions.exact import exact_mean, exact_ratio, pct
from darkstore.functions.rows import current_orders, is_on_time

AVG = "decimal(14,2)"

def _whole():
    """A window over all rows; only ever applied to small grouped results."""
    return Window.partitionBy()


def delivery_status_share(deliveries: DataFrame) -> DataFrame:
    """Rows and exact percent of all rows per stored delivery status, largest first."""
    grouped = deliveries.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("total_deliveries"))
    return (grouped.withColumn("pct", pct("total_deliveries", F.sum("total_deliveries").over(_whole())))
            .orderBy(F.desc("total_deliveries"), F.asc("delivery_status")))


DELIVERY_STATUS_SHARE_SQL = """
WITH g AS (SELECT delivery_status, COUNT(*) AS total_deliveries FROM deliveries GROUP BY 1),
i AS (SELECT *, CAST(total_deliveries AS HUGEINT) * 10000 AS x, SUM(total_deliveries) OVER () AS d FROM g)
SELECT delivery_status, total_deliveries,
       CAST(CAST(((2 * x + d) // (2 * d)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2)) AS pct
FROM i
"""


def _delay_by_area(deliveries: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Joined-row delivery counts and delay sums per area, deliveries -> orders -> customers."""
    per_order = (deliveries.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("d_rows"), F.sum("delivery_time_minutes").alias("d_sum"),
                      F.count("delivery_time_minutes").alias("d_cnt")))
    order_rows = (orders.where(F.col("customer_id").isNotNull())
                  .groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("o_rows")))
    per_customer = (per_order.join(order_rows, "order_id")
                    .groupBy("customer_id")
                    .agg(F.sum(F.col("d_rows") * F.col("o_rows")).alias("rows"),
                         F.sum(F.col("d_sum") * F.col("o_rows")).alias("delay_sum"),
                         F.sum(F.col("d_cnt") * F.col("o_rows")).alias("delay_cnt")))
    return (per_customer.join(customers.select("customer_id", "area"), "customer_id")
            .groupBy("area")
            .agg(F.sum("rows").alias("delivery_count"), F.sum("delay_sum").alias("delay_sum"),
                 F.sum("delay_cnt").alias("delay_cnt")))


def _areas_by_delay(deliveries, orders, customers, min_count, n, worst: bool) -> DataFrame:
    per_area = (_delay_by_area(deliveries, orders, customers)
                .where(F.col("delivery_count") >= min_count)
                .select("area", exact_ratio("delay_sum", "delay_cnt", dtype=AVG).alias("avg_delay_minutes"),
                        "delivery_count"))
    order = F.desc_nulls_last("avg_delay_minutes") if worst else F.asc_nulls_first("avg_delay_minutes")
    return per_area.orderBy(order, F.asc("area")).limit(n)


def worst_areas_by_delay(deliveries: DataFrame, orders: DataFrame, customers: DataFrame,
                         min_count: int = 10, n: int = 5) -> DataFrame:
    """Areas with the highest rounded mean delay among those with at least min_count rows."""
    return _areas_by_delay(deliveries, orders, customers, min_count, n, worst=True)


def best_areas_by_delay(deliveries: DataFrame, orders: DataFrame, customers: DataFrame,
                        min_count: int = 10, n: int = 5) -> DataFrame:
    """Areas with the lowest rounded mean delay among those with at least min_count rows."""
    return _areas_by_delay(deliveries, orders, customers, min_count, n, worst=False)


_AREA_DELAY_SQL = """
WITH g AS (SELECT c.area, COUNT(*) AS delivery_count, SUM(d.delivery_time_minutes) AS s,
                  COUNT(d.delivery_time_minutes) AS n
           FROM deliveries d JOIN shop_orders o ON d.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
           GROUP BY 1 HAVING COUNT(*) >= 10),
r AS (SELECT area, CAST(CAST(CASE WHEN s < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST(s AS HUGEINT)) * 100 + n)
                  // NULLIF(2 * n, 0)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS avg_delay_minutes,
             delivery_count FROM g)
"""

WORST_AREAS_BY_DELAY_SQL = _AREA_DELAY_SQL + """
SELECT * FROM r ORDER BY avg_delay_minutes DESC NULLS LAST, area ASC NULLS FIRST LIMIT 5
"""

BEST_AREAS_BY_DELAY_SQL = _AREA_DELAY_SQL + """
SELECT * FROM r ORDER BY avg_delay_minutes ASC NULLS FIRST, area ASC NULLS FIRST LIMIT 5
"""


def _nearest_rank(q: float):
    """Nearest-rank percentile of ``delivery_time_minutes``: the smallest value v with
    at least q of the group's values <= v. Its state is a value->count map, small for
    whole minutes."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY delivery_time_minutes)").cast("int")


def delivery_delay_profile(deliveries: DataFrame) -> DataFrame:
    """Count, mean, min, median, p90 and max delay per stored status and overall."""
    rolled = (deliveries.distinct().rollup("delivery_status")
              .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("deliveries"),
                   exact_mean("delivery_time_minutes", dtype=AVG).alias("avg_delay"),
                   F.min("delivery_time_minutes").alias("min_delay"),
                   _nearest_rank(0.5).alias("median_delay"), _nearest_rank(0.9).alias("p90_delay"),
                   F.max("delivery_time_minutes").alias("max_delay")))
    level = F.when(F.col("_gid") == 0, F.lit("status")).otherwise(F.lit("all"))
    return (rolled.select(level.alias("level"), "delivery_status", "deliveries", "avg_delay",
                          F.col("min_delay").cast("int").alias("min_delay"), "median_delay", "p90_delay",
                          F.col("max_delay").cast("int").alias("max_delay"))
            .orderBy(F.desc("level"), F.asc("delivery_status")))


DELIVERY_DELAY_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries),
g AS (SELECT CASE WHEN GROUPING(delivery_status) = 0 THEN 'status' ELSE 'all' END AS level, delivery_status,
             COUNT(*) AS deliveries, SUM(delivery_time_minutes) AS s, COUNT(delivery_time_minutes) AS n,
             MIN(delivery_time_minutes) AS min_delay,
             quantile_disc(delivery_time_minutes, 0.5) AS median_delay,
             quantile_disc(delivery_time_minutes, 0.9) AS p90_delay,
             MAX(delivery_time_minutes) AS max_delay
      FROM d GROUP BY ROLLUP (delivery_status))
SELECT level, delivery_status, deliveries,
       CAST(CAST(CASE WHEN s < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST(s AS HUGEINT)) * 100 + n) // NULLIF(2 * n, 0))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS avg_delay,
       CAST(min_delay AS INTEGER) AS min_delay, CAST(median_delay AS INTEGER) AS median_delay,
       CAST(p90_delay AS INTEGER) AS p90_delay, CAST(max_delay AS INTEGER) AS max_delay
FROM g
"""


def partner_performance(deliveries: DataFrame, min_count: int = 10) -> DataFrame:
    """Deliveries, on-time percent and mean delay per rider with at least min_count rows."""
    return (deliveries.distinct().where(F.col("delivery_partner_id").isNotNull())
            .groupBy("delivery_partner_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count(F.when(is_on_time(), True)).alias("_on_time"),
                 exact_mean("delivery_time_minutes", dtype=AVG).alias("avg_delay"))
            .where(F.col("deliveries") >= min_count)
            .select("delivery_partner_id", "deliveries", pct("_on_time", "deliveries").alias("on_time_pct"),
                    "avg_delay")
            .orderBy("delivery_partner_id"))


PARTNER_PERFORMANCE_SQL = """
WITH g AS (SELECT delivery_partner_id, COUNT(*) AS deliveries,
                  COUNT(*) FILTER (WHERE lower(trim(delivery_status)) = 'on time') AS ot,
                  SUM(delivery_time_minutes) AS s, COUNT(delivery_time_minutes) AS n
           FROM (SELECT DISTINCT * FROM deliveries) d WHERE delivery_partner_id IS NOT NULL GROUP BY 1
           HAVING COUNT(*) >= 10)
SELECT delivery_partner_id, deliveries,
       CAST(CAST(((2 * CAST(ot AS HUGEINT) * 10000 + deliveries) // (2 * deliveries)) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(7,2)) AS on_time_pct,
       CAST(CAST(CASE WHEN s < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST(s AS HUGEINT)) * 100 + n) // NULLIF(2 * n, 0))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS avg_delay
FROM g
"""


def time_slot(ts="order_date"):
    """Six-hour block of the hour of day: '00-06', '06-12', '12-18', '18-24'."""
    h = F.hour(F.col(ts) if isinstance(ts, str) else ts)
    return (F.when(h < 6, F.lit("00-06")).when(h < 12, F.lit("06-12"))
            .when(h < 18, F.lit("12-18")).otherwise(F.lit("18-24")))


_FULFILLMENT_SUMS = ("deliveries", "on_time", "delay_sum", "delay_cnt", "door_us", "door_cnt")


def _fulfillment_sums(deliveries: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (area, slot) the sums behind the fulfilment figures, which can be added up further."""
    cur = current_orders(orders).select("order_id", "customer_id", "order_date")
    # Decimal sums: microseconds of very many or wildly wrong times don't fit in a BIGINT.
    to_door_us = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("actual_time")).cast("decimal(20,0)")
    per_customer_slot = (deliveries.distinct().join(cur, "order_id")
                         .groupBy("customer_id", time_slot().alias("time_slot"))
                         .agg(F.count(F.lit(1)).alias("deliveries"),
                              F.count(F.when(is_on_time(), True)).alias("on_time"),
                              F.sum("delivery_time_minutes").alias("delay_sum"),
                              F.count("delivery_time_minutes").alias("delay_cnt"),
                              F.sum(to_door_us).alias("door_us"), F.count(to_door_us).alias("door_cnt")))
    return (per_customer_slot.join(customers.distinct().select("customer_id", "area"), "customer_id")
            .groupBy("area", "time_slot").agg(*(F.sum(c).alias(c) for c in _FULFILLMENT_SUMS)))


def _fulfillment_figures(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.select(*keys, "deliveries",
                       pct("on_time", "deliveries").alias("on_time_pct"),
                       exact_ratio("delay_sum", "delay_cnt", dtype=AVG).alias("avg_delay"),
                       exact_ratio("door_us", F.col("door_cnt") * 60_000_000, dtype=AVG)
                       .alias("avg_order_to_door_minutes"))


def fulfillment_efficiency(deliveries: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Deliveries, on-time percent, mean delay and mean order-to-door minutes per (area, slot)."""
    return (_fulfillment_figures(_fulfillment_sums(deliveries, orders, customers), "area", "time_slot")
            .orderBy(F.asc("area"), F.asc("time_slot")))


def fulfillment_by_area_or_slot(deliveries: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The same figures per area alone (level 'area') and per time slot alone (level 'time_slot').

    Both levels come from one pass over the deliveries, as grouping sets over the
    (area, slot) sums.
    """
    sums = _fulfillment_sums(deliveries, orders, customers)
    levels = (sums.groupingSets([[F.col("area")], [F.col("time_slot")]], "area", "time_slot")
              .agg(F.grouping("area").alias("by_slot"), *(F.sum(c).alias(c) for c in _FULFILLMENT_SUMS))
              .withColumn("level", F.when(F.col("by_slot") == 1, "time_slot").otherwise("area")))
    return _fulfillment_figures(levels, "level", "area", "time_slot")


FULFILLMENT_EFFICIENCY_SQL = """
WITH d0 AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d0 GROUP BY order_id),
cur AS (SELECT d0.* FROM d0 JOIN m ON d0.order_id = m.order_id AND d0.updated_at = m.mu),
j AS (SELECT c.area, CASE WHEN hour(o.order_date) < 6 THEN '00-06' WHEN hour(o.order_date) < 12 THEN '06-12'
                          WHEN hour(o.order_date) < 18 THEN '12-18' ELSE '18-24' END AS time_slot,
             dl.delivery_status, dl.delivery_time_minutes,
             CASE WHEN dl.actual_time IS NOT NULL THEN epoch_us(dl.actual_time) - epoch_us(o.order_date) END AS us
      FROM (SELECT DISTINCT * FROM deliveries) dl JOIN cur o ON dl.order_id = o.order_id
      JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id),
g AS (SELECT area, time_slot, COUNT(*) AS deliveries,
             COUNT(*) FILTER (WHERE lower(trim(delivery_status)) = 'on time') AS ot,
             SUM(delivery_time_minutes) AS s, COUNT(delivery_time_minutes) AS n,
             SUM(us) AS us_sum, COUNT(us) AS us_n FROM j GROUP BY 1, 2)
SELECT area, time_slot, deliveries,
       CAST(CAST(((2 * CAST(ot AS HUGEINT) * 10000 + deliveries) // (2 * deliveries)) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(7,2)) AS on_time_pct,
       CAST(CAST(CASE WHEN s < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST(s AS HUGEINT)) * 100 + n) // NULLIF(2 * n, 0))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS avg_delay,
       CAST(CAST(CASE WHEN us_sum < 0 THEN -1 ELSE 1 END
            * ((2 * abs(CAST(us_sum AS HUGEINT)) * 100 + CAST(us_n AS HUGEINT) * 60000000)
               // NULLIF(2 * CAST(us_n AS HUGEINT) * 60000000, 0)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2))
         AS avg_order_to_door_minutes
FROM g
"""


FULFILLMENT_BY_AREA_OR_SLOT_SQL = """
WITH d0 AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d0 GROUP BY order_id),
cur AS (SELECT d0.* FROM d0 JOIN m ON d0.order_id = m.order_id AND d0.updated_at = m.mu),
j AS (SELECT c.area, CASE WHEN hour(o.order_date) < 6 THEN '00-06' WHEN hour(o.order_date) < 12 THEN '06-12'
                          WHEN hour(o.order_date) < 18 THEN '12-18' ELSE '18-24' END AS time_slot,
             dl.delivery_status, dl.delivery_time_minutes,
             CASE WHEN dl.actual_time IS NOT NULL THEN epoch_us(dl.actual_time) - epoch_us(o.order_date) END AS us
      FROM (SELECT DISTINCT * FROM deliveries) dl JOIN cur o ON dl.order_id = o.order_id
      JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id),
g AS (SELECT CASE WHEN GROUPING(area) = 1 THEN 'time_slot' ELSE 'area' END AS level, area, time_slot,
             COUNT(*) AS deliveries,
             COUNT(*) FILTER (WHERE lower(trim(delivery_status)) = 'on time') AS ot,
             SUM(delivery_time_minutes) AS s, COUNT(delivery_time_minutes) AS n,
             SUM(us) AS us_sum, COUNT(us) AS us_n FROM j GROUP BY GROUPING SETS ((area), (time_slot)))
SELECT level, area, time_slot, deliveries,
       CAST(CAST(((2 * CAST(ot AS HUGEINT) * 10000 + deliveries) // (2 * deliveries)) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(7,2)) AS on_time_pct,
       CAST(CAST(CASE WHEN s < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST(s AS HUGEINT)) * 100 + n) // NULLIF(2 * n, 0))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS avg_delay,
       CAST(CAST(CASE WHEN us_sum < 0 THEN -1 ELSE 1 END
            * ((2 * abs(CAST(us_sum AS HUGEINT)) * 100 + CAST(us_n AS HUGEINT) * 60000000)
               // NULLIF(2 * CAST(us_n AS HUGEINT) * 60000000, 0)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2))
         AS avg_order_to_door_minutes
FROM g
"""


def peak_active_orders(orders: DataFrame, deliveries: DataFrame, customers: DataFrame) -> DataFrame:
    """Most orders under way at once per customer zone and day, and the earliest moment with that many.

    An order is under way from its order_date up to, not including, its delivery's
    actual_time. Orders start and end at moments; the number under way is a running sum
    over a zone's moments. It is cut into hours: a running sum over whole hours, of which a
    zone has few, gives what each hour starts with, and the hours' own moments are then
    summed independently of each other. So no task needs to hold a zone.
    """
    placed = current_orders(orders.select("order_id", "customer_id", "order_date", "updated_at"))
    zones = customers.select("customer_id", "zone").dropDuplicates(["customer_id"])
    spans = (placed.join(deliveries.select("order_id", "actual_time").distinct(), "order_id")
             .where(F.col("actual_time") > F.col("order_date"))
             .join(zones, "customer_id", "left"))
    events = spans.select("zone", F.explode(F.array(
        F.struct(F.col("order_date").alias("moment"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col("actual_time").alias("moment"), F.lit(0).alias("started"), F.lit(1).alias("ended")))).alias("e"))
    moments = (events.groupBy("zone", "e.moment").agg(F.sum("e.started").alias("started"), F.sum("e.ended").alias("ended"))
               .select("zone", F.date_trunc("hour", "moment").cast("timestamp_ntz").alias("hour"), "moment", "started",
                       (F.col("started") - F.col("ended")).alias("change")))
    earlier = Window.partitionBy("zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("zone", "hour").agg(F.sum("change").alias("change"))
               .select("zone", "hour", F.lit(None).cast("timestamp_ntz").alias("moment"), F.lit(0).cast("bigint").alias("started"),
                       F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("change")))
    # What an hour starts with has no moment, so it comes before the hour's first one.
    so_far = Window.partitionBy("zone", "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    active = moments.union(carried).withColumn("active", F.sum("change").over(so_far)).where("started > 0")
    return (active.groupBy("zone", F.to_date("moment").alias("order_day"))
            .agg(F.sum("started").alias("orders"), F.min(F.struct((-F.col("active")).alias("fewer"), "moment")).alias("peak"))
            .select("zone", "order_day", "orders", (-F.col("peak.fewer")).alias("peak_active"), F.col("peak.moment").alias("peak_time")))


PEAK_ACTIVE_ORDERS_SQL = """
WITH m AS (SELECT order_id, MAX(updated_at) AS updated_at FROM shop_orders GROUP BY 1),
a AS (SELECT c.zone, o.order_date AS s, d.actual_time AS e
      FROM (SELECT DISTINCT * FROM shop_orders) o JOIN m USING (order_id, updated_at)
      JOIN (SELECT DISTINCT order_id, actual_time FROM deliveries) d USING (order_id)
      LEFT JOIN (SELECT DISTINCT customer_id, zone FROM customers) c USING (customer_id)
      WHERE d.actual_time > o.order_date),
n AS (SELECT x.zone, x.s, x.placed, COUNT(*) AS active
      FROM (SELECT zone, s, COUNT(*) AS placed FROM a GROUP BY 1, 2) x
      JOIN a y ON x.zone IS NOT DISTINCT FROM y.zone AND y.s <= x.s AND y.e > x.s GROUP BY 1, 2, 3),
p AS (SELECT *, MAX(active) OVER (PARTITION BY zone, CAST(s AS DATE)) AS most FROM n)
SELECT zone, CAST(s AS DATE) AS order_day, CAST(SUM(placed) AS BIGINT) AS orders, MAX(most) AS peak_active,
       MIN(s) FILTER (WHERE active = most) AS peak_time
FROM p GROUP BY 1, 2
"""
