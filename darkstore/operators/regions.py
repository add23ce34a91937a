"""Regional analyses: area revenue, zone roll-ups, growth, scorecards and area spellings.

An order's area is its customer's area as stored (exact text, null its own group).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darkstore.functions.exact import exact_ratio, pct
from darkstore.functions.rows import current_orders, is_on_time

MONEY = "decimal(22,2)"
AVG = "decimal(14,2)"
RATING = "decimal(5,2)"

def _whole():
    """A window over all rows; only ever applied to small grouped results."""
    return Window.partitionBy()


def top_areas_by_revenue(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n areas with the highest order revenue (ties by area) and their distinct orders."""
    per_order = (orders.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "order_id").agg(F.sum("order_total").alias("revenue")))
    return (per_order.join(customers.select("customer_id", "area"), "customer_id")
            .groupBy("area")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.count_distinct("order_id").alias("total_orders"))
            .orderBy(F.desc("revenue"), F.asc("area"))
            .limit(n))


TOP_AREAS_BY_REVENUE_SQL = """
SELECT c.area, CAST(SUM(o.order_total) AS DECIMAL(22,2)) AS revenue, COUNT(DISTINCT o.order_id) AS total_orders
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1 ORDER BY revenue DESC, area ASC NULLS FIRST LIMIT 10
"""


def _orders_per_customer(orders: DataFrame) -> DataFrame:
    return (current_orders(orders).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("orders")))


def regional_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, orders and customers per (zone, area) with zone subtotals and a grand total,
    and each row's percent of the total revenue and orders."""
    joined = _orders_per_customer(orders).join(
        customers.distinct().select("customer_id", "zone", "area"), "customer_id")
    rolled = (joined.rollup("zone", "area")
              .agg(F.grouping_id().alias("_gid"), F.sum("revenue").alias("revenue"),
                   F.sum("orders").alias("orders"), F.count_distinct("customer_id").alias("customers")))
    level = (F.when(F.col("_gid") == 0, F.lit("area"))
             .when(F.col("_gid") == 1, F.lit("zone")).otherwise(F.lit("total")))
    total_revenue = F.max(F.when(F.col("_gid") == 3, F.col("revenue"))).over(_whole())
    total_orders = F.max(F.when(F.col("_gid") == 3, F.col("orders"))).over(_whole())
    return (rolled.select(level.alias("level"), "zone", "area",
                          F.col("revenue").cast(MONEY).alias("revenue"), F.col("orders").cast("bigint").alias("orders"),
                          "customers",
                          pct("revenue", total_revenue).alias("pct_revenue"),
                          pct("orders", total_orders).alias("pct_orders"))
            .orderBy(F.asc_nulls_last("zone"), F.asc_nulls_last("area"), "level"))


REGIONAL_PERFORMANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id),
cur AS (SELECT d.* FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu),
j AS (SELECT c.zone, c.area, o.customer_id, o.order_total
      FROM cur o JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id),
g AS (SELECT CASE GROUPING(zone, area) WHEN 0 THEN 'area' WHEN 1 THEN 'zone' ELSE 'total' END AS level,
             zone, area, SUM(order_total) AS revenue, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers
      FROM j GROUP BY ROLLUP (zone, area)),
t AS (SELECT revenue AS tr, orders AS tn FROM g WHERE level = 'total'),
i AS (SELECT g.*, CAST(revenue * 100 AS HUGEINT) * 10000 AS xr, CAST(tr * 100 AS HUGEINT) AS dr,
             CAST(orders AS HUGEINT) * 10000 AS xo, tn AS dn FROM g, t)
SELECT level, zone, area, CAST(revenue AS DECIMAL(22,2)) AS revenue, orders, customers,
       CAST(CAST(CASE WHEN (xr < 0) <> (dr < 0) THEN -1 ELSE 1 END * ((2 * abs(xr) + abs(dr)) // NULLIF(2 * abs(dr), 0))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2)) AS pct_revenue,
       CAST(CAST(((2 * xo + dn) // NULLIF(2 * dn, 0)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2)) AS pct_orders
FROM i
"""


def _shift_months(ts: dt.datetime, months: int) -> dt.datetime:
    """``ts`` moved by whole calendar months, the day clamped to the month's length."""
    index = ts.year * 12 + ts.month - 1 + months
    year, month = divmod(index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return ts.replace(year=year, month=month, day=min(ts.day, last_day))


def _ntz(ts: dt.datetime):
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def regional_growth(orders: DataFrame, customers: DataFrame,
                    as_of: dt.datetime = dt.datetime(2025, 1, 1), months: int = 12) -> DataFrame:
    """Area revenue in the ``months`` before ``as_of`` against the period before that.

    ``label`` is 'high-growth' when an area's growth_pct exceeds the growth_pct of
    all areas together, else 'underperforming'; null when growth is undefined.
    """
    as_of_ts = _ntz(as_of)
    recent_start = _ntz(_shift_months(as_of, -months))
    prior_start = _ntz(_shift_months(as_of, -2 * months))
    od = F.col("order_date")
    cur = (current_orders(orders).where(F.col("customer_id").isNotNull())
           .where((od >= prior_start) & (od < as_of_ts)))
    per_customer = (cur.groupBy("customer_id")
                    .agg(F.sum(F.when(od >= recent_start, F.col("order_total"))).alias("recent"),
                         F.sum(F.when(od < recent_start, F.col("order_total"))).alias("prior")))
    per_area = (per_customer.join(customers.distinct().select("customer_id", "area"), "customer_id")
                .groupBy("area")
                .agg(F.coalesce(F.sum("recent"), F.lit(0)).alias("recent"),
                     F.coalesce(F.sum("prior"), F.lit(0)).alias("prior")))

    def growth(recent, prior):
        return exact_ratio(recent - prior, prior, factor=100, dtype=AVG)

    overall = growth(F.sum("recent").over(_whole()), F.sum("prior").over(_whole()))
    g = growth(F.col("recent"), F.col("prior"))
    label = (F.when(g.isNull(), F.lit(None).cast("string"))
             .when(g > overall, F.lit("high-growth")).otherwise(F.lit("underperforming")))
    return (per_area.select("area", F.col("recent").cast(MONEY).alias("revenue_recent"),
                            F.col("prior").cast(MONEY).alias("revenue_prior"),
                            g.alias("growth_pct"), label.alias("label"))
            .orderBy(F.desc_nulls_last("growth_pct"), F.asc("area")))


REGIONAL_GROWTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id),
cur AS (SELECT d.* FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu),
j AS (SELECT c.area, o.order_date, o.order_total FROM cur o JOIN (SELECT DISTINCT * FROM customers) c
      ON o.customer_id = c.customer_id
      WHERE o.order_date >= TIMESTAMP '2023-01-01 00:00:00' AND o.order_date < TIMESTAMP '2025-01-01 00:00:00'),
g AS (SELECT area,
             COALESCE(SUM(order_total) FILTER (WHERE order_date >= TIMESTAMP '2024-01-01 00:00:00'), 0) AS recent,
             COALESCE(SUM(order_total) FILTER (WHERE order_date < TIMESTAMP '2024-01-01 00:00:00'), 0) AS prior
      FROM j GROUP BY 1),
t AS (SELECT SUM(recent) AS tr, SUM(prior) AS tp FROM g),
i AS (SELECT g.*, CAST((recent - prior) * 100 AS HUGEINT) * 10000 AS x, CAST(prior * 100 AS HUGEINT) AS dd,
             CAST((tr - tp) * 100 AS HUGEINT) * 10000 AS tx, CAST(tp * 100 AS HUGEINT) AS td FROM g, t),
r AS (SELECT area, recent, prior,
             CAST(CAST(CASE WHEN (x < 0) <> (dd < 0) THEN -1 ELSE 1 END * ((2 * abs(x) + abs(dd)) // NULLIF(2 * abs(dd), 0))
                  AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS growth_pct,
             CAST(CAST(CASE WHEN (tx < 0) <> (td < 0) THEN -1 ELSE 1 END * ((2 * abs(tx) + abs(td)) // NULLIF(2 * abs(td), 0))
                  AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS overall
      FROM i)
SELECT area, CAST(recent AS DECIMAL(22,2)) AS revenue_recent, CAST(prior AS DECIMAL(22,2)) AS revenue_prior, growth_pct,
       CASE WHEN growth_pct IS NULL THEN NULL WHEN growth_pct > overall THEN 'high-growth' ELSE 'underperforming' END
         AS label
FROM r
"""


def area_scorecard(orders: DataFrame, customers: DataFrame, deliveries: DataFrame,
                   feedback: DataFrame) -> DataFrame:
    """One row per area: orders, revenue, customers, delivery punctuality and ratings.

    Deliveries and reviews are reduced to one row per order, attached to the
    current orders, and everything is summed per area in a single aggregate.
    """
    order_area = (current_orders(orders)
                  .join(customers.distinct().select("customer_id", "area"), "customer_id")
                  .select("order_id", "customer_id", "area", "order_total"))
    per_order_delivery = (deliveries.distinct().groupBy("order_id")
                          .agg(F.count(F.lit(1)).alias("d_rows"),
                               F.count(F.when(is_on_time(), True)).alias("d_on_time"),
                               F.sum("delivery_time_minutes").alias("d_sum"),
                               F.count("delivery_time_minutes").alias("d_cnt")))
    per_order_review = (feedback.distinct().groupBy("order_id")
                        .agg(F.count(F.lit(1)).alias("f_rows"), F.sum("rating").alias("r_sum"),
                             F.count("rating").alias("r_cnt")))
    grouped = (order_area.join(per_order_delivery, "order_id", "left")
               .join(per_order_review, "order_id", "left")
               .groupBy("area")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"),
                    F.count_distinct("customer_id").alias("customers"),
                    F.coalesce(F.sum("d_rows"), F.lit(0)).alias("deliveries"),
                    F.sum("d_on_time").alias("on_time"), F.sum("d_sum").alias("d_sum"),
                    F.sum("d_cnt").alias("d_cnt"),
                    F.coalesce(F.sum("f_rows"), F.lit(0)).alias("reviews"),
                    F.sum("r_sum").alias("r_sum"), F.sum("r_cnt").alias("r_cnt")))
    return (grouped.select("area", "orders", F.col("revenue").cast(MONEY).alias("revenue"), "customers",
                           F.col("deliveries").cast("bigint").alias("deliveries"),
                           pct("on_time", "deliveries").alias("on_time_pct"),
                           exact_ratio("d_sum", "d_cnt", dtype=AVG).alias("avg_delay"),
                           F.col("reviews").cast("bigint").alias("reviews"),
                           exact_ratio("r_sum", "r_cnt", dtype=RATING).alias("avg_rating"))
            .orderBy(F.desc("revenue"), F.asc("area")))


AREA_SCORECARD_SQL = """
WITH d0 AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d0 GROUP BY order_id),
cur AS (SELECT d0.* FROM d0 JOIN m ON d0.order_id = m.order_id AND d0.updated_at = m.mu),
oa AS (SELECT o.order_id, o.customer_id, c.area, o.order_total FROM cur o
       JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id),
dl AS (SELECT order_id, COUNT(*) AS d_rows, COUNT(*) FILTER (WHERE lower(trim(delivery_status)) = 'on time') AS ot,
              SUM(delivery_time_minutes) AS ds, COUNT(delivery_time_minutes) AS dn
       FROM (SELECT DISTINCT * FROM deliveries) x GROUP BY 1),
fb AS (SELECT order_id, COUNT(*) AS f_rows, SUM(rating) AS rs, COUNT(rating) AS rn
       FROM (SELECT DISTINCT * FROM feedback) y GROUP BY 1),
g AS (SELECT oa.area, COUNT(*) AS orders, SUM(order_total) AS revenue, COUNT(DISTINCT customer_id) AS customers,
             COALESCE(SUM(d_rows), 0) AS deliveries, SUM(ot) AS ot, SUM(ds) AS ds, SUM(dn) AS dn,
             COALESCE(SUM(f_rows), 0) AS reviews, SUM(rs) AS rs, SUM(rn) AS rn
      FROM oa LEFT JOIN dl ON oa.order_id = dl.order_id LEFT JOIN fb ON oa.order_id = fb.order_id GROUP BY 1)
SELECT area, orders, CAST(revenue AS DECIMAL(22,2)) AS revenue, customers, CAST(deliveries AS BIGINT) AS deliveries,
       CAST(CAST(((2 * CAST(ot AS HUGEINT) * 10000 + deliveries) // NULLIF(2 * deliveries, 0)) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(7,2)) AS on_time_pct,
       CAST(CAST(CASE WHEN ds < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST(ds AS HUGEINT)) * 100 + dn) // NULLIF(2 * dn, 0))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS avg_delay,
       CAST(reviews AS BIGINT) AS reviews,
       CAST(CAST(((2 * CAST(rs AS HUGEINT) * 100 + rn) // NULLIF(2 * rn, 0)) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(5,2)) AS avg_rating
FROM g
"""


def canonical_area(area="area"):
    """Area without surrounding white space of any script, in one case.

    Lower case alone leaves two letters whose spelling depends on case: the German
    sharp s, written SS in capitals, and the sigma at the end of a Greek word.
    """
    c = F.col(area) if isinstance(area, str) else area
    lower = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.replace(F.translate(lower, "\u03c2", "\u03c3"), F.lit("\u00df"), F.lit("ss"))


def area_name_variants(customers: DataFrame) -> DataFrame:
    """Areas stored in two or more spellings that differ only in case or surrounding spaces."""
    spellings = (customers.distinct().where(F.col("area").isNotNull())
                 .groupBy(canonical_area().alias("canonical_area"), "area")
                 .agg(F.count_distinct("customer_id").alias("spelling_customers")))
    ids = (customers.distinct().where(F.col("area").isNotNull())
           .groupBy(canonical_area().alias("canonical_area"))
           .agg(F.count_distinct("customer_id").alias("customers")))
    by_canonical = (spellings.groupBy("canonical_area")
                    .agg(F.count(F.lit(1)).alias("variants"),
                         F.min_by("area", F.struct(-F.col("spelling_customers"), F.col("area")))
                         .alias("most_common_spelling"))
                    .where(F.col("variants") >= 2))
    return (by_canonical.join(ids, "canonical_area")
            .select("canonical_area", "variants", "customers", "most_common_spelling")
            .orderBy("canonical_area"))


AREA_NAME_VARIANTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers WHERE area IS NOT NULL),
s AS (SELECT lower(regexp_replace(area, '^\\s+|\\s+$', '', 'g')) AS canonical_area, area,
             COUNT(DISTINCT customer_id) AS n FROM c GROUP BY 1, 2),
v AS (SELECT canonical_area, COUNT(*) AS variants,
             arg_min(area, (-n, area)) AS most_common_spelling FROM s GROUP BY 1 HAVING COUNT(*) >= 2),
k AS (SELECT lower(regexp_replace(area, '^\\s+|\\s+$', '', 'g')) AS canonical_area,
             COUNT(DISTINCT customer_id) AS customers FROM c GROUP BY 1)
SELECT v.canonical_area, v.variants, k.customers, v.most_common_spelling
FROM v JOIN k ON v.canonical_area = k.canonical_area
"""
