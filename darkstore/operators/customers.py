"""Customer analyses: top spenders, repeat behaviour, risk, value, retention, growth.

Facts are reduced to one row per customer (or customer and month) before they
meet the customer table. That keeps the join inputs small and removes hot keys:
a business account with a third of all orders becomes a single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darkstore.functions.exact import exact_mean, exact_ratio, pct
from darkstore.functions.ranks import cumulative_counts
from darkstore.session import shared_dir
from darkstore.functions.rows import current_orders, is_late, is_on_time, month_text

MONEY = "decimal(22,2)"
AVG_MONEY = "decimal(14,2)"
RATING = "decimal(5,2)"

def _whole():
    """A window over all rows; only ever applied to small grouped results."""
    return Window.partitionBy()


def top_customers(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest total order value (ties by customer_id).

    Every joined row counts: orders are summed per customer first and the sum is
    repeated for each matching customer row, exactly as a row-level join would.
    """
    per_customer = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.sum("order_total").alias("value"), F.count("order_id").alias("n_orders")))
    joined = per_customer.join(customers.select("customer_id", "customer_name", "customer_segment"),
                               "customer_id")
    return (joined.groupBy("customer_id", "customer_name", "customer_segment")
            .agg(F.sum("value").cast(MONEY).alias("total_order_value"),
                 F.sum("n_orders").alias("total_orders"))
            .orderBy(F.desc("total_order_value"), F.asc("customer_id"))
            .limit(n))


TOP_CUSTOMERS_SQL = """
SELECT c.customer_id, c.customer_name, c.customer_segment,
       CAST(SUM(o.order_total) AS DECIMAL(22,2)) AS total_order_value, COUNT(o.order_id) AS total_orders
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2, 3
ORDER BY total_order_value DESC, c.customer_id ASC
LIMIT 10
"""


def repeat_vs_one_time(orders: DataFrame) -> DataFrame:
    """Customers (null customer_id one group) with exactly one order row versus more."""
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    kind = F.when(F.col("rows") == 1, F.lit("One-time")).otherwise(F.lit("Repeat"))
    return (per_customer.groupBy(kind.alias("customer_type"))
            .agg(F.count(F.lit(1)).alias("num_customers"))
            .orderBy("customer_type"))


REPEAT_VS_ONE_TIME_SQL = """
SELECT CASE WHEN n = 1 THEN 'One-time' ELSE 'Repeat' END AS customer_type, COUNT(*) AS num_customers
FROM (SELECT customer_id, COUNT(*) AS n FROM shop_orders GROUP BY customer_id) s
GROUP BY 1
"""


def _at_risk_reviews(feedback: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Negative reviews whose own order has a delivery that was not exactly 'On Time'."""
    late = (deliveries.where(F.col("delivery_status").isNotNull()
                             & (F.col("delivery_status") != F.lit("On Time")))
            .select("order_id"))
    negative = feedback.where(F.col("sentiment") == F.lit("Negative"))
    return negative.join(late, "order_id", "left_semi")


def at_risk_by_segment(feedback: DataFrame, deliveries: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customers per segment with a negative review on a late order."""
    reviewers = _at_risk_reviews(feedback, deliveries).select("customer_id").distinct()
    return (reviewers.join(customers.select("customer_id", "customer_segment"), "customer_id")
            .groupBy("customer_segment")
            .agg(F.count_distinct("customer_id").alias("at_risk_customers"))
            .orderBy(F.desc("at_risk_customers"), F.asc("customer_segment")))


AT_RISK_BY_SEGMENT_SQL = """
SELECT c.customer_segment, COUNT(DISTINCT f.customer_id) AS at_risk_customers
FROM feedback f
JOIN deliveries d ON f.order_id = d.order_id
JOIN customers c ON f.customer_id = c.customer_id
WHERE f.sentiment = 'Negative' AND d.delivery_status IS NOT NULL AND d.delivery_status <> 'On Time'
GROUP BY 1
"""


def at_risk_customers(feedback: DataFrame, deliveries: DataFrame, customers: DataFrame) -> DataFrame:
    """The customers behind ``at_risk_by_segment``: reviews and the latest such review."""
    per_customer = (_at_risk_reviews(feedback, deliveries).groupBy("customer_id")
                    .agg(F.count_distinct("feedback_id").alias("at_risk_reviews"),
                         F.max("feedback_date").alias("last_at_risk_review")))
    profile = customers.select("customer_id", "customer_segment", "area").dropDuplicates(["customer_id"])
    return (per_customer.join(profile, "customer_id")
            .select("customer_id", "customer_segment", "area", "at_risk_reviews",
                    F.col("last_at_risk_review").cast("timestamp").alias("last_at_risk_review"))
            .orderBy(F.desc("at_risk_reviews"), F.asc("customer_id")))


AT_RISK_CUSTOMERS_SQL = """
WITH m AS (
  SELECT f.customer_id, COUNT(DISTINCT f.feedback_id) AS at_risk_reviews, MAX(f.feedback_date) AS last_at_risk_review
  FROM feedback f
  WHERE f.sentiment = 'Negative' AND f.order_id IN (
      SELECT order_id FROM deliveries WHERE delivery_status IS NOT NULL AND delivery_status <> 'On Time')
    AND f.customer_id IN (SELECT customer_id FROM customers)
  GROUP BY 1),
c AS (SELECT DISTINCT customer_id, customer_segment, area FROM customers)
SELECT m.customer_id, c.customer_segment, c.area, m.at_risk_reviews, m.last_at_risk_review
FROM m JOIN c ON m.customer_id = c.customer_id
"""


def unhappy_high_spenders(orders: DataFrame, feedback: DataFrame, customers: DataFrame,
                          n: int = 10) -> DataFrame:
    """Customers whose mean order value is above, and mean rating below, the global means.

    The global means are over all fact rows (not means of customer means) and the
    comparisons are exact and strict: ``sum_c / n_c > S / N`` is tested as
    ``sum_c * N > S * n_c``. The two global figures are scalar subqueries.
    """
    spend = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.sum("order_total").alias("spend"), F.count("order_total").alias("n_orders")))
    rated = (feedback.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.sum("rating").alias("rating_sum"), F.count("rating").alias("n_ratings")))
    total_spend = orders.agg(F.sum("order_total")).scalar()
    total_orders = orders.agg(F.count("order_total")).scalar()
    total_rating = feedback.agg(F.sum("rating")).scalar()
    total_ratings = feedback.agg(F.count("rating")).scalar()
    qualified = (spend.join(rated, "customer_id")
                 .where((F.col("n_orders") > 0) & (F.col("n_ratings") > 0))
                 .where(F.col("spend") * total_orders > total_spend * F.col("n_orders"))
                 .where(F.col("rating_sum") * total_ratings < total_rating * F.col("n_ratings")))
    joined = qualified.join(customers.select("customer_id", "customer_name", "customer_segment"), "customer_id")
    return (joined.orderBy((F.col("spend") / F.col("n_orders")).desc(), F.asc("customer_id"))
            .limit(n)
            .select("customer_id", "customer_name", "customer_segment",
                    exact_ratio("spend", "n_orders", dtype=AVG_MONEY).alias("avg_order_value"),
                    exact_ratio("rating_sum", "n_ratings", dtype=RATING).alias("avg_rating")))


UNHAPPY_HIGH_SPENDERS_SQL = """
WITH s AS (SELECT customer_id, SUM(order_total) AS spend, COUNT(order_total) AS n_orders
           FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT customer_id, SUM(rating) AS rating_sum, COUNT(rating) AS n_ratings
      FROM feedback WHERE customer_id IS NOT NULL GROUP BY 1),
g AS (SELECT (SELECT SUM(order_total) FROM shop_orders) AS ts, (SELECT COUNT(order_total) FROM shop_orders) AS tn,
             (SELECT SUM(rating) FROM feedback) AS tr, (SELECT COUNT(rating) FROM feedback) AS tc),
q AS (SELECT s.*, r.rating_sum, r.n_ratings FROM s JOIN r ON s.customer_id = r.customer_id, g
      WHERE s.n_orders > 0 AND r.n_ratings > 0 AND s.spend * g.tn > g.ts * s.n_orders
        AND r.rating_sum * g.tc < g.tr * r.n_ratings),
j AS (SELECT c.customer_id, c.customer_name, c.customer_segment, q.spend, q.n_orders, q.rating_sum, q.n_ratings,
             CAST(q.spend * 100 AS HUGEINT) AS xa, CAST(q.rating_sum AS HUGEINT) * 100 AS xr
      FROM q JOIN customers c ON q.customer_id = c.customer_id
      ORDER BY CAST(q.spend * 100 AS HUGEINT) * 1000000000000 // q.n_orders DESC, c.customer_id ASC LIMIT 10)
SELECT customer_id, customer_name, customer_segment,
       CAST(CAST(CASE WHEN xa < 0 THEN -1 ELSE 1 END * ((2 * abs(xa) + n_orders) // (2 * n_orders)) AS DECIMAL(20,0))
            * 0.01 AS DECIMAL(14,2)) AS avg_order_value,
       CAST(CAST(CASE WHEN xr < 0 THEN -1 ELSE 1 END * ((2 * abs(xr) + n_ratings) // (2 * n_ratings)) AS DECIMAL(20,0))
            * 0.01 AS DECIMAL(5,2)) AS avg_rating
FROM j
"""


def _per_customer_current(orders: DataFrame) -> DataFrame:
    """Current orders of known (non-null) customers reduced to one row per customer."""
    return (current_orders(orders).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum("order_total").alias("lifetime_value"), F.count(F.lit(1)).alias("orders"),
                 F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")))


def segment_profile(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per stored segment: customers, ordering customers, share of all customers, revenue."""
    custs = customers.distinct()
    per_customer = _per_customer_current(orders)
    joined = custs.select("customer_id", "customer_segment").join(per_customer, "customer_id", "left")
    grouped = (joined.groupBy("customer_segment")
               .agg(F.count_distinct("customer_id").alias("customers"),
                    F.count_distinct(F.when(F.col("orders") > 0, F.col("customer_id"))).alias("ordering_customers"),
                    F.coalesce(F.sum("lifetime_value"), F.lit(0)).alias("revenue")))
    return (grouped.select("customer_segment", "customers", "ordering_customers",
                           # Rows equal in customer_id are copies, so each customer is in one
                           # segment and the segments' counts add up to all customers.
                           pct("customers", F.sum("customers").over(_whole())).alias("pct_of_customers"),
                           F.col("revenue").cast(MONEY).alias("revenue"),
                           exact_ratio("revenue", "customers", dtype=MONEY).alias("revenue_per_customer"))
            .orderBy(F.desc("customers"), F.asc("customer_segment")))


SEGMENT_PROFILE_SQL = """
WITH cur AS (
  WITH d AS (SELECT DISTINCT * FROM shop_orders),
  m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id)
  SELECT d.* FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu),
pc AS (SELECT customer_id, SUM(order_total) AS rev, COUNT(*) AS n FROM cur WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT c.customer_segment, COUNT(DISTINCT c.customer_id) AS customers,
             COUNT(DISTINCT CASE WHEN pc.n > 0 THEN c.customer_id END) AS ordering_customers,
             COALESCE(SUM(pc.rev), 0) AS revenue
      FROM c LEFT JOIN pc ON c.customer_id = pc.customer_id GROUP BY 1),
t AS (SELECT COUNT(DISTINCT customer_id) AS allc FROM customers),
i AS (SELECT g.*, CAST(customers AS HUGEINT) * 10000 AS xp, allc AS dp, CAST(revenue * 100 AS HUGEINT) AS xr FROM g, t)
SELECT customer_segment, customers, ordering_customers,
       CAST(CAST(((2 * xp + dp) // NULLIF(2 * dp, 0)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2)) AS pct_of_customers,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(CASE WHEN xr < 0 THEN -1 ELSE 1 END * ((2 * abs(xr) + customers) // NULLIF(2 * customers, 0))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS revenue_per_customer
FROM i
"""


def order_frequency(orders: DataFrame) -> DataFrame:
    """Histogram of distinct orders per ordering customer, with percent of customers."""
    per_customer = (orders.where(F.col("customer_id").isNotNull())
                    .select("customer_id", "order_id").distinct()
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count")))
    hist = per_customer.groupBy("order_count").agg(F.count(F.lit(1)).alias("num_customers"))
    return (hist.select("order_count", "num_customers",
                        pct("num_customers", F.sum("num_customers").over(_whole())).alias("pct"))
            .orderBy("order_count"))


ORDER_FREQUENCY_SQL = """
WITH pc AS (SELECT customer_id, COUNT(DISTINCT order_id) AS order_count FROM shop_orders
            WHERE customer_id IS NOT NULL GROUP BY 1),
h AS (SELECT order_count, COUNT(*) AS num_customers FROM pc GROUP BY 1),
i AS (SELECT *, CAST(num_customers AS HUGEINT) * 10000 AS x, SUM(num_customers) OVER () AS d FROM h)
SELECT order_count, num_customers,
       CAST(CAST(((2 * x + d) // (2 * d)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2)) AS pct
FROM i
"""


def _customer_months(orders: DataFrame) -> DataFrame:
    """Current orders of known customers as one row per (customer, month) with its
    revenue and the customer's first order month.

    The first month comes from a window over the customer's month rows; a
    customer has at most one row per calendar month, so even the busiest account
    gives that window only a handful of rows.
    """
    cm = (current_orders(orders).where(F.col("customer_id").isNotNull())
          .groupBy("customer_id", month_text("order_date").alias("month"))
          .agg(F.sum("order_total").alias("revenue")))
    return cm.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))


def new_vs_returning(orders: DataFrame) -> DataFrame:
    """Per month: customers and revenue of new (first-order month) and returning customers."""
    cm = _customer_months(orders)
    kind = F.when(F.col("month") == F.col("first_month"), F.lit("New")).otherwise(F.lit("Returning"))
    return (cm.groupBy("month", kind.alias("customer_type"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(MONEY).alias("revenue"))
            .orderBy("month", "customer_type"))


CUSTOMER_MONTHS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id),
cur AS (SELECT d.* FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu),
cm AS (SELECT customer_id, strftime(order_date, '%Y-%m') AS month, SUM(order_total) AS revenue
       FROM cur WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT *, MIN(month) OVER (PARTITION BY customer_id) AS first_month FROM cm
"""

NEW_VS_RETURNING_SQL = """
WITH cm AS (""" + CUSTOMER_MONTHS_SQL + """)
SELECT month, CASE WHEN month = first_month THEN 'New' ELSE 'Returning' END AS customer_type,
       COUNT(*) AS customers, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue
FROM cm GROUP BY 1, 2
"""


def customer_lifetime_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Historical value per ordering customer: spend, orders, mean order value, tenure."""
    per_customer = _per_customer_current(orders)
    profile = customers.select("customer_id", "customer_name", "customer_segment").dropDuplicates(["customer_id"])
    return (per_customer.join(profile, "customer_id", "left")
            .select("customer_id", "customer_name", "customer_segment",
                    F.col("lifetime_value").cast(MONEY).alias("lifetime_value"), "orders",
                    exact_ratio("lifetime_value", "orders", dtype=AVG_MONEY).alias("avg_order_value"),
                    F.col("first_order_date").cast("timestamp").alias("first_order_date"),
                    F.col("last_order_date").cast("timestamp").alias("last_order_date"),
                    F.datediff(F.to_date("last_order_date"), F.to_date("first_order_date"))
                    .cast("int").alias("tenure_days"))
            .orderBy(F.desc("lifetime_value"), F.asc("customer_id")))


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id),
cur AS (SELECT d.* FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu),
pc AS (SELECT customer_id, SUM(order_total) AS lv, COUNT(*) AS orders, MIN(order_date) AS fo, MAX(order_date) AS lo
       FROM cur WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT customer_id, customer_name, customer_segment FROM customers)
SELECT pc.customer_id, c.customer_name, c.customer_segment, CAST(lv AS DECIMAL(22,2)) AS lifetime_value, orders,
       CAST(CAST(CASE WHEN lv < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST(lv * 100 AS HUGEINT)) + orders) // (2 * orders))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS avg_order_value,
       fo AS first_order_date, lo AS last_order_date,
       CAST(date_diff('day', CAST(fo AS DATE), CAST(lo AS DATE)) AS INTEGER) AS tenure_days
FROM pc LEFT JOIN c ON pc.customer_id = c.customer_id
"""


def _months_between(later, earlier):
    """Whole calendar months from 'yyyy-MM' ``earlier`` to 'yyyy-MM' ``later``."""
    def index(c):
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    return (index(later) - index(earlier)).cast("int")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order cohort that orders again n calendar months later."""
    cm = _customer_months(orders)
    grouped = (cm.groupBy(F.col("first_month").alias("cohort_month"),
                          _months_between(F.col("month"), F.col("first_month")).alias("months_since"))
               .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return (grouped.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "active_customers", "cohort_size",
                    pct("active_customers", "cohort_size").alias("retention_pct"))
            .orderBy("cohort_month", "months_since"))


COHORT_RETENTION_SQL = """
WITH cm AS (""" + CUSTOMER_MONTHS_SQL + """),
g AS (SELECT first_month AS cohort_month,
             CAST((CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER))
                - (CAST(substr(first_month, 1, 4) AS INTEGER) * 12 + CAST(substr(first_month, 6, 2) AS INTEGER))
                AS INTEGER) AS months_since,
             COUNT(*) AS active_customers
      FROM cm GROUP BY 1, 2),
s AS (SELECT *, MAX(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month)
               AS cohort_size FROM g)
SELECT cohort_month, months_since, active_customers, cohort_size,
       CAST(CAST(((2 * CAST(active_customers AS HUGEINT) * 10000 + cohort_size) // (2 * cohort_size))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2)) AS retention_pct
FROM s
"""


def customer_growth(orders: DataFrame) -> DataFrame:
    """Per calendar month in range: new, active and cumulative customers."""
    from darkstore.operators.sales import _month_spine

    cm = _customer_months(orders)
    per_month = (cm.groupBy("month")
                 .agg(F.count(F.lit(1)).alias("active_customers"),
                      F.count(F.when(F.col("month") == F.col("first_month"), True)).alias("new_customers")))
    filled = (_month_spine(per_month).join(per_month, "month", "left")
              .select("month", F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
                      F.coalesce("active_customers", F.lit(0)).alias("active_customers")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    return (filled.withColumn("cumulative_customers", F.sum("new_customers").over(running))
            .orderBy("month"))


CUSTOMER_GROWTH_SQL = """
WITH cm AS (""" + CUSTOMER_MONTHS_SQL + """),
pm AS (SELECT month, COUNT(*) AS active_customers, COUNT(*) FILTER (WHERE month = first_month) AS new_customers
       FROM cm GROUP BY 1),
b AS (SELECT MIN(CAST(month || '-01' AS DATE)) AS lo, MAX(CAST(month || '-01' AS DATE)) AS hi FROM pm),
s AS (SELECT strftime(CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE), '%Y-%m') AS month FROM b),
f AS (SELECT s.month, COALESCE(pm.new_customers, 0) AS new_customers, COALESCE(pm.active_customers, 0) AS active_customers
      FROM s LEFT JOIN pm ON s.month = pm.month)
SELECT month, new_customers, active_customers,
       CAST(SUM(new_customers) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_customers
FROM f
"""


def customer_360(customers: DataFrame, orders: DataFrame, deliveries: DataFrame,
                 feedback: DataFrame) -> DataFrame:
    """One wide profile per customer: identity, spend, recency, reviews, late deliveries."""
    custs = customers.distinct()
    cur = current_orders(orders).where(F.col("customer_id").isNotNull())
    late_per_order = (deliveries.distinct().where(is_late())
                      .groupBy("order_id").agg(F.count(F.lit(1)).alias("late")))
    # One pass over the current orders: the late counts join on order_id, by which
    # the current orders are already partitioned, then one aggregate per customer.
    spend = (cur.select("order_id", "customer_id", "order_total", "order_date")
             .join(late_per_order, "order_id", "left")
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                         F.sum("order_total").alias("lifetime_value"),
                                         F.max("order_date").alias("last_order_date"),
                                         F.sum(F.coalesce("late", F.lit(0))).alias("late_deliveries")))
    reviews = (feedback.distinct().where(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("reviews"),
                    exact_mean("rating", dtype=RATING).alias("avg_rating"),
                    F.count(F.when(F.col("sentiment") == F.lit("Negative"), True)).alias("negative_reviews")))
    profile = custs.select("customer_id", "customer_name", "customer_segment", "area", "zone") \
        .dropDuplicates(["customer_id"])
    return (profile.join(spend, "customer_id", "left")
            .join(reviews, "customer_id", "left")
            .select("customer_id", "customer_name", "customer_segment", "area", "zone",
                    F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("lifetime_value", F.lit(0)).cast(MONEY).alias("lifetime_value"),
                    F.col("last_order_date").cast("timestamp").alias("last_order_date"),
                    F.coalesce("late_deliveries", F.lit(0)).alias("late_deliveries"),
                    F.coalesce("reviews", F.lit(0)).alias("reviews"),
                    "avg_rating",
                    F.coalesce("negative_reviews", F.lit(0)).alias("negative_reviews")))


CUSTOMER_360_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id),
cur AS (SELECT d.* FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu WHERE d.customer_id IS NOT NULL),
sp AS (SELECT customer_id, COUNT(*) AS orders, SUM(order_total) AS lv, MAX(order_date) AS lo FROM cur GROUP BY 1),
lt AS (SELECT cur.customer_id, COUNT(*) AS late FROM cur JOIN (SELECT DISTINCT * FROM deliveries) dl
       ON cur.order_id = dl.order_id
       WHERE dl.delivery_status IS NOT NULL AND lower(trim(dl.delivery_status)) <> 'on time' GROUP BY 1),
rv AS (SELECT customer_id, COUNT(*) AS reviews, SUM(rating) AS rs, COUNT(rating) AS rc,
              COUNT(*) FILTER (WHERE sentiment = 'Negative') AS neg
       FROM (SELECT DISTINCT * FROM feedback) f WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT customer_id, customer_name, customer_segment, area, zone FROM customers)
SELECT c.customer_id, c.customer_name, c.customer_segment, c.area, c.zone,
       COALESCE(sp.orders, 0) AS orders, CAST(COALESCE(sp.lv, 0) AS DECIMAL(22,2)) AS lifetime_value,
       sp.lo AS last_order_date, COALESCE(lt.late, 0) AS late_deliveries, COALESCE(rv.reviews, 0) AS reviews,
       CAST(CAST(((2 * CAST(rv.rs AS HUGEINT) * 100 + rv.rc) // NULLIF(2 * rv.rc, 0)) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(5,2)) AS avg_rating,
       COALESCE(rv.neg, 0) AS negative_reviews
FROM c LEFT JOIN sp ON c.customer_id = sp.customer_id LEFT JOIN lt ON c.customer_id = lt.customer_id
LEFT JOIN rv ON c.customer_id = rv.customer_id
"""


def rfm_scores(orders: DataFrame, as_of: dt.date = dt.date(2025, 1, 1), buckets: int = 64) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per ordering customer.

    ``f_score = ceil(5 * #(frequency <= own) / N)``, likewise ``m_score``, and
    ``r_score = ceil(5 * #(recency_days >= own) / N)``; equal values score alike.
    The cumulative counts come from ``cumulative_counts``, exact and distributed.
    """
    per_customer = (current_orders(orders).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("frequency"), F.sum("order_total").alias("monetary"),
                         F.max("order_date").alias("last_order")))
    base = per_customer.select(
        "customer_id", "frequency", F.col("monetary").cast(MONEY).alias("monetary"),
        F.datediff(F.lit(as_of), F.to_date("last_order")).cast("int").alias("recency_days"))
    # One row per customer, read five times below: written once to the shared
    # checkpoint folder so the order history is deduplicated and grouped once.
    shared_dir(base.sparkSession)
    base = base.checkpoint()
    n = base.agg(F.count(F.lit(1))).scalar()

    def score(cum):
        return F.call_function("div", F.col(cum) * 5 + n - 1, n).cast("int")

    r = cumulative_counts(base, "recency_days", descending=True, buckets=buckets, out="r_cum")
    f = cumulative_counts(base, "frequency", buckets=buckets, out="f_cum")
    m = cumulative_counts(base, "monetary", buckets=buckets, out="m_cum")
    return (base.join(r.select("recency_days", "r_cum"), "recency_days")
            .join(f.select("frequency", "f_cum"), "frequency")
            .join(m.select("monetary", "m_cum"), "monetary")
            .select("customer_id", "recency_days", "frequency", "monetary",
                    score("r_cum").alias("r_score"), score("f_cum").alias("f_score"),
                    score("m_cum").alias("m_score")))


RFM_SCORES_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id),
cur AS (SELECT d.* FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu WHERE d.customer_id IS NOT NULL),
b AS (SELECT customer_id, COUNT(*) AS frequency, CAST(SUM(order_total) AS DECIMAL(22,2)) AS monetary,
             CAST(date_diff('day', CAST(MAX(order_date) AS DATE), DATE '2025-01-01') AS INTEGER) AS recency_days
      FROM cur GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM b),
c AS (SELECT b.*,
             COUNT(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rc,
             COUNT(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fc,
             COUNT(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mc
      FROM b)
SELECT customer_id, recency_days, frequency, monetary,
       CAST((5 * rc + n - 1) // n AS INTEGER) AS r_score, CAST((5 * fc + n - 1) // n AS INTEGER) AS f_score,
       CAST((5 * mc + n - 1) // n AS INTEGER) AS m_score
FROM c, n
"""


def first_order_experience(orders: DataFrame, deliveries: DataFrame, feedback: DataFrame, days: int = 90) -> DataFrame:
    """How many customers came back within ``days`` days, by how their first order was delivered and reviewed.

    Customers whose first order is less than ``days`` days old at the latest order date are
    left out, as they may still return.
    """
    cur = current_orders(orders.select("order_id", "customer_id", "order_date", "updated_at")).where(F.col("customer_id").isNotNull())
    # The first two orders tell whether a customer came back; Spark drops others before the shuffle.
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date", "order_id"))
    firsts = (cur.withColumn("place", place).where("place <= 2").groupBy("customer_id")
              .agg(F.min(F.struct("place", "order_id", "order_date")).alias("first"),
                   F.max(F.when(F.col("place") == 2, F.col("order_date"))).alias("next")))
    until = F.col("first.order_date") + F.make_dt_interval(F.lit(days))
    latest = orders.agg(F.max("order_date").alias("latest"))
    firsts = (firsts.crossJoin(F.broadcast(latest)).where(until <= F.col("latest"))  # one row
              .select(F.col("first.order_id").alias("order_id"), F.coalesce(F.col("next") <= until, F.lit(False)).alias("returned")))
    status = deliveries.select("order_id", "delivery_status").distinct()
    negative = feedback.groupBy("order_id").agg(F.max(F.coalesce(F.col("sentiment") == "Negative", F.lit(False))).alias("negative"))
    delivery = F.when(F.col("delivery_status").isNull(), "unknown").when(is_on_time(), "on time").otherwise("late")
    review = F.when(F.col("negative"), "negative").when(F.col("negative").isNull(), "none").otherwise("other")
    return (firsts.join(status, "order_id", "left").join(negative, "order_id", "left")
            .groupBy(delivery.alias("delivery"), review.alias("review"))
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if("returned").alias("returned"))
            .withColumn("returned_pct", pct("returned", "customers")))


FIRST_ORDER_EXPERIENCE_SQL = """
WITH m AS (SELECT order_id, MAX(updated_at) AS updated_at FROM shop_orders GROUP BY 1),
o AS (SELECT DISTINCT s.* FROM shop_orders s JOIN m USING (order_id, updated_at) WHERE customer_id IS NOT NULL),
f AS (SELECT * FROM o QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1),
x AS (SELECT f.order_id, EXISTS (SELECT 1 FROM o WHERE o.customer_id = f.customer_id AND o.order_id <> f.order_id
                                 AND o.order_date <= f.order_date + INTERVAL 90 DAY) AS returned
      FROM f WHERE f.order_date + INTERVAL 90 DAY <= (SELECT MAX(order_date) FROM shop_orders)),
r AS (SELECT order_id, BOOL_OR(sentiment IS NOT DISTINCT FROM 'Negative') AS negative FROM feedback GROUP BY 1),
g AS (SELECT CASE WHEN d.delivery_status IS NULL THEN 'unknown' WHEN lower(trim(d.delivery_status)) = 'on time' THEN 'on time'
                  ELSE 'late' END AS delivery,
             CASE WHEN r.negative THEN 'negative' WHEN r.order_id IS NULL THEN 'none' ELSE 'other' END AS review,
             COUNT(*) AS customers, COUNT(*) FILTER (WHERE returned) AS returned
      FROM x LEFT JOIN (SELECT DISTINCT order_id, delivery_status FROM deliveries) d USING (order_id) LEFT JOIN r USING (order_id)
      GROUP BY 1, 2)
SELECT *, CAST(CAST((2 * returned * 10000 + customers) // (2 * customers) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2)) AS returned_pct
FROM g
"""


def reorder_reminders(orders: DataFrame, order_items: DataFrame, min_days: int = 3) -> DataFrame:
    """When each customer is due to buy a regular product again, by the median gap between purchases.

    Products bought on at least ``min_days`` dates are regular. A customer's dates of one
    product are collected as a set, which never has more entries than the calendar has days.
    """
    if min_days < 2:
        raise ValueError("min_days must be at least 2, as one date has no gap")
    bought = current_orders(orders).where(F.col("customer_id").isNotNull()) \
        .select("order_id", "customer_id", F.to_date("order_date").alias("day"))
    days = (order_items.where(F.col("quantity") > 0).select("order_id", "product_id").join(bought, "order_id")
            .groupBy("customer_id", "product_id").agg(F.array_sort(F.collect_set("day")).alias("days"))
            .where(F.size("days") >= min_days))
    gaps = F.array_sort(F.zip_with(F.slice("days", 2, F.size("days")), F.slice("days", 1, F.size("days") - 1),
                                   lambda later, earlier: F.date_diff(later, earlier)))
    n = F.size("gaps")
    middle = F.get("gaps", F.floor((n - 1) / 2).cast("int")) + F.get("gaps", F.floor(n / 2).cast("int"))
    last = F.element_at("days", -1)
    return (days.withColumn("gaps", gaps).withColumn("two_gaps", middle)
            .select("customer_id", "product_id", F.size("days").cast("bigint").alias("buying_days"), last.alias("last_bought"),
                    (F.col("two_gaps") / 2).cast("decimal(10,1)").alias("usual_gap_days"),
                    F.date_add(last, F.ceil(F.col("two_gaps") / 2).cast("int")).alias("due_date")))


REORDER_REMINDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id),
cur AS (SELECT d.* FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu),
b AS (SELECT DISTINCT cur.customer_id, l.product_id, CAST(cur.order_date AS DATE) AS day
      FROM order_items l JOIN cur ON l.order_id = cur.order_id
      WHERE l.quantity > 0 AND cur.customer_id IS NOT NULL),
g AS (SELECT *, day - LAG(day) OVER (PARTITION BY customer_id, product_id ORDER BY day) AS gap FROM b)
SELECT customer_id, product_id, COUNT(*) AS buying_days, MAX(day) AS last_bought,
       CAST(MEDIAN(gap) AS DECIMAL(10,1)) AS usual_gap_days,
       MAX(day) + CAST(CEIL(MEDIAN(gap)) AS INTEGER) AS due_date
FROM g GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""
