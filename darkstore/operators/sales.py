"""Sales analyses: revenue by segment and payment method, monthly trends, headline KPIs.

Two readings of the order feed are used, as each analysis defines:

* raw rows - every stored ``shop_orders`` row counts, repeats included
  (the segment, payment and monthly reports);
* current orders - exact repeats dropped and only each order's latest version
  kept (``current_orders``), for the dashboard measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darkstore.functions.exact import exact_ratio, pct
from darkstore.functions.rows import current_orders, month_text

MONEY = "decimal(22,2)"
AVG_MONEY = "decimal(14,2)"

def _whole():
    """A window over all rows; only ever applied to small grouped results."""
    return Window.partitionBy()


def revenue_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order revenue and distinct orders per customer segment, highest revenue first.

    Every joined row counts (a repeated order row, or a customer with two rows,
    adds the total again). Orders are first reduced to one row per
    (customer, order) so a very active customer does not fan rows into the join.
    """
    per_order = (orders.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "order_id")
                 .agg(F.sum("order_total").alias("revenue")))
    joined = per_order.join(customers.select("customer_id", "customer_segment"), "customer_id")
    return (joined.groupBy("customer_segment")
            .agg(F.sum("revenue").cast(MONEY).alias("total_revenue"),
                 F.count_distinct("order_id").alias("total_orders"))
            .orderBy(F.desc("total_revenue"), F.asc("customer_segment")))


REVENUE_BY_SEGMENT_SQL = """
SELECT c.customer_segment,
       CAST(SUM(o.order_total) AS DECIMAL(22,2)) AS total_revenue,
       COUNT(DISTINCT o.order_id) AS total_orders
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_segment
"""


def payment_method_share(orders: DataFrame) -> DataFrame:
    """Revenue per stored payment method and its exact percent of all revenue."""
    grouped = orders.groupBy("payment_method").agg(F.sum("order_total").alias("revenue"))
    return (grouped
            .withColumn("pct_of_revenue", pct("revenue", F.sum("revenue").over(_whole())))
            .select("payment_method", F.col("revenue").cast(MONEY).alias("revenue"), "pct_of_revenue")
            .orderBy(F.desc("revenue"), F.asc("payment_method")))


PAYMENT_METHOD_SHARE_SQL = """
WITH g AS (SELECT payment_method, SUM(order_total) AS revenue FROM shop_orders GROUP BY payment_method),
t AS (SELECT SUM(order_total) AS total FROM shop_orders),
i AS (SELECT payment_method, revenue, CAST(revenue * 100 AS HUGEINT) * 10000 AS x,
             CAST(total * 100 AS HUGEINT) AS d FROM g, t)
SELECT payment_method, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(CASE WHEN (x < 0) <> (d < 0) THEN -1 ELSE 1 END
            * ((2 * abs(x) + abs(d)) // NULLIF(2 * abs(d), 0)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2))
         AS pct_of_revenue
FROM i
"""


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Rows, revenue and mean order value per 'yyyy-MM' of order_date, oldest first."""
    return (orders.groupBy(month_text("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("order_total").alias("revenue"))
            .select("month", "total_orders", F.col("revenue").cast(MONEY).alias("revenue"),
                    exact_ratio("revenue", "total_orders", dtype=AVG_MONEY).alias("avg_order_value"))
            .orderBy("month"))


MONTHLY_SALES_SQL = """
WITH g AS (SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS total_orders,
                  SUM(order_total) AS revenue FROM shop_orders GROUP BY 1),
i AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS x, total_orders AS d FROM g)
SELECT month, total_orders, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(CASE WHEN x < 0 THEN -1 ELSE 1 END * ((2 * abs(x) + d) // (2 * d)) AS DECIMAL(20,0))
            * 0.01 AS DECIMAL(14,2)) AS avg_order_value
FROM i
"""


def nth_highest_order_value(orders: DataFrame, n: int = 2) -> DataFrame:
    """The n-th highest distinct order_total; no row when there are fewer distinct values."""
    if n < 1:
        raise ValueError("n must be at least 1")
    distinct_totals = orders.select("order_total").where(F.col("order_total").isNotNull()).distinct()
    return distinct_totals.orderBy(F.desc("order_total")).offset(n - 1).limit(1)


NTH_HIGHEST_ORDER_VALUE_SQL = """
SELECT order_total FROM (SELECT DISTINCT order_total FROM shop_orders WHERE order_total IS NOT NULL)
ORDER BY order_total DESC LIMIT 1 OFFSET 1
"""


def executive_kpis(orders: DataFrame) -> DataFrame:
    """One row of headline figures over current orders."""
    cur = current_orders(orders)
    return (cur.agg(F.count(F.lit(1)).alias("total_orders"),
                    F.sum("order_total").alias("total_revenue"),
                    F.count_distinct("customer_id").alias("active_customers"))
            .select("total_orders", F.col("total_revenue").cast(MONEY).alias("total_revenue"),
                    exact_ratio("total_revenue", "total_orders", dtype=AVG_MONEY).alias("avg_order_value"),
                    "active_customers"))


# Current orders: exact repeats dropped, then each order's latest version.
CURRENT_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id)
SELECT d.* FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu
"""

EXECUTIVE_KPIS_SQL = """
WITH cur AS (""" + CURRENT_ORDERS_SQL + """),
a AS (SELECT COUNT(*) AS total_orders, SUM(order_total) AS total_revenue,
             COUNT(DISTINCT customer_id) AS active_customers FROM cur),
i AS (SELECT *, CAST(total_revenue * 100 AS HUGEINT) AS x, total_orders AS d FROM a)
SELECT total_orders, CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue,
       CAST(CAST(CASE WHEN x < 0 THEN -1 ELSE 1 END * ((2 * abs(x) + d) // NULLIF(2 * d, 0)) AS DECIMAL(20,0))
            * 0.01 AS DECIMAL(14,2)) AS avg_order_value,
       active_customers
FROM i
"""


def _month_spine(months: DataFrame, month_col: str = "month") -> DataFrame:
    """Every 'yyyy-MM' from the first to the last month present in ``months``.

    Built from the data's own bounds with ``sequence``; the spine has one row per
    calendar month, so it stays tiny whatever the data size.
    """
    as_date = F.to_date(F.concat(F.col(month_col), F.lit("-01")))
    bounds = months.agg(F.min(as_date).alias("lo"), F.max(as_date).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")) \
        .select(F.date_format("m", "yyyy-MM").alias(month_col))


def month_over_month_growth(orders: DataFrame) -> DataFrame:
    """Monthly revenue and orders of current orders, every month in range, with percent change."""
    cur = current_orders(orders)
    monthly = (cur.groupBy(month_text("order_date").alias("month"))
               .agg(F.sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("total_orders")))
    filled = (_month_spine(monthly).join(monthly, "month", "left")
              .select("month", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
                      F.coalesce("total_orders", F.lit(0)).alias("total_orders")))
    by_month = Window.orderBy("month")  # one row per month: a small, single-task window
    prev_rev = F.lag("revenue").over(by_month)
    prev_orders = F.lag("total_orders").over(by_month)
    return (filled.select(
        "month", "revenue", "total_orders",
        exact_ratio(F.col("revenue") - prev_rev, prev_rev, factor=100, dtype="decimal(12,2)")
        .alias("revenue_growth_pct"),
        exact_ratio(F.col("total_orders") - prev_orders, prev_orders, factor=100, dtype="decimal(12,2)")
        .alias("orders_growth_pct"))
        .orderBy("month"))


MONTH_OVER_MONTH_GROWTH_SQL = """
WITH cur AS (""" + CURRENT_ORDERS_SQL + """),
g AS (SELECT strftime(order_date, '%Y-%m') AS month, SUM(order_total) AS revenue, COUNT(*) AS total_orders
      FROM cur GROUP BY 1),
b AS (SELECT MIN(CAST(month || '-01' AS DATE)) AS lo, MAX(CAST(month || '-01' AS DATE)) AS hi FROM g),
s AS (SELECT strftime(CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE), '%Y-%m') AS month FROM b),
f AS (SELECT s.month, COALESCE(g.revenue, 0) AS revenue, COALESCE(g.total_orders, 0) AS total_orders
      FROM s LEFT JOIN g ON s.month = g.month),
l AS (SELECT *, LAG(revenue) OVER (ORDER BY month) AS pr, LAG(total_orders) OVER (ORDER BY month) AS po FROM f),
i AS (SELECT *, CAST((revenue - pr) * 100 AS HUGEINT) * 10000 AS xr, CAST(pr * 100 AS HUGEINT) AS dr,
             CAST(total_orders - po AS HUGEINT) * 10000 AS xo, CAST(po AS HUGEINT) AS dn FROM l)
SELECT month, CAST(revenue AS DECIMAL(22,2)) AS revenue, total_orders,
       CAST(CAST(CASE WHEN (xr < 0) <> (dr < 0) THEN -1 ELSE 1 END
            * ((2 * abs(xr) + abs(dr)) // NULLIF(2 * abs(dr), 0)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(12,2))
         AS revenue_growth_pct,
       CAST(CAST(CASE WHEN (xo < 0) <> (dn < 0) THEN -1 ELSE 1 END
            * ((2 * abs(xo) + abs(dn)) // NULLIF(2 * abs(dn), 0)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(12,2))
         AS orders_growth_pct
FROM i
"""

GRAINS = ("day", "week", "month", "quarter", "year")


def sales_trend(orders: DataFrame, grain: str = "week") -> DataFrame:
    """Orders, revenue and mean order value of current orders per day/week/month/quarter/year.

    Weeks start on Monday; quarters in January, April, July and October.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    cur = current_orders(orders)
    period = F.to_date(F.date_trunc(grain, "order_date")).alias("period_start")
    return (cur.groupBy(period)
            .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("order_total").alias("revenue"))
            .select("period_start", "total_orders", F.col("revenue").cast(MONEY).alias("revenue"),
                    exact_ratio("revenue", "total_orders", dtype=AVG_MONEY).alias("avg_order_value"))
            .orderBy("period_start"))


SALES_TREND_SQL = """
WITH cur AS (""" + CURRENT_ORDERS_SQL + """),
g AS (SELECT CAST(date_trunc('week', order_date) AS DATE) AS period_start, COUNT(*) AS total_orders,
             SUM(order_total) AS revenue FROM cur GROUP BY 1),
i AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS x, total_orders AS d FROM g)
SELECT period_start, total_orders, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(CASE WHEN x < 0 THEN -1 ELSE 1 END * ((2 * abs(x) + d) // (2 * d)) AS DECIMAL(20,0))
            * 0.01 AS DECIMAL(14,2)) AS avg_order_value
FROM i
"""


def sales_seasonality(orders: DataFrame) -> DataFrame:
    """Revenue by month of the year, divided by the years that month was observed.

    ``seasonal_index`` compares that mean with the mean over all observed
    year-months: (total_m / years_m) / (all / year_months), computed exactly.
    """
    cur = current_orders(orders)
    ym = (cur.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("month_num"))
          .agg(F.sum("order_total").alias("revenue")))
    by_month = (ym.groupBy("month_num")
                .agg(F.count(F.lit(1)).alias("years_observed"), F.sum("revenue").alias("total")))
    all_revenue = F.sum("total").over(_whole())
    year_months = F.sum("years_observed").over(_whole())
    return (by_month.select(
        F.col("month_num").cast("int").alias("month_num"),
        "years_observed",
        exact_ratio("total", "years_observed", dtype=MONEY).alias("avg_monthly_revenue"),
        exact_ratio(F.col("total") * year_months, F.col("years_observed") * all_revenue, places=3,
                    dtype="decimal(10,3)").alias("seasonal_index"))
        .orderBy("month_num"))


SALES_SEASONALITY_SQL = """
WITH cur AS (""" + CURRENT_ORDERS_SQL + """),
ym AS (SELECT year(order_date) AS y, month(order_date) AS month_num, SUM(order_total) AS revenue
       FROM cur GROUP BY 1, 2),
m AS (SELECT month_num, COUNT(*) AS years_observed, SUM(revenue) AS total FROM ym GROUP BY 1),
t AS (SELECT SUM(total) AS all_rev, SUM(years_observed) AS yms FROM m),
i AS (SELECT m.*, CAST(total * 100 AS HUGEINT) AS xa, years_observed AS da,
             CAST(total * 100 AS HUGEINT) * yms * 1000 AS xs, CAST(all_rev * 100 AS HUGEINT) * years_observed AS ds
      FROM m, t)
SELECT CAST(month_num AS INTEGER) AS month_num, years_observed,
       CAST(CAST(CASE WHEN xa < 0 THEN -1 ELSE 1 END * ((2 * abs(xa) + da) // (2 * da)) AS DECIMAL(20,0))
            * 0.01 AS DECIMAL(22,2)) AS avg_monthly_revenue,
       CAST(CAST(CASE WHEN (xs < 0) <> (ds < 0) THEN -1 ELSE 1 END
            * ((2 * abs(xs) + abs(ds)) // NULLIF(2 * abs(ds), 0)) AS DECIMAL(20,0)) * 0.001 AS DECIMAL(10,3))
         AS seasonal_index
FROM i
"""


def payment_mix_by_month(orders: DataFrame) -> DataFrame:
    """Orders, revenue and share of the month's revenue per (month, payment method)."""
    cur = current_orders(orders)
    grouped = (cur.groupBy(month_text("order_date").alias("month"), "payment_method")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return (grouped.select("month", "payment_method", "orders",
                           F.col("revenue").cast(MONEY).alias("revenue"),
                           pct("revenue", month_total).alias("pct_of_month_revenue"))
            .orderBy("month", "payment_method"))


PAYMENT_MIX_BY_MONTH_SQL = """
WITH cur AS (""" + CURRENT_ORDERS_SQL + """),
g AS (SELECT strftime(order_date, '%Y-%m') AS month, payment_method, COUNT(*) AS orders,
             SUM(order_total) AS revenue FROM cur GROUP BY 1, 2),
i AS (SELECT *, CAST(revenue * 100 AS HUGEINT) * 10000 AS x,
             CAST(SUM(revenue) OVER (PARTITION BY month) * 100 AS HUGEINT) AS d FROM g)
SELECT month, payment_method, orders, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(CASE WHEN (x < 0) <> (d < 0) THEN -1 ELSE 1 END
            * ((2 * abs(x) + abs(d)) // NULLIF(2 * abs(d), 0)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2))
         AS pct_of_month_revenue
FROM i
"""


def order_hour_heatmap(orders: DataFrame) -> DataFrame:
    """Current orders and revenue per (weekday 1=Monday..7=Sunday, hour 0..23) of order_date."""
    cur = current_orders(orders)
    return (cur.groupBy((F.weekday("order_date") + 1).cast("int").alias("day_of_week"),
                        F.hour("order_date").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast(MONEY).alias("revenue"))
            .orderBy("day_of_week", "hour"))


ORDER_HOUR_HEATMAP_SQL = """
WITH cur AS (""" + CURRENT_ORDERS_SQL + """)
SELECT CAST(isodow(order_date) AS INTEGER) AS day_of_week, CAST(hour(order_date) AS INTEGER) AS hour,
       COUNT(*) AS orders, CAST(SUM(order_total) AS DECIMAL(22,2)) AS revenue
FROM cur GROUP BY 1, 2
"""


def revenue_drivers(orders: DataFrame) -> DataFrame:
    """Each month's revenue change, split into more customers, more orders per customer and larger orders.

    Revenue is customers x orders per customer x order value. The factors change from the
    month before to this one in that order, each with those after it as they were; so the
    parts add up to the whole change. Only months that follow one with orders are listed.
    """
    cur = current_orders(orders.select("order_id", "customer_id", "order_date", "order_total", "updated_at"))
    monthly = (cur.where(F.col("customer_id").isNotNull()).groupBy(F.trunc("order_date", "month").alias("start"))
               .agg(F.countDistinct("customer_id").cast("decimal(19,0)").alias("c"), F.count(F.lit(1)).cast("decimal(19,0)").alias("n"),
                    F.sum("order_total").cast("decimal(22,2)").alias("r")))
    # One row per month.
    before = [F.lag(x).over(Window.orderBy("start")).alias(f"{x}0") for x in ("start", "c", "n", "r")]
    pairs = monthly.select("*", *before).where(F.add_months("start0", 1) == F.col("start"))
    c, n, r, c0, n0, r0 = (F.col(x) for x in ("c", "n", "r", "c0", "n0", "r0"))
    money = "decimal(22,2)"
    return pairs.select(month_text("start").alias("month"), (r - r0).cast(money).alias("revenue_change"),
                        exact_ratio(r0 * (c - c0), c0, dtype=money).alias("from_customers"),
                        exact_ratio(r0 * (n * c0 - c * n0), n0 * c0, dtype=money).alias("from_frequency"),
                        exact_ratio(r * n0 - r0 * n, n0, dtype=money).alias("from_order_value"))


REVENUE_DRIVERS_SQL = """
WITH m AS (SELECT order_id, MAX(updated_at) AS updated_at FROM shop_orders GROUP BY 1),
o AS (SELECT DISTINCT s.* FROM shop_orders s JOIN m USING (order_id, updated_at) WHERE customer_id IS NOT NULL),
g AS (SELECT date_trunc('month', order_date) AS t, CAST(COUNT(DISTINCT customer_id) AS HUGEINT) AS c, CAST(COUNT(*) AS HUGEINT) AS n,
             CAST(SUM(order_total) * 100 AS HUGEINT) AS r FROM o GROUP BY 1),
p AS (SELECT a.t, a.r - b.r AS change, b.r * (a.c - b.c) AS x1, b.c AS d1, b.r * (a.n * b.c - a.c * b.n) AS x2, b.n * b.c AS d2,
             a.r * b.n - b.r * a.n AS x3, b.n AS d3
      FROM g a JOIN g b ON b.t + INTERVAL 1 MONTH = a.t)
SELECT strftime(t, '%Y-%m') AS month, CAST(CAST(change AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS revenue_change,
       CAST(CAST(sign(x1) * ((2 * abs(x1) + d1) // (2 * d1)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS from_customers,
       CAST(CAST(sign(x2) * ((2 * abs(x2) + d2) // (2 * d2)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS from_frequency,
       CAST(CAST(sign(x3) * ((2 * abs(x3) + d3) // (2 * d3)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS from_order_value
FROM p
"""


def order_corrections(orders: DataFrame) -> DataFrame:
    """Per month, how later versions of orders changed revenue and payment methods.

    One aggregate over an order's rows gives its first and its current version; versions in
    between and re-sent rows play no part. ``current_revenue`` is ``first_revenue`` less
    ``lowered_by`` plus ``raised_by``.
    """
    method = F.lower(F.trim("payment_method")).alias("method")
    per_order = orders.groupBy("order_id").agg(
        F.min(F.struct("updated_at", "order_total", method)).alias("first"),
        F.max(F.struct("updated_at", "order_total", method, "order_date")).alias("last"))
    change = F.col("last.order_total") - F.col("first.order_total")
    money = "decimal(22,2)"
    return per_order.groupBy(month_text("last.order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("first.updated_at") < F.col("last.updated_at")).alias("corrected_orders"),
        F.sum("first.order_total").cast(money).alias("first_revenue"), F.sum("last.order_total").cast(money).alias("current_revenue"),
        F.sum(F.greatest(-change, F.lit(0))).cast(money).alias("lowered_by"), F.sum(F.greatest(change, F.lit(0))).cast(money).alias("raised_by"),
        F.count_if(~F.col("first.method").eqNullSafe(F.col("last.method"))).alias("payment_changed"))


ORDER_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT order_id, updated_at, order_total, lower(trim(payment_method)) AS method, order_date FROM shop_orders),
v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at) AS up,
             ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS down FROM d)
SELECT strftime(b.order_date, '%Y-%m') AS month, COUNT(*) AS orders, COUNT(*) FILTER (WHERE b.up > 1) AS corrected_orders,
       CAST(SUM(a.order_total) AS DECIMAL(22,2)) AS first_revenue, CAST(SUM(b.order_total) AS DECIMAL(22,2)) AS current_revenue,
       CAST(COALESCE(SUM(a.order_total - b.order_total) FILTER (WHERE b.order_total < a.order_total), 0) AS DECIMAL(22,2)) AS lowered_by,
       CAST(COALESCE(SUM(b.order_total - a.order_total) FILTER (WHERE b.order_total > a.order_total), 0) AS DECIMAL(22,2)) AS raised_by,
       COUNT(*) FILTER (WHERE a.method IS DISTINCT FROM b.method) AS payment_changed
FROM v a JOIN v b ON a.order_id = b.order_id AND a.up = 1 AND b.down = 1 GROUP BY 1
"""
