"""Product, category and stock analyses.

Order lines are the largest table and one staple product sits on a large share
of them. Lines (and stock rows) are therefore summed per ``product_id`` first -
a hot product collapses into one row in the map-side partial aggregate - and
only then joined to the catalogue, which AQE broadcasts when it is measured small.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darkstore.functions.exact import exact_ratio, pct
from darkstore.functions.rows import current_orders, month_text

LINE_MONEY = "decimal(23,2)"
MONEY = "decimal(22,2)"

def _whole():
    """A window over all rows; only ever applied to small grouped results."""
    return Window.partitionBy()


def line_amount():
    """``quantity * unit_price`` of a line; null when the price is null."""
    return F.col("quantity") * F.col("unit_price")


def _lines_per_product(order_items: DataFrame) -> DataFrame:
    return (order_items.groupBy("product_id")
            .agg(F.sum(line_amount()).alias("revenue"), F.sum("quantity").alias("units"),
                 F.count(F.lit(1)).alias("lines")))


def damage_by_category(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock received and damaged per category and their ratio (of sums), worst first."""
    per_product = (inventory.groupBy("product_id")
                   .agg(F.sum("stock_received").alias("received"), F.sum("damaged_stock").alias("damaged")))
    grouped = (per_product.join(products.select("product_id", "category"), "product_id")
               .groupBy("category")
               .agg(F.sum("received").cast("bigint").alias("total_received"),
                    F.sum("damaged").cast("bigint").alias("total_damaged")))
    return (grouped.withColumn("damage_ratio",
                               exact_ratio("total_damaged", "total_received", places=3, dtype="decimal(10,3)"))
            .orderBy(F.desc_nulls_last("damage_ratio"), F.asc("category")))


DAMAGE_BY_CATEGORY_SQL = """
WITH g AS (SELECT p.category, CAST(SUM(i.stock_received) AS BIGINT) AS total_received,
                  CAST(SUM(i.damaged_stock) AS BIGINT) AS total_damaged
           FROM inventory i JOIN products p ON i.product_id = p.product_id GROUP BY 1)
SELECT category, total_received, total_damaged,
       CAST(CAST(CASE WHEN (total_damaged < 0) <> (total_received < 0) THEN -1 ELSE 1 END
            * ((2 * abs(CAST(total_damaged AS HUGEINT) * 1000) + abs(total_received))
               // NULLIF(2 * abs(total_received), 0)) AS DECIMAL(20,0)) * 0.001 AS DECIMAL(10,3)) AS damage_ratio
FROM g
"""


def damage_by_month_of_year(inventory: DataFrame) -> DataFrame:
    """Damaged stock per calendar month, all years pooled, January first."""
    return (inventory.groupBy(F.month("date").cast("int").alias("month_num"),
                              F.date_format("date", "MMMM").alias("month_name"))
            .agg(F.sum("damaged_stock").cast("bigint").alias("total_damaged_stock"))
            .select("month_name", "month_num", "total_damaged_stock")
            .orderBy("month_num"))


DAMAGE_BY_MONTH_OF_YEAR_SQL = """
SELECT strftime(date, '%B') AS month_name, CAST(month(date) AS INTEGER) AS month_num,
       CAST(SUM(damaged_stock) AS BIGINT) AS total_damaged_stock
FROM inventory GROUP BY 1, 2
"""


def top_product_per_category(order_items: DataFrame, products: DataFrame, k: int = 1) -> DataFrame:
    """Product names with the top-k line revenue in each category; ties share a rank.

    Products sharing an exact name merge. Ranking is on the unrounded revenue
    with a null revenue below every value; Spark applies the ``rnk <= k`` filter
    as a group limit before the shuffle.
    """
    per_name = (_lines_per_product(order_items)
                .join(products.select("product_id", "product_name", "category"), "product_id")
                .groupBy("category", "product_name").agg(F.sum("revenue").alias("revenue")))
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue")))
    return (per_name.withColumn("rnk", rank.cast("int")).where(F.col("rnk") <= k)
            .select("category", "product_name", F.col("revenue").cast(LINE_MONEY).alias("revenue"), "rnk")
            .orderBy("category", "rnk", "product_name"))


TOP_PRODUCT_PER_CATEGORY_SQL = """
SELECT category, product_name, CAST(revenue AS DECIMAL(23,2)) AS revenue, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT category, product_name, revenue,
         RANK() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS rnk
  FROM (SELECT p.category, p.product_name, SUM(i.quantity * i.unit_price) AS revenue
        FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY 1, 2) s) r
WHERE rnk <= 1
"""


def category_revenue(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue, units and exact mean price per unit by category, highest revenue first."""
    grouped = (_lines_per_product(order_items)
               .join(products.select("product_id", "category"), "product_id")
               .groupBy("category")
               .agg(F.sum("revenue").alias("revenue"), F.sum("units").cast("bigint").alias("units_sold")))
    return (grouped.select("category", F.col("revenue").cast(LINE_MONEY).alias("revenue"), "units_sold",
                           exact_ratio("revenue", "units_sold", dtype=LINE_MONEY).alias("avg_price_per_unit"))
            .orderBy(F.desc("revenue"), F.asc("category")))


CATEGORY_REVENUE_SQL = """
WITH g AS (SELECT p.category, SUM(i.quantity * i.unit_price) AS revenue, CAST(SUM(i.quantity) AS BIGINT) AS units_sold
           FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY 1),
x AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS xr FROM g)
SELECT category, CAST(revenue AS DECIMAL(23,2)) AS revenue, units_sold,
       CAST(CAST(CASE WHEN (xr < 0) <> (units_sold < 0) THEN -1 ELSE 1 END
            * ((2 * abs(xr) + abs(units_sold)) // NULLIF(2 * abs(units_sold), 0)) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(23,2)) AS avg_price_per_unit
FROM x
"""


def category_subcategory_sales(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per (category, sub-category) with category subtotals and a total.

    One ``rollup`` pass; ``grouping_id`` tells a subtotal row from a group whose
    sub-category is null.
    """
    per_product = _lines_per_product(order_items.distinct())
    joined = per_product.join(products.select("product_id", "category", "sub_category"), "product_id")
    rolled = (joined.rollup("category", "sub_category")
              .agg(F.grouping_id().alias("_gid"), F.sum("revenue").alias("revenue"),
                   F.sum("units").alias("units_sold")))
    level = (F.when(F.col("_gid") == 0, F.lit("sub_category"))
             .when(F.col("_gid") == 1, F.lit("category")).otherwise(F.lit("total")))
    return (rolled.select(level.alias("level"), "category", "sub_category",
                          F.col("revenue").cast(LINE_MONEY).alias("revenue"),
                          F.col("units_sold").cast("bigint").alias("units_sold"))
            .orderBy(F.asc_nulls_last("category"), F.asc_nulls_last("sub_category"), "level"))


CATEGORY_SUBCATEGORY_SALES_SQL = """
WITH j AS (SELECT p.category, p.sub_category, i.quantity * i.unit_price AS amount, i.quantity
           FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id)
SELECT CASE GROUPING(category, sub_category) WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category' ELSE 'total' END
         AS level,
       category, sub_category, CAST(SUM(amount) AS DECIMAL(23,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM j GROUP BY ROLLUP (category, sub_category)
"""


def best_worst_sellers(order_items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Top and bottom n catalogue products by line revenue; unsold products count as 0."""
    per_product = _lines_per_product(order_items.distinct())
    catalogue = (products.select("product_id", "product_name", "category")
                 .join(per_product, "product_id", "left")
                 .select("product_id", "product_name", "category",
                         F.coalesce("revenue", F.lit(0)).cast(LINE_MONEY).alias("revenue"),
                         F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold")))

    def side(name, order):
        top = catalogue.orderBy(order, F.asc("product_id")).limit(n)
        # ``top`` has at most n rows, so this window is tiny.
        rank = F.row_number().over(Window.orderBy(order, F.asc("product_id")))
        return top.select(F.lit(name).alias("side"), rank.cast("int").alias("rank_in_side"), "*")

    return (side("best", F.desc("revenue")).unionByName(side("worst", F.asc("revenue")))
            .select("side", "rank_in_side", "product_id", "product_name", "category", "revenue", "units_sold"))


def best_worst_categories(order_items: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Top and bottom n categories by line revenue; a category without sales counts as 0."""
    per_product = _lines_per_product(order_items.distinct())
    categories = (products.select("product_id", "category").join(per_product, "product_id", "left")
                  .groupBy("category")
                  .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(LINE_MONEY).alias("revenue"),
                       F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_sold")))
    # One row per category of the catalogue, so these windows are small.
    ranked = categories.withColumns({
        side: F.row_number().over(Window.orderBy(order, F.asc("category")))
        for side, order in (("best", F.desc("revenue")), ("worst", F.asc("revenue")))})
    sides = F.explode(F.array(*(F.struct(F.lit(s).alias("side"), F.col(s).alias("rank_in_side")) for s in ("best", "worst"))))
    return (ranked.select(sides.alias("s"), "category", "revenue", "units_sold").where(F.col("s.rank_in_side") <= n)
            .select("s.side", "s.rank_in_side", "category", "revenue", "units_sold"))


BEST_WORST_CATEGORIES_SQL = """
WITH l AS (SELECT product_id, SUM(quantity * unit_price) AS revenue, SUM(quantity) AS units
           FROM (SELECT DISTINCT * FROM order_items) i GROUP BY 1),
c AS (SELECT p.category, CAST(COALESCE(SUM(l.revenue), 0) AS DECIMAL(23,2)) AS revenue,
             CAST(COALESCE(SUM(l.units), 0) AS BIGINT) AS units_sold
      FROM products p LEFT JOIN l ON p.product_id = l.product_id GROUP BY 1),
r AS (SELECT 'best' AS side, CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS rank_in_side, * FROM c
      UNION ALL
      SELECT 'worst', CAST(ROW_NUMBER() OVER (ORDER BY revenue, category) AS INTEGER), * FROM c)
SELECT * FROM r WHERE rank_in_side <= 5
"""


BEST_WORST_SELLERS_SQL = """
WITH l AS (SELECT product_id, SUM(quantity * unit_price) AS revenue, SUM(quantity) AS units
           FROM (SELECT DISTINCT * FROM order_items) i GROUP BY 1),
c AS (SELECT p.product_id, p.product_name, p.category, CAST(COALESCE(l.revenue, 0) AS DECIMAL(23,2)) AS revenue,
             CAST(COALESCE(l.units, 0) AS BIGINT) AS units_sold
      FROM products p LEFT JOIN l ON p.product_id = l.product_id),
b AS (SELECT 'best' AS side, CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank_in_side, *
      FROM c),
w AS (SELECT 'worst' AS side, CAST(ROW_NUMBER() OVER (ORDER BY revenue ASC, product_id) AS INTEGER) AS rank_in_side, *
      FROM c)
SELECT * FROM b WHERE rank_in_side <= 10 UNION ALL SELECT * FROM w WHERE rank_in_side <= 10
"""


def inventory_trend(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly stock intake per category with the running net intake."""
    per_product_month = (inventory.distinct()
                         .groupBy("product_id", month_text("date").alias("month"))
                         .agg(F.sum("stock_received").alias("received"),
                              F.sum(F.coalesce("damaged_stock", F.lit(0))).alias("damaged")))
    grouped = (per_product_month.join(products.select("product_id", "category"), "product_id")
               .groupBy("category", "month")
               .agg(F.sum("received").cast("bigint").alias("received"),
                    F.sum("damaged").cast("bigint").alias("damaged")))
    running = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    net = F.col("received") - F.col("damaged")
    return (grouped.withColumn("net_intake", net)
            .withColumn("cumulative_net_intake", F.sum(net).over(running).cast("bigint"))
            .orderBy("category", "month"))


INVENTORY_TREND_SQL = """
WITH g AS (SELECT p.category, strftime(i.date, '%Y-%m') AS month, CAST(SUM(i.stock_received) AS BIGINT) AS received,
                  CAST(SUM(COALESCE(i.damaged_stock, 0)) AS BIGINT) AS damaged
           FROM (SELECT DISTINCT * FROM inventory) i JOIN products p ON i.product_id = p.product_id GROUP BY 1, 2)
SELECT category, month, received, damaged, received - damaged AS net_intake,
       CAST(SUM(received - damaged) OVER (PARTITION BY category ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_net_intake
FROM g
"""


def _edge_text(edge) -> str:
    return format(Decimal(str(edge)).normalize(), "f")


def discount_band(rate, edges=(0, 0.05, 0.10)):
    """Right-closed band label of a discount rate: '0', '(0,0.05]', '(0.05,0.1]', '(0.1,1]'."""
    edges = [Decimal(str(e)) for e in edges]
    c = F.col(rate) if isinstance(rate, str) else rate
    expr = F.when(c == F.lit(edges[0]), F.lit(_edge_text(edges[0])))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when((c > F.lit(lo)) & (c <= F.lit(hi)), F.lit(f"({_edge_text(lo)},{_edge_text(hi)}]"))
    return expr.when(c > F.lit(edges[-1]), F.lit(f"({_edge_text(edges[-1])},1]"))


def discount_impact(order_items: DataFrame, edges=(0, 0.05, 0.10)) -> DataFrame:
    """Lines, units, revenue and units per line per discount band."""
    return (order_items.distinct()
            .groupBy(discount_band("discount_rate", edges).alias("discount_band"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                 F.sum(line_amount()).cast(LINE_MONEY).alias("revenue"))
            .withColumn("units_per_line", exact_ratio("units", "lines", dtype="decimal(14,2)"))
            .orderBy("discount_band"))


DISCOUNT_IMPACT_SQL = """
WITH b AS (SELECT CASE WHEN discount_rate = 0 THEN '0' WHEN discount_rate > 0 AND discount_rate <= 0.05 THEN '(0,0.05]'
                       WHEN discount_rate > 0.05 AND discount_rate <= 0.10 THEN '(0.05,0.1]'
                       WHEN discount_rate > 0.10 THEN '(0.1,1]' END AS discount_band, quantity, unit_price
           FROM (SELECT DISTINCT * FROM order_items) i),
g AS (SELECT discount_band, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
             CAST(SUM(quantity * unit_price) AS DECIMAL(23,2)) AS revenue FROM b GROUP BY 1)
SELECT *, CAST(CAST(CASE WHEN units < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST(units AS HUGEINT)) * 100 + lines)
              // (2 * lines)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS units_per_line
FROM g
"""


def category_contribution(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of line revenue and the cumulative share, largest first."""
    grouped = (_lines_per_product(order_items)
               .join(products.select("product_id", "category"), "product_id")
               .groupBy("category").agg(F.sum("revenue").alias("revenue")))
    pareto = Window.orderBy(F.desc("revenue"), F.asc("category")).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("revenue").over(_whole())
    return (grouped.select("category", F.col("revenue").cast(LINE_MONEY).alias("revenue"),
                           pct("revenue", total).alias("pct_of_total"),
                           pct(F.sum("revenue").over(pareto), total).alias("cumulative_pct"))
            .orderBy(F.desc("revenue"), F.asc("category")))


CATEGORY_CONTRIBUTION_SQL = """
WITH g AS (SELECT p.category, SUM(i.quantity * i.unit_price) AS revenue
           FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY 1),
w AS (SELECT *, SUM(revenue) OVER () AS total,
             SUM(revenue) OVER (ORDER BY revenue DESC, category ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM g),
x AS (SELECT *, CAST(revenue * 100 AS HUGEINT) * 10000 AS xa, CAST(run * 100 AS HUGEINT) * 10000 AS xb,
             CAST(total * 100 AS HUGEINT) AS d FROM w)
SELECT category, CAST(revenue AS DECIMAL(23,2)) AS revenue,
       CAST(CAST(CASE WHEN (xa < 0) <> (d < 0) THEN -1 ELSE 1 END * ((2 * abs(xa) + abs(d)) // NULLIF(2 * abs(d), 0))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2)) AS pct_of_total,
       CAST(CAST(CASE WHEN (xb < 0) <> (d < 0) THEN -1 ELSE 1 END * ((2 * abs(xb) + abs(d)) // NULLIF(2 * abs(d), 0))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(7,2)) AS cumulative_pct
FROM x
"""


def stock_sell_through(inventory: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product and month: stock received and damaged against units sold."""
    stock = (inventory.distinct().groupBy("product_id", month_text("date").alias("month"))
             .agg(F.sum("stock_received").alias("received"),
                  F.sum(F.coalesce("damaged_stock", F.lit(0))).alias("damaged")))
    order_month = current_orders(orders).select("order_id", month_text("order_date").alias("month"))
    lines = (order_items.distinct().groupBy("order_id", "product_id")
             .agg(F.sum("quantity").alias("units")))
    sold = (lines.join(order_month, "order_id")
            .groupBy("product_id", "month").agg(F.sum("units").alias("units_sold")))
    both = stock.join(sold, ["product_id", "month"], "full")
    received = F.coalesce("received", F.lit(0)).cast("bigint")
    damaged = F.coalesce("damaged", F.lit(0)).cast("bigint")
    units = F.coalesce("units_sold", F.lit(0)).cast("bigint")
    available = received - damaged
    return (both.select("product_id", "month", received.alias("received"), damaged.alias("damaged"),
                        units.alias("units_sold"),
                        F.when(available > 0, pct(units, available, dtype="decimal(14,2)"))
                        .alias("sell_through_pct"))
            .orderBy("product_id", "month"))


STOCK_SELL_THROUGH_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id),
cur AS (SELECT d.* FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu),
st AS (SELECT product_id, strftime(date, '%Y-%m') AS month, SUM(stock_received) AS received,
              SUM(COALESCE(damaged_stock, 0)) AS damaged FROM (SELECT DISTINCT * FROM inventory) i GROUP BY 1, 2),
so AS (SELECT l.product_id, strftime(cur.order_date, '%Y-%m') AS month, SUM(l.quantity) AS units_sold
       FROM (SELECT DISTINCT * FROM order_items) l JOIN cur ON l.order_id = cur.order_id GROUP BY 1, 2),
j AS (SELECT COALESCE(st.product_id, so.product_id) AS product_id, COALESCE(st.month, so.month) AS month,
             CAST(COALESCE(received, 0) AS BIGINT) AS received, CAST(COALESCE(damaged, 0) AS BIGINT) AS damaged,
             CAST(COALESCE(units_sold, 0) AS BIGINT) AS units_sold
      FROM st FULL JOIN so ON st.product_id = so.product_id AND st.month = so.month)
SELECT *, CASE WHEN received - damaged > 0 THEN
         CAST(CAST(CASE WHEN units_sold < 0 THEN -1 ELSE 1 END
              * ((2 * abs(CAST(units_sold AS HUGEINT)) * 10000 + (received - damaged)) // (2 * (received - damaged)))
              AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) END AS sell_through_pct
FROM j
"""


def damage_by_store(inventory: DataFrame) -> DataFrame:
    """Stock received and damaged per dark store and their ratio (of sums), worst first.

    Exact repeated receipts are dropped first; receipts of unknown products count,
    since the damage happened in the store either way. total_damaged skips null
    damage and is null when every receipt's damage is null.
    """
    per_store = (inventory.distinct().groupBy("store_id")
                 .agg(F.count(F.lit(1)).alias("receipts"),
                      F.sum("stock_received").cast("bigint").alias("total_received"),
                      F.sum("damaged_stock").cast("bigint").alias("total_damaged")))
    return (per_store.withColumn("damage_ratio",
                                 exact_ratio("total_damaged", "total_received", places=3, dtype="decimal(10,3)"))
            .orderBy(F.desc_nulls_last("damage_ratio"), F.asc("store_id")))


DAMAGE_BY_STORE_SQL = """
WITH g AS (SELECT store_id, COUNT(*) AS receipts, CAST(SUM(stock_received) AS BIGINT) AS total_received,
                  CAST(SUM(damaged_stock) AS BIGINT) AS total_damaged
           FROM (SELECT DISTINCT * FROM inventory) GROUP BY 1)
SELECT store_id, receipts, total_received, total_damaged,
       CAST(CAST(CASE WHEN total_damaged < 0 THEN -1 ELSE 1 END
                 * ((2 * abs(CAST(total_damaged AS HUGEINT)) * 1000 + abs(total_received))
                    // NULLIF(2 * abs(total_received), 0)) * CASE WHEN total_received < 0 THEN -1 ELSE 1 END
                 AS DECIMAL(20,0)) * 0.001 AS DECIMAL(10,3)) AS damage_ratio
FROM g
"""


def basket_size_profile(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders by basket size (distinct products in the order) with their share and mean order value.

    Current orders with at least one line count; repeated lines and quantities do
    not change an order's basket size.
    """
    sizes = (order_items.select("order_id", "product_id").distinct()
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size")))
    per_order = current_orders(orders).select("order_id", "order_total").join(sizes, "order_id")
    grouped = (per_order.groupBy("basket_size")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue")))
    return (grouped.select("basket_size", "orders",
                           pct("orders", F.sum("orders").over(_whole())).alias("pct_of_orders"),
                           exact_ratio("revenue", "orders", dtype="decimal(14,2)").alias("avg_order_value"))
            .orderBy("basket_size"))


BASKET_SIZE_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id),
cur AS (SELECT d.order_id, d.order_total FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu),
s AS (SELECT order_id, COUNT(DISTINCT product_id) AS basket_size FROM order_items GROUP BY 1),
g AS (SELECT s.basket_size, COUNT(*) AS orders, SUM(cur.order_total) AS revenue
      FROM cur JOIN s ON cur.order_id = s.order_id GROUP BY 1),
i AS (SELECT *, SUM(orders) OVER () AS total, CAST(revenue * 100 AS HUGEINT) AS xr FROM g)
SELECT basket_size, orders,
       CAST(CAST((2 * CAST(orders AS HUGEINT) * 10000 + total) // (2 * total) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(7,2)) AS pct_of_orders,
       CAST(CAST(CASE WHEN xr < 0 THEN -1 ELSE 1 END * ((2 * abs(xr) + orders) // (2 * orders)) AS DECIMAL(20,0))
            * 0.01 AS DECIMAL(14,2)) AS avg_order_value
FROM i
"""


def stock_low_points(inventory: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: the least opening stock that its sales need, the day its stock ran lowest, and the closing stock.

    Undamaged receipts come in and order lines go out on the order's date, all stores
    together; receipts serve the sales of their day. Movements are summed per product and
    day first, so the running balance of even the best-selling product has a row per day.
    """
    received = (inventory.distinct()
                .select("product_id", F.col("date").alias("day"),
                        (F.col("stock_received") - F.coalesce("damaged_stock", F.lit(0))).cast("bigint").alias("units")))
    order_day = current_orders(orders).select("order_id", F.to_date("order_date").alias("day"))
    sold = (order_items.distinct().join(order_day, "order_id")
            .select("product_id", "day", (-F.col("quantity")).cast("bigint").alias("units")))
    days = received.unionByName(sold).groupBy("product_id", "day").agg(F.sum("units").alias("units"))
    so_far = F.sum("units").over(Window.partitionBy("product_id").orderBy("day"))
    found = (days.withColumn("balance", so_far).groupBy("product_id")
             .agg(F.min(F.struct("balance", "day")).alias("lowest"), F.max(F.struct("day", "balance")).alias("last")))
    opening = F.greatest(F.lit(0), -F.col("lowest.balance")).cast("bigint")
    return found.select("product_id", opening.alias("opening_stock"), F.col("lowest.day").alias("lowest_day"),
                        (opening + F.col("last.balance")).alias("closing_stock"))


STOCK_LOW_POINTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id),
cur AS (SELECT d.* FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu),
mv AS (SELECT product_id, date AS day, stock_received - COALESCE(damaged_stock, 0) AS units
       FROM (SELECT DISTINCT * FROM inventory) i
       UNION ALL
       SELECT l.product_id, CAST(cur.order_date AS DATE), -l.quantity
       FROM (SELECT DISTINCT * FROM order_items) l JOIN cur ON l.order_id = cur.order_id),
g AS (SELECT product_id, day, SUM(units) AS units FROM mv GROUP BY 1, 2),
b AS (SELECT *, SUM(units) OVER (PARTITION BY product_id ORDER BY day) AS balance FROM g),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY balance, day) AS low,
             ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY day DESC) AS late FROM b)
SELECT x.product_id, CAST(GREATEST(0, -x.balance) AS BIGINT) AS opening_stock, x.day AS lowest_day,
       CAST(GREATEST(0, -x.balance) + y.balance AS BIGINT) AS closing_stock
FROM r x JOIN r y ON x.product_id = y.product_id AND x.low = 1 AND y.late = 1
"""
