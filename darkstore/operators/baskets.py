"""Market-basket pairs: products bought together, with support, confidence and lift.

A basket is the set of distinct products of one order. Counting every pair of
every basket would be quadratic in basket size, so the pairs are pruned the
Apriori way first, which keeps the answer exact: a pair can be in at least
``min_orders`` baskets only if each of its products is. So

1. ``(order_id, product_id)`` is made distinct (repeated lines count once);
2. per product, the number of baskets holding it; products below
   ``min_orders`` are dropped before any pair is formed;
3. every pair of the surviving products of a basket is formed, an ordinary basket
   at once. A basket with more than ``block_size`` frequent products (a bulk or bad
   order; one such order may hold a large share of all lines) would put all of its
   pairs in one task, so its products are hashed into ``ceil(size / block_size)``
   blocks and every two blocks (or one with itself) are a unit of their own: each
   product row is repeated once per block, every pair is formed in exactly one unit,
   and the units spread over tasks. A staple product on a tenth of all lines is no
   key here, so it causes no skew;
4. pairs are counted in the task that forms them before they are shuffled, so a hot
   pair is combined per task, then summed and filtered to ``min_orders``. A task's
   memory follows the number of different pairs it counts, so the number of tasks
   follows the number of pairs.

The per-product basket counts are joined back to the pairs by product id; the
frequent-product table has at most one row per catalogue product. The numbers of
baskets and pairs are two figures computed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines that a task compares, and pairs that one forms or counts, at most, on average.
LINES_PER_TASK = 500_000
PAIRS_PER_TASK = 1_000_000


def frequently_bought_together(order_items: DataFrame, min_orders: int = 20,
                               block_size: int = 1024) -> DataFrame:
    """Product pairs found together in at least ``min_orders`` baskets."""
    if min_orders < 1:
        raise ValueError("min_orders must be at least 1")
    if block_size < 2:
        raise ValueError("block_size must be at least 2")
    least_tasks = int(order_items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = order_items.select("order_id", "product_id")
    baskets = lines.repartition(max(least_tasks, lines.count() // LINES_PER_TASK), "order_id", "product_id").distinct()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    # Hashed, so that the baskets need no sorting to meet it.
    frequent = per_product.where(F.col("baskets") >= min_orders).hint("shuffle_hash")
    # Two numbers, brought to the driver: baskets, and pairs of frequent products in them.
    size = F.col("size")
    n_baskets, n_pairs = (baskets.where(F.col("order_id").isNotNull()).join(frequent, "product_id", "left")
                          .groupBy("order_id").agg(F.count("baskets").alias("size"))
                          .agg(F.count("order_id"), F.sum((size * (size - 1) / 2).cast("bigint"))).first())
    tasks = max(least_tasks, (n_pairs or 0) // PAIRS_PER_TASK)
    kept = (baskets.where(F.col("order_id").isNotNull())
            .join(frequent.select("product_id").hint("shuffle_hash"), "product_id", "left_semi"))
    pairs = _pair_counts(kept, block_size, tasks).where(F.col("orders_together") >= min_orders)
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("baskets_a"))
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("baskets_b"))
    together = F.col("orders_together").cast("double")
    n = F.lit(float(n_baskets))
    support = together / n
    return (pairs.join(fa, "product_a").join(fb, "product_b")
            .select("product_a", "product_b", "orders_together",
                    support.alias("support"),
                    (together / F.col("baskets_a")).alias("confidence_a_to_b"),
                    (together / F.col("baskets_b")).alias("confidence_b_to_a"),
                    (support / ((F.col("baskets_a") / n) * (F.col("baskets_b") / n))).alias("lift")))


def _pair_counts(kept: DataFrame, block_size: int, tasks: int) -> DataFrame:
    """Baskets holding each product pair, from distinct ``(order_id, product_id)`` rows."""
    # Products of a basket are dealt into blocks, and every two blocks (or one block with
    # itself) are a unit of their own; an ordinary basket is a single block.
    large = (kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > block_size)
             .select("order_id", F.ceil(F.col("size") / F.lit(block_size)).cast("int").alias("blocks")))
    # Large baskets are fewer than one in ``block_size`` lines.
    dealt = (kept.join(F.broadcast(large), "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks").cast("long")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    unit = ("order_id", "block_a", "block_b")
    units = (dealt.select("order_id", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"),
                          F.struct("product_id", "block").alias("product"))
             .withColumn("task", F.pmod(F.xxhash64(*unit), F.lit(tasks)).cast("int"))
             .repartitionById(tasks, "task")
             .groupBy("task", *unit).agg(F.collect_list("product").alias("products")))
    formed = (units.select("task", *unit, "products", F.explode("products").alias("a"))
              .select("task", *unit, "a", F.explode("products").alias("b"))
              .where((F.col("a.product_id") < F.col("b.product_id"))
                     & ((F.col("block_a") == F.col("block_b")) | (F.col("a.block") != F.col("b.block"))))
              .select("task", F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b")))
    # The task's rows are together already, so its own counts need no shuffle.
    return (formed.groupBy("task", "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .repartition(tasks, "product_a", "product_b")
            .groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together")))


FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
p AS (SELECT product_id, COUNT(*) AS c FROM b GROUP BY product_id),
pr AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
       GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT product_a, product_b, orders_together,
       orders_together / n AS support,
       orders_together / pa.c AS confidence_a_to_b,
       orders_together / pb.c AS confidence_b_to_a,
       (orders_together / n) / ((pa.c / n) * (pb.c / n)) AS lift
FROM pr JOIN p pa ON pa.product_id = pr.product_a JOIN p pb ON pb.product_id = pr.product_b, n
"""


def basket_pairs_by_category(order_items: DataFrame, products: DataFrame, min_orders: int = 20) -> DataFrame:
    """Category pairs found together in at least ``min_orders`` baskets, for shelf placement.

    A basket is the set of categories of an order's products; lines of unknown products don't count.
    """
    catalogue = products.where(F.col("category").isNotNull()).select("product_id", "category").distinct()
    # A category takes a product's place; a basket then has a few rows at most.
    categories = (order_items.select("order_id", "product_id").join(catalogue, "product_id")
                  .select("order_id", F.col("category").alias("product_id")))
    return (frequently_bought_together(categories, min_orders)
            .withColumnsRenamed({"product_a": "category_a", "product_b": "category_b"}))


BASKET_PAIRS_BY_CATEGORY_SQL = """
WITH b AS (SELECT DISTINCT l.order_id, p.category FROM order_items l JOIN products p ON l.product_id = p.product_id),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
c AS (SELECT category, COUNT(*) AS c FROM b GROUP BY category),
pr AS (SELECT x.category AS category_a, y.category AS category_b, COUNT(*) AS orders_together
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.category < y.category
       GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT category_a, category_b, orders_together,
       orders_together / n AS support,
       orders_together / ca.c AS confidence_a_to_b,
       orders_together / cb.c AS confidence_b_to_a,
       (orders_together / n) / ((ca.c / n) * (cb.c / n)) AS lift
FROM pr JOIN c ca ON ca.category = pr.category_a JOIN c cb ON cb.category = pr.category_b, n
"""
