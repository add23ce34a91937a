"""Data checks: table sizes, nulls, duplicates, references, consistency and join sizing.

Each check is a distributed aggregate. Per-table results are stacked with
``unionByName``; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkstore.functions.exact import pct
from darkstore.functions.rows import current_orders

# Columns that identify a row of each source table.
IDENTIFYING_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "line_no"),
    "deliveries": ("order_id",),
    "feedback": ("feedback_id",),
    "inventory": ("product_id", "store_id", "date"),
}

# References between the tables: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("feedback", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("deliveries", "order_id", "shop_orders", "order_id"),
    ("feedback", "order_id", "shop_orders", "order_id"),
)


def _stack(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stored rows of each table, exact repeats and rows with nulls included."""
    return _stack([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


TABLE_CENSUS_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'deliveries', COUNT(*) FROM deliveries
UNION ALL SELECT 'feedback', COUNT(*) FROM feedback
UNION ALL SELECT 'inventory', COUNT(*) FROM inventory
"""


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count and percent for every column of every table (blank strings are not null).

    One aggregate pass per table computes all its column counts; ``unpivot``
    turns the single wide row into one row per column.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("row_count"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = wide.unpivot(["row_count"], cols, "column_name", "null_count")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "row_count",
                                  F.col("null_count").cast("bigint").alias("null_count")))
    return (_stack(frames)
            .withColumn("null_pct", pct("null_count", "row_count", dtype="decimal(5,2)")))


def duplicate_report(tables: Mapping[str, DataFrame],
                     keys: Mapping[str, Sequence[str]] = IDENTIFYING_COLUMNS) -> DataFrame:
    """Repeated rows and conflicting identifying keys per table.

    Rows are first counted per distinct whole row, then per key; the two
    aggregates give rows, distinct rows, key values and keys carried by two or
    more different rows in one chain.
    """
    frames = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = (per_row.groupBy(*keys[name])
                   .agg(F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows")))
        frames.append(per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.lit(1)).alias("key_values"),
            F.count_if(F.col("_variants") >= 2).alias("conflicting_keys"))
            .select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "key_values", "conflicting_keys"))
    return _stack(frames)


def referential_integrity(tables: Mapping[str, DataFrame],
                          references=REFERENCES) -> DataFrame:
    """Null and dangling references for every child -> parent relationship.

    Child rows are counted per key value before they are matched with the parent's
    distinct keys, so a hot key is a single row; each table is read once per
    reference, and one aggregate gives all its figures.
    """
    frames = []
    for child, column, parent, parent_column in references:
        per_key = tables[child].groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
        parent_keys = tables[parent].select(F.col(parent_column).alias("_key")).distinct().withColumn("_known", F.lit(True))
        orphan = F.col("_key").isNotNull() & F.col("_known").isNull()
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0)).cast("bigint")
        frames.append(per_key.join(parent_keys, "_key", "left").agg(
            total(F.lit(True)).alias("child_rows"), total(F.col("_key").isNull()).alias("null_refs"),
            total(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"))
            .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                    F.lit(parent).alias("parent_table"), "child_rows", "null_refs", "orphan_rows", "orphan_keys"))
    return _stack(frames)


REFERENTIAL_INTEGRITY_SQL = """
SELECT 'shop_orders' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_refs,
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)) AS orphan_rows,
       COUNT(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) AS orphan_keys
FROM shop_orders
UNION ALL
SELECT 'feedback', 'customer_id', 'customers', COUNT(*), COUNT(*) FILTER (WHERE customer_id IS NULL),
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)),
       COUNT(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers))
FROM feedback
UNION ALL
SELECT 'order_items', 'product_id', 'products', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL),
       COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)),
       COUNT(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products))
FROM order_items
UNION ALL
SELECT 'inventory', 'product_id', 'products', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL),
       COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)),
       COUNT(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products))
FROM inventory
UNION ALL
SELECT 'order_items', 'order_id', 'shop_orders', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL),
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)),
       COUNT(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
FROM order_items
UNION ALL
SELECT 'deliveries', 'order_id', 'shop_orders', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL),
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)),
       COUNT(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
FROM deliveries
UNION ALL
SELECT 'feedback', 'order_id', 'shop_orders', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL),
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)),
       COUNT(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
FROM feedback
"""


def delay_consistency(deliveries: DataFrame) -> DataFrame:
    """Rows whose stored delay differs from actual minus promised time, in whole minutes."""
    p, a, m = F.col("promised_time"), F.col("actual_time"), F.col("delivery_time_minutes")
    checked = p.isNotNull() & a.isNotNull() & m.isNotNull()
    mismatch = checked & (a != F.timestamp_add("MINUTE", m, p))
    return deliveries.agg(F.count_if(checked).alias("rows_checked"), F.count_if(mismatch).alias("mismatches"),
                          F.count_if(~checked).alias("rows_unchecked"))


DELAY_CONSISTENCY_SQL = """
SELECT COUNT(*) FILTER (WHERE promised_time IS NOT NULL AND actual_time IS NOT NULL AND delivery_time_minutes IS NOT NULL)
         AS rows_checked,
       COUNT(*) FILTER (WHERE promised_time IS NOT NULL AND actual_time IS NOT NULL AND delivery_time_minutes IS NOT NULL
                          AND actual_time <> promised_time + delivery_time_minutes * INTERVAL 1 MINUTE) AS mismatches,
       COUNT(*) FILTER (WHERE promised_time IS NULL OR actual_time IS NULL OR delivery_time_minutes IS NULL)
         AS rows_unchecked
FROM deliveries
"""


def damage_consistency(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: stock rows with more damaged than received, and whether totals show it."""
    per_product = (inventory.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col("damaged_stock") > F.col("stock_received")).alias("bad_rows"),
                        F.sum("stock_received").alias("received"), F.sum("damaged_stock").alias("damaged")))
    grouped = (per_product.join(products.select("product_id", "category"), "product_id")
               .groupBy("category")
               .agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("bad_rows").cast("bigint").alias("bad_rows"),
                    F.coalesce(F.sum("received"), F.lit(0)).cast("bigint").alias("total_received"),
                    F.coalesce(F.sum("damaged"), F.lit(0)).cast("bigint").alias("total_damaged")))
    return (grouped.withColumn("totals_flag", F.col("total_damaged") > F.col("total_received"))
            .orderBy(F.desc("bad_rows"), F.asc("category")))


DAMAGE_CONSISTENCY_SQL = """
WITH g AS (SELECT p.category, COUNT(*) AS rows, COUNT(*) FILTER (WHERE i.damaged_stock > i.stock_received) AS bad_rows,
                  CAST(COALESCE(SUM(i.stock_received), 0) AS BIGINT) AS total_received,
                  CAST(COALESCE(SUM(i.damaged_stock), 0) AS BIGINT) AS total_damaged
           FROM inventory i JOIN products p ON i.product_id = p.product_id GROUP BY 1)
SELECT *, total_damaged > total_received AS totals_flag FROM g
"""


def join_fanout(left: DataFrame, right: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Size an inner equi-join without running it: per-key counts on each side are
    joined (one row per key), so the estimate costs two aggregates and a key join."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    lk = left.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_l"))
    rk = right.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_r"))
    both = lk.join(rk, keys, "full")
    stats = both.agg(
        F.coalesce(F.sum(F.col("_l") * F.col("_r")), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.count_if((F.col("_l") >= 2) & (F.col("_r") >= 2)).alias("many_to_many_keys"),
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNull()).alias("left_unmatched_keys"),
        F.count_if(F.col("_l").isNull() & F.col("_r").isNotNull()).alias("right_unmatched_keys"))
    return stats.select(left.agg(F.count(F.lit(1))).scalar().alias("left_rows"),
                        right.agg(F.count(F.lit(1))).scalar().alias("right_rows"),
                        "joined_rows", "many_to_many_keys", "left_unmatched_keys", "right_unmatched_keys")


JOIN_FANOUT_SQL = """
WITH l AS (SELECT customer_id, COUNT(*) AS n FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT customer_id, COUNT(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT l.n AS ln, r.n AS rn FROM l FULL JOIN r ON l.customer_id = r.customer_id)
SELECT (SELECT COUNT(*) FROM shop_orders) AS left_rows, (SELECT COUNT(*) FROM customers) AS right_rows,
       CAST(COALESCE(SUM(ln * rn), 0) AS BIGINT) AS joined_rows,
       COUNT(*) FILTER (WHERE ln >= 2 AND rn >= 2) AS many_to_many_keys,
       COUNT(*) FILTER (WHERE ln IS NOT NULL AND rn IS NULL) AS left_unmatched_keys,
       COUNT(*) FILTER (WHERE ln IS NULL AND rn IS NOT NULL) AS right_unmatched_keys
FROM b
"""


def reconcile_orders_to_lines(orders: DataFrame, order_items: DataFrame, tolerance=0) -> DataFrame:
    """Per order id in either table: current charged total against the sum of its lines."""
    cur = current_orders(orders).select("order_id", "order_total", F.lit(True).alias("_has_order"))
    lines = (order_items.distinct().groupBy("order_id")
             .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("lines_total"),
                  F.count(F.lit(1)).alias("_lines")))
    both = cur.join(lines, "order_id", "full")
    tol = F.lit(str(tolerance)).cast("decimal(12,2)")
    status = (F.when(F.col("_lines").isNull(), F.lit("missing_lines"))
              .when(F.col("_has_order").isNull(), F.lit("missing_order"))
              .when(F.abs(F.col("order_total") - F.col("lines_total")) <= tol, F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return both.select("order_id", "order_total", F.col("lines_total").cast("decimal(23,2)").alias("lines_total"),
                       status.alias("status"))


RECONCILE_ORDERS_TO_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
m AS (SELECT order_id, MAX(updated_at) AS mu FROM d GROUP BY order_id),
cur AS (SELECT d.order_id, d.order_total FROM d JOIN m ON d.order_id = m.order_id AND d.updated_at = m.mu),
l AS (SELECT order_id, SUM(quantity * unit_price) AS lines_total, COUNT(*) AS n
      FROM (SELECT DISTINCT * FROM order_items) i GROUP BY 1)
SELECT COALESCE(cur.order_id, l.order_id) AS order_id, cur.order_total,
       CAST(l.lines_total AS DECIMAL(23,2)) AS lines_total,
       CASE WHEN l.n IS NULL THEN 'missing_lines' WHEN cur.order_id IS NULL THEN 'missing_order'
            WHEN abs(cur.order_total - l.lines_total) <= 0 THEN 'match' ELSE 'mismatch' END AS status
FROM cur FULL JOIN l ON cur.order_id = l.order_id
"""


def reconcile(actual: DataFrame, expected: DataFrame, keys: Sequence[str], measures: Sequence[str],
              tolerance=0) -> DataFrame:
    """Compare a computed table with a reported one, key by key.

    Both tables carry ``keys`` (one row per key combination) and ``measures``.
    Keys match null-safely. Per key of either side: ``<measure>_actual``,
    ``<measure>_expected`` and ``status``: 'missing_actual', 'missing_expected',
    'match' when every measure differs by at most ``tolerance`` (two nulls are
    equal), else 'mismatch'. One full outer join on the keys.
    """
    a = actual.select(*[F.col(k).alias(f"_a_{k}") for k in keys], *[F.col(m).alias(f"{m}_actual") for m in measures],
                      F.lit(True).alias("_in_actual"))
    e = expected.select(*[F.col(k).alias(f"_e_{k}") for k in keys],
                        *[F.col(m).alias(f"{m}_expected") for m in measures], F.lit(True).alias("_in_expected"))
    on = reduce(lambda x, y: x & y, [F.col(f"_a_{k}").eqNullSafe(F.col(f"_e_{k}")) for k in keys])
    both = a.join(e, on, "full")
    tol = F.lit(tolerance)

    def close(m):
        x, y = F.col(f"{m}_actual"), F.col(f"{m}_expected")
        return (x.isNull() & y.isNull()) | F.coalesce(F.abs(x - y) <= tol, F.lit(False))

    all_close = reduce(lambda x, y: x & y, [close(m) for m in measures]) if measures else F.lit(True)
    status = (F.when(F.col("_in_actual").isNull(), F.lit("missing_actual"))
              .when(F.col("_in_expected").isNull(), F.lit("missing_expected"))
              .when(all_close, F.lit("match")).otherwise(F.lit("mismatch")))
    return both.select(*[F.coalesce(F.col(f"_a_{k}"), F.col(f"_e_{k}")).alias(k) for k in keys],
                       *[c for m in measures for c in (f"{m}_actual", f"{m}_expected")],
                       status.alias("status"))
