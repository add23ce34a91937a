"""The star schema behind the report: three dimensions and five fact tables.

Every row of a dimension has a key of its own, a number that stands for nothing else.
Key -1 is the dimension's unknown member. Facts refer to dimensions by these keys; where a
fact's customer, product or date is missing or not in the dimension, it refers to the
unknown member. So report totals include every fact row, whatever they are split by.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.functions.rows import current_orders, distinct_rows
from darkstore.plans.facts import write_table

UNKNOWN = -1
DIMENSIONS = ("customer", "product", "date")


def _with_keys(members: DataFrame, name: str) -> DataFrame:
    """Number a dimension's members and add the unknown one, which has no other values."""
    key = f"{name}_key"
    unknown = members.sparkSession.range(1).select(F.lit(UNKNOWN).cast("bigint").alias(key))
    return members.withColumn(key, F.monotonically_increasing_id()).unionByName(unknown, allowMissingColumns=True)


def _refer(facts: DataFrame, dimension: DataFrame, name: str, column: str) -> DataFrame:
    """Add the key of the member that ``column`` names, keeping every row."""
    key = f"{name}_key"
    members = dimension.where(F.col(key) != UNKNOWN).select(F.col(dimension.columns[0]).alias("_member"), key)
    return (facts.join(members, F.col(column) == F.col("_member"), "left").drop("_member")
            .withColumn(key, F.coalesce(key, F.lit(UNKNOWN))))


def _days(orders: DataFrame, feedback: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every day from the first to the last fact."""
    spans = [df.agg(F.min(c).alias("a"), F.max(c).alias("b")) for df, c in
             ((orders, F.to_date("order_date")), (feedback, F.to_date("feedback_date")), (inventory, F.col("date")))]
    whole = spans[0].union(spans[1]).union(spans[2]).agg(F.min("a").alias("a"), F.max("b").alias("b")).where("a is not null")
    return (whole.select(F.explode(F.sequence("a", "b")).alias("date"))
            .select("date", F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"),
                    F.dayofmonth("date").alias("day"), F.weekday("date").alias("weekday")))


def build_star_schema(tables: dict[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """Write ``dim_*`` and ``fact_*`` tables below ``out_root`` and return them; a rerun replaces them.

    Repeated rows count once and orders have their current version. Lines and deliveries
    take date and customer from their order, feedback has its own.
    """
    star: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        star[name] = write_table(df, os.path.join(out_root, name))
        return star[name]

    orders = current_orders(tables["shop_orders"])
    feedback, inventory = distinct_rows(tables["feedback"]), distinct_rows(tables["inventory"])
    members = {"customer": tables["customers"].where("customer_id is not null").dropDuplicates(["customer_id"]),
               "product": tables["products"].where("product_id is not null").dropDuplicates(["product_id"]),
               "date": _days(orders, feedback, inventory)}
    customers, products, dates = (save(f"dim_{name}", _with_keys(members[name], name)) for name in DIMENSIONS)

    def dated(facts: DataFrame, column: str) -> DataFrame:
        return _refer(facts.withColumn("_date", F.to_date(column)), dates, "date", "_date").drop("_date")

    orders = save("fact_orders", dated(_refer(orders, customers, "customer", "customer_id"), "order_date"))
    # Orders have their keys already, so what belongs to an order only looks it up.
    of_order = orders.select("order_id", "customer_key", "date_key")

    def ordered(facts: DataFrame) -> DataFrame:
        return (facts.join(of_order, "order_id", "left")
                .withColumns({key: F.coalesce(key, F.lit(UNKNOWN)) for key in ("customer_key", "date_key")}))

    save("fact_order_items", _refer(ordered(distinct_rows(tables["order_items"])), products, "product", "product_id"))
    save("fact_deliveries", ordered(distinct_rows(tables["deliveries"])))
    save("fact_feedback", dated(_refer(feedback, customers, "customer", "customer_id"), "feedback_date"))
    save("fact_inventory", dated(_refer(inventory, products, "product", "product_id"), "date"))
    return star


def star_schema_build(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Build the star schema; per table its rows and how many facts refer to each unknown member."""
    report = None
    for name, table in build_star_schema(tables, out_root).items():
        def unknown(dimension: str):
            key = f"{dimension}_key"
            known = name.startswith("dim_") or key not in table.columns
            return (F.lit(None).cast("bigint") if known else F.count_if(F.col(key) == UNKNOWN)).alias(f"unknown_{dimension}s")

        row = table.agg(F.count(F.lit(1)).alias("row_count"), *(unknown(d) for d in DIMENSIONS)).select(F.lit(name).alias("table_name"), "*")
        report = row if report is None else report.union(row)
    return report


STAR_SCHEMA_SQL = """
WITH m AS (SELECT order_id, MAX(updated_at) AS updated_at FROM shop_orders GROUP BY 1),
o AS (SELECT DISTINCT s.* FROM shop_orders s JOIN m USING (order_id, updated_at)),
i AS (SELECT DISTINCT * FROM order_items), d AS (SELECT DISTINCT * FROM deliveries),
f AS (SELECT DISTINCT * FROM feedback), s AS (SELECT DISTINCT * FROM inventory),
days AS (SELECT CAST(order_date AS DATE) AS day FROM o UNION ALL SELECT CAST(feedback_date AS DATE) FROM f UNION ALL SELECT date FROM s),
c AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
p AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)
SELECT 'dim_customer' AS table_name, COUNT(*) + 1 AS row_count, NULL AS unknown_customers, NULL AS unknown_products, NULL AS unknown_dates FROM c
UNION ALL SELECT 'dim_product', COUNT(*) + 1, NULL, NULL, NULL FROM p
UNION ALL SELECT 'dim_date', COALESCE(date_diff('day', MIN(day), MAX(day)) + 1, 0) + 1, NULL, NULL, NULL FROM days
UNION ALL SELECT 'fact_orders', COUNT(*), COUNT(*) FILTER (WHERE c.customer_id IS NULL), NULL, COUNT(*) FILTER (WHERE order_date IS NULL)
          FROM o LEFT JOIN c USING (customer_id)
UNION ALL SELECT 'fact_order_items', COUNT(*), COUNT(*) FILTER (WHERE c.customer_id IS NULL), COUNT(*) FILTER (WHERE p.product_id IS NULL),
                 COUNT(*) FILTER (WHERE o.order_date IS NULL)
          FROM i LEFT JOIN o USING (order_id) LEFT JOIN c ON c.customer_id = o.customer_id LEFT JOIN p ON p.product_id = i.product_id
UNION ALL SELECT 'fact_deliveries', COUNT(*), COUNT(*) FILTER (WHERE c.customer_id IS NULL), NULL, COUNT(*) FILTER (WHERE o.order_date IS NULL)
          FROM d LEFT JOIN o USING (order_id) LEFT JOIN c ON c.customer_id = o.customer_id
UNION ALL SELECT 'fact_feedback', COUNT(*), COUNT(*) FILTER (WHERE c.customer_id IS NULL), NULL, COUNT(*) FILTER (WHERE feedback_date IS NULL)
          FROM f LEFT JOIN c ON c.customer_id = f.customer_id
UNION ALL SELECT 'fact_inventory', COUNT(*), NULL, COUNT(*) FILTER (WHERE p.product_id IS NULL), COUNT(*) FILTER (WHERE date IS NULL)
          FROM s LEFT JOIN p ON p.product_id = s.product_id
"""
