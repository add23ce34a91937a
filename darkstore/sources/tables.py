"""The seven source tables: declared schemas and loading.

Timestamps are wall-clock times without a zone, so they are read as
``TIMESTAMP_NTZ``; hour, day and month extraction then never depends on the
session time zone. Money is ``DECIMAL(12,2)`` rupees.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column types of each source table, in file column order.
SCHEMAS: dict[str, str] = {
    "customers": "customer_id BIGINT, customer_name STRING, customer_segment STRING, "
                 "area STRING, zone STRING",
    "products": "product_id BIGINT, product_name STRING, category STRING, "
                "sub_category STRING, list_price DECIMAL(12,2)",
    "shop_orders": "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, "
                   "order_total DECIMAL(12,2), payment_method STRING, updated_at TIMESTAMP_NTZ",
    "order_items": "order_id BIGINT, line_no INT, product_id BIGINT, quantity INT, "
                   "unit_price DECIMAL(12,2), discount_rate DECIMAL(5,4)",
    "deliveries": "order_id BIGINT, delivery_partner_id BIGINT, promised_time TIMESTAMP_NTZ, "
                  "actual_time TIMESTAMP_NTZ, delivery_time_minutes INT, delivery_status STRING",
    "feedback": "feedback_id BIGINT, order_id BIGINT, customer_id BIGINT, rating INT, "
                "sentiment STRING, feedback_category STRING, feedback_date TIMESTAMP_NTZ",
    "inventory": "product_id BIGINT, store_id BIGINT, date DATE, stock_received INT, "
                 "damaged_stock INT",
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``folder/name.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}
