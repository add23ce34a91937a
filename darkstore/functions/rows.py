"""Row-level shapes shared by the analyses: de-duplication and order versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (nulls equal to nulls)."""
    return df.distinct()


def current_orders(orders: DataFrame) -> DataFrame:
    """The current state of every order: its row with the greatest ``updated_at``.

    The feed re-sends rows and writes corrected versions with a later
    ``updated_at``; rows equal in both columns are copies, so any one of them
    stands for the order. Only ``order_id``, ``updated_at`` and what the caller
    selects are read and shuffled. Spark plans the filter as a
    ``WindowGroupLimit`` that already keeps one row of each order before the
    shuffle.
    """
    latest = Window.partitionBy("order_id").orderBy(F.col("updated_at").desc())
    return (orders.withColumn("_version", F.row_number().over(latest))
            .where(F.col("_version") == 1)
            .drop("_version"))


def normalized_status(status) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.lower(F.trim(s))


def is_on_time(status="delivery_status") -> Column:
    """Status equals 'On Time' ignoring case and surrounding spaces; null is not on time."""
    return F.coalesce(normalized_status(status) == F.lit("on time"), F.lit(False))


def is_late(status="delivery_status") -> Column:
    """Status is non-null and not 'On Time' ignoring case and surrounding spaces."""
    s = normalized_status(status)
    return F.coalesce(s != F.lit("on time"), F.lit(False))


def month_text(ts) -> Column:
    """Calendar month of a date or timestamp as 'yyyy-MM'."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")
