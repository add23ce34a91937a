"""Shared column expressions and DataFrame shapes used by the analyses."""

from darkstore.functions.exact import exact_mean, exact_ratio, to_money
from darkstore.functions.rows import current_orders, distinct_rows, is_on_time, is_late

__all__ = ["exact_mean", "exact_ratio", "to_money", "current_orders", "distinct_rows",
           "is_on_time", "is_late"]
