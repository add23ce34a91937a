"""Exact ratios rounded half away from zero.

Dividing decimals in Spark rounds the quotient to a scale that depends on the
operand types (sometimes only 6 places), and rounding that again to 2 places can
land on the wrong side of a half. Doubles are worse. Instead the quotient is
computed with Spark's integral division ``div``, which is exact for decimals and
longs: for ``x = num * factor * 10**places``,

    round_half_away(x / den) = sign(x / den) * ((2|x| + |den|) div (2|den|))

and the integer result is turned back into a decimal with ``places`` digits.
Everything stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num, den, places: int = 2, factor: int = 1, dtype: str | None = None) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` are integer or decimal columns. The result is null when
    either is null or ``den`` is 0. ``dtype`` casts the result (default
    ``decimal(38, places)``).
    """
    num, den = _col(num), _col(den)
    scale = factor * 10 ** places
    x = num * F.lit(Decimal(scale))
    # ``div`` truncates; both operands are non-negative, so it is a floor.
    quotient = F.call_function("div", F.abs(x) * 2 + F.abs(den), F.abs(den) * 2)
    signed = F.when((x < 0) != (den < 0), -quotient).otherwise(quotient)
    value = signed.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))
    return F.when(den != 0, value).cast(dtype or f"decimal(38,{places})")


def exact_mean(values, places: int = 2, dtype: str | None = None) -> Column:
    """Aggregate: mean of the non-null ``values``, exact, rounded half away from zero.

    Null when there are no non-null values.
    """
    v = _col(values)
    return exact_ratio(F.sum(v), F.count(v), places=places, dtype=dtype)


def pct(part, whole, places: int = 2, dtype: str = "decimal(7,2)") -> Column:
    """``100 * part / whole``, exact, rounded half away from zero."""
    return exact_ratio(part, whole, places=places, factor=100, dtype=dtype)


def to_money(c, dtype: str = "decimal(22,2)") -> Column:
    return _col(c).cast(dtype)
