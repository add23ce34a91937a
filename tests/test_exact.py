"""Exact ratios against Python's decimal arithmetic, on generated values."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from darkstore.functions.exact import exact_ratio

amounts = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                      allow_nan=False, allow_infinity=False)
counts = st.integers(min_value=-10_000, max_value=10_000)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(amounts, counts), min_size=1, max_size=40))
def test_exact_ratio_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "num decimal(12,2), den bigint")
    got = [r.q for r in df.select(exact_ratio("num", "den", places=2, factor=100).alias("q")).collect()]
    for (num, den), q in zip(pairs, got):
        if den == 0:
            assert q is None
            continue
        exact = (num * 100) / Decimal(den)
        expected = abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(exact)
        assert q == expected, (num, den)


def test_exact_ratio_halves_go_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (-5, 1000)], "num bigint, den bigint")
    got = [r.q for r in df.select(exact_ratio(F.col("num"), F.col("den"), places=2).alias("q")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.01"), Decimal("-0.01")]
