"""Column expressions agree with plain-Python definitions on generated values."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions import columns as C

prices = st.integers(0, 1000).map(lambda k: k / 1000)


def python_bin(x: float) -> str | None:
    """Right-closed ten-point bins, the lowest edge included."""
    if 0 <= x <= 0.1:
        return "0-10%"
    for i in range(2, 11):
        if (i - 1) / 10 < x <= i / 10:
            return f"{(i - 1) * 10}-{i * 10}%"
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(prices, min_size=1, max_size=60))
def test_bins_and_buckets_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p double")
    rows = df.select("p", C.price_bin("p").alias("b"), C.price_bucket("p").alias("k")).collect()
    for r in rows:
        assert r.b == python_bin(r.p)
        assert r.k == math.floor(r.p * 10) / 10


scaled = st.integers(-10**7, 10**7)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(scaled, min_size=1, max_size=60))
def test_rounding_matches_decimal_rules(spark, ints):
    # Values with an exact half at the fourth decimal, and ordinary ones.
    values = [i / 100000 for i in ints]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", C.round_half_even("x", 4).alias("e"), C.round_half_away("x", 4).alias("a")).collect()
    for r in rows:
        scaled_value = Decimal(repr(r.x * 10000))
        even = float(scaled_value.quantize(Decimal(1), rounding=ROUND_HALF_EVEN)) / 10000
        away = float(scaled_value.quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 10000
        assert r.e == even and r.a == away
