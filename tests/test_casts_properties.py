"""The lenient casts against plain-Python versions of the same rules, on
generated text: plain numbers, signs, exponents, surrounding spaces,
currency signs, thousands separators, NaN, partial and impossible dates."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.functions import casts
from test_api_brute_force import py_amount, py_day, py_int

digits = st.text(alphabet="0123456789", min_size=1, max_size=7)
number_text = st.builds(
    lambda sign, whole, frac, exp, pad_l, pad_r: f"{pad_l}{sign}{whole}{frac}{exp}{pad_r}",
    st.sampled_from(["", "-", "+"]),
    digits,
    st.one_of(st.just(""), st.just("."), digits.map(lambda d: "." + d)),
    st.one_of(st.just(""), st.integers(-5, 5).map(lambda e: f"e{e}")),
    st.sampled_from(["", " ", "\t"]),
    st.sampled_from(["", " "]),
)
odd_text = st.sampled_from(["", " ", "n/a", "NaN", "nan", " NAN ", "$12.50", "1,234.50", ".5", "12.", "1e2",
                            "6.0.7", "-0", "0.004", "1.005", "0.285", "2147483648", "-2147483649", "Infinity"])
day_text = st.builds(
    lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
    st.sampled_from(["", "T00:00:00.000", "T18:30:00.000", " "]),
) | st.sampled_from(["2025-2-03", "03/11/2026", "unknown", "2026-07", "20260715", " 2026-01-01"])


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    numbers=st.lists(st.one_of(number_text, odd_text), min_size=200, max_size=200),
    days=st.lists(day_text, min_size=200, max_size=200),
)
def test_casts_match_python_rules(spark, numbers, days):
    df = spark.createDataFrame(list(zip(numbers, days)), "n string, d string")
    got = df.select(
        "n", "d",
        casts.truncating_int("n").alias("i"),
        casts.rounded_amount("n").alias("a"),
        casts.parse_day("d").alias("day"),
    ).collect()
    for r in got:
        assert _same(r["i"], py_int(r["n"])), (r["n"], r["i"])
        assert _same(r["a"], py_amount(r["n"])), (r["n"], r["a"])
        assert r["day"] == py_day(r["d"]), (r["d"], r["day"])
