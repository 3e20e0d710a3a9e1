"""The tolerant parsers against a plain-Python statement of their rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions import as_date, as_decimal, as_int, rounded_mean

OUTER = " \t\n\r\x0b\x0c"


def expected_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?", text.strip(OUTER), re.S)
    if not m:
        return None
    year, month, day = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def expected_int(text):
    if text is None:
        return None
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", text.strip(OUTER))
    if not m or not m.group(2) and m.group(3) is None:
        return None
    value = int(m.group(1) + (m.group(2) or "0"))
    return value if -(2**31) <= value < 2**31 else None


PAD = st.sampled_from(["", " ", "  ", "\t", " \t "])
YEAR = st.integers(min_value=1, max_value=9999).map(lambda y: f"{y:04d}")
PART = st.one_of(st.integers(min_value=0, max_value=40).map(str), st.integers(min_value=0, max_value=12).map(lambda v: f"{v:02d}"))
TAIL = st.sampled_from(["", " 00:00:00", "T10:11:12", "T", " x", "x", "/", "-", " a\nb", "T\n"])
DATE_TEXT = st.one_of(
    st.builds(lambda p, y, m, d, t, q: f"{p}{y}-{m}-{d}{t}{q}", PAD, YEAR, PART, PART, TAIL, PAD),
    st.builds(lambda p, y, m, q: f"{p}{y}-{m}{q}", PAD, YEAR, PART, PAD),
    st.builds(lambda p, y, q: f"{p}{y}{q}", PAD, YEAR, PAD),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", PART, PART, YEAR),
    st.sampled_from(["unknown", "TBD", "0000-00-00", "", "   ", "2021-02-30", "0000", "0000-01-01", "+2021-01-01", "12021-01-01"]),
    st.none(),
)
INT_TEXT = st.one_of(
    st.builds(
        lambda p, s, n, f, q: f"{p}{s}{n}{f}{q}",
        PAD,
        st.sampled_from(["", "+", "-"]),
        st.integers(min_value=0, max_value=2**34).map(str),
        st.sampled_from(["", ".", ".0", ".5", ".99"]),
        PAD,
    ),
    st.sampled_from(["2.79e2", "none", "", " ", "0x1F", "1,000", "١٢", "--1", ".5", ".", "-.5", "+", "007"]),
    st.none(),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(DATE_TEXT, min_size=100, max_size=300))
def test_date_text_follows_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(as_date("t")).collect()]
    assert got == [expected_date(t) for t in texts]


@settings(max_examples=4, deadline=None)
@given(st.lists(INT_TEXT, min_size=100, max_size=300))
def test_integer_text_follows_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(as_int("t")).collect()]
    assert got == [expected_int(t) for t in texts]


def half_away(total: int, count: int) -> float:
    q = Fraction(abs(total), count) * 100
    steps = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
    return (steps if total >= 0 else -steps) / 100


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**6)), min_size=50, max_size=200))
def test_rounded_mean_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [half_away(s, n) for s, n in pairs]


def test_decimal_text_rounds_half_away_from_zero(spark):
    texts = ["34.9900", "1.00005", "-1.00005", "2.00004", "abc", "", None, "  7.5 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(as_decimal("t", 19, 4)).collect()]
    expected = [Decimal("34.9900"), Decimal("1.0001"), Decimal("-1.0001"), Decimal("2.0000"), None, None, None, Decimal("7.5000")]
    assert got == expected
