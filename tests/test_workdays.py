"""The weekday counts against a day-by-day count and their algebraic laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions import business_days_compat, business_days_exact

DATES = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31))


def brute_force(start: dt.date, end: dt.date) -> int:
    lo, hi, sign = (start, end, 1) if start <= end else (end, start, -1)
    days = (hi - lo).days
    return sign * sum(1 for i in range(days) if (lo + dt.timedelta(days=i)).weekday() < 5)


def compat_formula(start: dt.date, end: dt.date) -> int:
    d = (end - start).days
    return d - 2 * (d // 7) - (1 if start.weekday() == 6 else 0) - (1 if end.weekday() == 5 else 0)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(DATES, DATES, DATES), min_size=50, max_size=200))
def test_exact_count_matches_day_by_day_and_laws(spark, triples):
    df = spark.createDataFrame(triples, "a date, b date, c date")
    rows = df.select(
        "a",
        "b",
        business_days_exact("a", "b").alias("ab"),
        business_days_exact("b", "a").alias("ba"),
        business_days_exact("b", "c").alias("bc"),
        business_days_exact("a", "c").alias("ac"),
        business_days_compat("a", "b").alias("compat"),
    ).collect()
    for r in rows:
        assert r.ab == brute_force(r.a, r.b)
        assert r.ba == -r.ab
        assert r.ab + r.bc == r.ac
        assert r.compat == compat_formula(r.a, r.b)


def test_null_dates_give_null(spark):
    df = spark.createDataFrame([(None, dt.date(2024, 1, 1)), (dt.date(2024, 1, 1), None)], "a date, b date")
    rows = df.select(business_days_exact("a", "b"), business_days_compat("a", "b")).collect()
    assert all(v is None for r in rows for v in r)


def test_long_spans_in_both_directions(spark):
    pairs = [(dt.date(1995, 1, 2), dt.date(2001, 8, 1)), (dt.date(2001, 8, 1), dt.date(1995, 1, 2))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(business_days_exact(F.col("a"), F.col("b"))).collect()]
    assert got == [brute_force(a, b) for a, b in pairs]
