"""Business-day counts between two dates, in closed form.

No date range is ever expanded, so a span of thousands of days costs the same
as one day and the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday: weekday positions are counted from here (0 = Monday ... 6 = Sunday).
_ANCHOR_MONDAY = "1970-01-05"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div7(n: Column) -> Column:
    """Floor division by 7 in integers (rounds toward minus infinity)."""
    return ((n - F.pmod(n, F.lit(7))) / F.lit(7)).cast("bigint")


def weekdays_before(d: Column | str) -> Column:
    """Number of Monday-to-Friday dates from the anchor Monday up to, not including, ``d``.

    Negative before the anchor; differences of this count are weekday counts.
    """
    n = F.datediff(_col(d), F.lit(_ANCHOR_MONDAY).cast("date"))
    return F.lit(5) * _floor_div7(n) + F.least(F.pmod(n, F.lit(7)), F.lit(5)).cast("bigint")


def business_days_exact(start: Column | str, end: Column | str) -> Column:
    """Weekdays x with start <= x < end; minus those with end <= x < start when reversed.

    Null if either date is null. No holidays. Swapping the dates negates the
    count and counts over adjacent ranges add up.
    """
    return (weekdays_before(end) - weekdays_before(start)).cast("bigint")


def business_days_compat(start: Column | str, end: Column | str) -> Column:
    """The older approximate count, kept so historical figures can be reproduced.

    With d the calendar days from start to end: d - 2*floor(d/7), less one if
    start is a Sunday and less one if end is a Saturday. It misses a weekend
    inside the leftover part-week, so Friday to Monday gives 3.
    """
    start, end = _col(start), _col(end)
    d = F.datediff(end, start)
    sunday_start = F.when(F.dayofweek(start) == 1, 1).otherwise(0)
    saturday_end = F.when(F.dayofweek(end) == 7, 1).otherwise(0)
    return (d - F.lit(2) * _floor_div7(d) - sunday_start - saturday_end).cast("bigint")


def business_days(start: Column | str, end: Column | str, compat: bool = False) -> Column:
    """Exact weekday count by default; ``compat=True`` gives the approximate one."""
    return business_days_compat(start, end) if compat else business_days_exact(start, end)
