"""Money and calendar measures used by the published tables and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extended_price(qty: Column | str, price: Column | str, discount: Column | str) -> Column:
    """qty * (price - discount), exact decimal(31,4).

    The discount is an amount per unit, not a rate. Any null operand gives
    null; zero and negative results (returns, oversized discounts) are kept.
    """
    return (_col(qty) * (_col(price) - _col(discount))).cast("decimal(31,4)")


def order_year(c: Column | str) -> Column:
    """Calendar year of a date; null stays null and forms its own group."""
    return F.year(_col(c))


def order_month(c: Column | str) -> Column:
    """Calendar month of a date; null stays null."""
    return F.month(_col(c))


def rounded_mean(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Exact mean total/count rounded half away from zero, as a double.

    Works on the integer sum and count in decimal(38,0), so no binary fraction
    decides a tie (201/200 gives 1.01) and large sums cannot overflow. Null when
    the count is zero or either input is null.
    """
    scale = 10**places
    total = _col(total).cast("decimal(38,0)")
    count = _col(count).cast("decimal(38,0)")
    units = F.abs(total) * F.lit(2 * scale) + count
    step = F.lit(2) * count
    # floor(units / step), computed as an exact division of a multiple of step.
    steps = ((units - F.pmod(units, step)) / step).cast("decimal(38,0)")
    # The sign is set while the value is decimal, which has no negative zero.
    signed = F.when(total < 0, -steps).otherwise(steps)
    return F.when((count > 0) & total.isNotNull(), signed.cast("double") / F.lit(float(scale)))
