"""Typing of delivered text: integers, decimals, dates and flags.

Every conversion gives null for unreadable input instead of failing, whatever
the session's ANSI setting, so one bad field never stops a nightly load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from salesmart.functions.text import strip_whitespace
from salesmart.schemas import FLAG_TRUE_TEXT

# An optional sign, digits, then optionally '.' and more digits; beside the '.' digits may be missing.
INTEGER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*)$"

# yyyy, yyyy-m or yyyy-m-d (month and day of one or two digits), the last
# optionally followed by a space or 'T' and anything (a time of day). There is no year 0.
DATE_TEXT = r"(?s)^(?!0000)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_int(c: Column | str) -> Column:
    """Text to a 32-bit integer: the integer part of a plain decimal number.

    '279.', '279.0' and ' 279.9 ' give 279, '.5' gives 0; '2.79e2', 'none', '' and values beyond
    the 32-bit range give null.
    """
    text = strip_whitespace(_col(c))
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(INTEGER_TEXT), F.when(whole == "", 0).otherwise(whole.try_cast("int")))


def as_decimal(c: Column | str, precision: int = 19, scale: int = 4) -> Column:
    """Number or numeric text to decimal(precision, scale), rounding half up."""
    return _col(c).try_cast(DecimalType(precision, scale))


def as_date(c: Column | str) -> Column:
    """Date text in mixed forms to a date, or null.

    Outer white space is ignored. 'yyyy-m-d' alone or followed by a space or
    'T' and a time gives that day; 'yyyy' and 'yyyy-m' give the first day.
    Impossible dates, 'm/d/yyyy', words and blanks give null. No pattern,
    time zone or parser setting is involved.
    """
    text = strip_whitespace(_col(c))
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def as_flag(c: Column | str, truthy: str = FLAG_TRUE_TEXT) -> Column:
    """True only when the text equals ``truthy`` exactly; anything else, null included, is false."""
    return _col(c).eqNullSafe(F.lit(truthy))


def conform_value(c: Column | str, source: DataType, target: DataType) -> Column:
    """Bring a column of type ``source`` to ``target`` without ever failing.

    Skips the cast when the types already agree, so typed Parquet extracts pay
    nothing, and routes text through the tolerant parsers above.
    """
    c = _col(c)
    if source == target:
        return c
    if isinstance(source, StringType):
        name = target.typeName()
        if name == "integer":
            return as_int(c)
        if name == "date":
            return as_date(c)
        if name == "boolean":
            return as_flag(c)
    return c.try_cast(target)
