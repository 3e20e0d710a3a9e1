"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as outer white space around delivered values:
# space, tab, line feed, carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only.

    Tabs, no-break spaces, inner spaces and case are kept; text of spaces only
    becomes '' (not null) and null stays null.
    """
    return F.trim(F.col(c) if isinstance(c, str) else c)


def strip_whitespace(c: Column | str) -> Column:
    """Strip any outer white space (spaces, tabs, line breaks) before parsing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c, F.lit(WHITESPACE))
