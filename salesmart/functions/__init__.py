"""Column-to-column expressions: every rule of the sales mart as a native Spark expression."""

from salesmart.functions.casts import as_date, as_decimal, as_flag, as_int, conform_value
from salesmart.functions.measures import extended_price, order_month, order_year, rounded_mean
from salesmart.functions.rules import backfill, fill_missing, is_missing_text, where_known, where_present
from salesmart.functions.text import clean_text, strip_whitespace
from salesmart.functions.workdays import (
    business_days,
    business_days_compat,
    business_days_exact,
    weekdays_before,
)

__all__ = [
    "as_date",
    "as_decimal",
    "as_flag",
    "as_int",
    "backfill",
    "business_days",
    "business_days_compat",
    "business_days_exact",
    "clean_text",
    "conform_value",
    "extended_price",
    "fill_missing",
    "is_missing_text",
    "order_month",
    "order_year",
    "rounded_mean",
    "strip_whitespace",
    "weekdays_before",
    "where_known",
    "where_present",
]
