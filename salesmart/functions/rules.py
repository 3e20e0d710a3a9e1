"""Business rules for missing product attributes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import CATEGORY_RULES, COLOR_PLACEHOLDER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing(c: Column | str, value: str = COLOR_PLACEHOLDER) -> Column:
    """Replace null only; '' and every other value stay as they are."""
    return F.coalesce(_col(c), F.lit(value))


def is_missing_text(c: Column | str) -> Column:
    """Null or empty after trimming counts as missing."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def backfill(
    target: Column | str,
    source: Column | str,
    rules: Iterable[tuple[str, tuple[str, ...], str | None]] = CATEGORY_RULES,
) -> Column:
    """Fill a missing ``target`` from ``source`` by ordered rules, first match wins.

    Each rule is (value, exact names, substring or None). Matching is exact and
    case-sensitive on ``source`` as given. Without a match the target keeps its
    own value, so null stays null and '' stays ''. A present target is never changed.
    """
    target, source = _col(target), _col(source)
    derived = None
    for value, names, substring in rules:
        test = source.isin(list(names))
        if substring is not None:
            test = source.contains(substring) | test
        derived = (F.when(test, F.lit(value)) if derived is None else derived.when(test, F.lit(value)))
    if derived is None:
        return target
    return F.when(is_missing_text(target), derived.otherwise(target)).otherwise(target)


def where_known(df, column: str, placeholder: str = COLOR_PLACEHOLDER):
    """Rows whose ``column`` is neither null nor exactly ``placeholder``."""
    return df.where(F.col(column) != F.lit(placeholder))


def where_present(df, *columns: str):
    """Rows where every listed column is non-null; each test can reach its own side of a join."""
    for name in columns:
        df = df.where(F.col(name).isNotNull())
    return df
