"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.sources import layers


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the corpus operators and read back."""
    return layers.staged(df, "llm", name)
