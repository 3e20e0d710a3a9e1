"""How much of a large table one task handles."""

from __future__ import annotations

from pyspark.sql import DataFrame

LINES_PER_TASK = 500_000
FEW_TASKS = 8  # so many are left to the planner


def dealt(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to this many tasks, unless these are few.

    Left to itself, Spark joins small tasks until there are about as many as
    cores, so that the memory of each grows with the data.
    """
    return df.repartition(tasks, *keys) if tasks > FEW_TASKS else df
