"""Rows stored so that filters on several columns each read a small part of the table."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 7  # of the place of a row in each column


def _as_number(df: DataFrame, column: str) -> Column:
    kind = df.schema[column].dataType.typeName()
    return (F.unix_date(column) if kind == "date" else F.col(column)).cast("double")


def clustered(df: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """``df`` in ``parts`` partitions, ordered along a Z-curve over ``columns`` (dates or numbers).

    Each value is replaced by its place among 2 ** ``BITS`` ranges that hold about as many
    rows each, and the binary digits of the places are interleaved. Rows that
    are near in all columns are then near in order, so every partition spans a
    small range of each column. Nulls have a range of their own at the end.
    """
    ranges = 1 << BITS
    numbers = df.withColumns({f"_number_{i}": _as_number(df, c) for i, c in enumerate(columns)})
    wanted = [k / (ranges - 1) for k in range(1, ranges - 1)]
    bounds = numbers.agg(*[F.percentile_approx(f"_number_{i}", wanted, 10_000) for i in range(len(columns))]).first()
    splits = [[-float("inf"), *sorted({*(b or []), 0.0}), float("inf")] for b in bounds]
    names = [[f"{kind}_{i}" for i in range(len(columns))] for kind in ("_number", "_place")]
    placed = Bucketizer(splitsArray=splits, inputCols=names[0], outputCols=names[1], handleInvalid="keep").transform(numbers)
    digits = [
        F.shiftleft(F.shiftright(F.col(name).cast("bigint"), bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
        for i, name in enumerate(names[1]) for bit in range(BITS + 1)
    ]
    along = placed.withColumn("_curve", reduce(Column.__add__, digits))
    order = ["_curve", *names[0]]
    return along.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(*df.columns)


def parts_read(stored: DataFrame, column: str) -> DataFrame:
    """One row: how many of the table's files a filter on one value of ``column`` has to read on average.

    A file can be skipped if the value lies outside the file's smallest and
    largest. The ranges of all files are compared with each distinct value, so
    use it for tables of up to some thousand files.
    """
    value = F.col(column)
    files = stored.groupBy("_metadata.file_path").agg(F.count(F.lit(1)).alias("rows"), F.min(value).alias("least"), F.max(value).alias("most")).collect()
    ranges = [F.struct(F.lit(f.least).alias("least"), F.lit(f.most).alias("most")) for f in files if f.least is not None]
    held = F.size(F.filter(F.array(*ranges), lambda r: F.col("value").between(r["least"], r["most"]))) if ranges else F.lit(0)
    reads = stored.select(value.alias("value")).where("value IS NOT NULL").distinct().select(held.alias("reads"))
    counted = reads.agg(F.count(F.lit(1)).alias("value_count"), F.avg("reads").alias("parts_read"))
    return counted.select(
        F.lit(column).alias("filter_column"), F.lit(sum(f.rows for f in files)).cast("bigint").alias("table_rows"), "value_count", F.lit(len(files)).cast("bigint").alias("part_count"), "parts_read"
    )
