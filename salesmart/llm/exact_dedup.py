"""Exact duplicates by two-pass Bloom filtering.

The first pass enters a 64-bit hash of every normalised text into a counting
filter: a row of cells, of which only those hit more than once are remembered,
as single bits. The second pass probes the filter with every hash. A clear bit
proves that the text occurs once, and its row goes straight to the result.
Only rows whose bit is set are shuffled, grouped by SHA-256 and decided
exactly, so false positives of the filter cost time and never change a result.

The filter is broadcast. Its size is ``filter_bits`` at most, whatever the
number of rows; 2**27 bits keep false positives under a tenth up to about ten
million distinct texts. Beyond that more unique rows take the exact way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.staging import staged
from salesmart.llm.text_keys import ascii_lower, text_or_empty

FILTER_BITS = 1 << 27
BITS_PER_ROW = 16
HOT_SHARE = 1000  # a key with more than one row in so many is joined by broadcast


def _filter_size(rows: int, filter_bits: int) -> int:
    """A power of two with ``BITS_PER_ROW`` bits a row, between 64 and ``filter_bits``."""
    return max(64, min(filter_bits, 1 << max(rows * BITS_PER_ROW - 1, 1).bit_length()))


def repeated_cells(hashes: DataFrame, bits: int) -> DataFrame:
    """First pass: the cells that more than one row hits, packed into words of 64 bits."""
    return (
        hashes.groupBy(F.pmod("text_hash", F.lit(bits)).alias("cell"))
        .agg(F.count(F.lit(1)).alias("hits"))
        .where("hits > 1")
        .groupBy(F.expr("cell div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits"))
    )


def with_repeat_flag(df: DataFrame, filter_words: DataFrame, bits: int) -> DataFrame:
    """Second pass: ``maybe_repeated`` is false only where the row's hash is certainly unique."""
    cell = F.pmod("text_hash", F.lit(bits))
    probed = df.withColumn("word", (cell / 64).cast("long")).join(F.broadcast(filter_words), "word", "left")
    hit = F.getbit(F.coalesce("bits", F.lit(0).cast("long")), (cell % 64).cast("int")) == 1
    return probed.withColumn("maybe_repeated", hit).drop("word", "bits")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per row of ``docs``, saying which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as the
    empty text. Of equal texts the largest id stays; null ids stay only in
    groups that have no other. Rows that repeat both id and text are all
    marked alike. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``; other columns of ``docs`` are not read. An empty table
    gives an empty result.
    """
    text = ascii_lower(text_or_empty(F.col(text_col)))
    digests = staged(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("t")).select(
            "doc_id", F.xxhash64("t").alias("text_hash"), F.sha2("t", 256).alias("text_sha256")
        ),
        "text_digests",
    )
    rows = digests.count()
    bits = _filter_size(rows, filter_bits)
    flagged = with_repeat_flag(digests, staged(repeated_cells(digests, bits), "repeated_cells"), bits)

    once = flagged.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    several = flagged.where("maybe_repeated").select("doc_id", "text_sha256")
    groups = staged(
        several.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text_groups"
    )
    decided = join_with_hot_keys(several, groups, "text_sha256", F.col("group_size") * HOT_SHARE > rows)
    return once.unionByName(
        decided.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def join_with_hot_keys(rows: DataFrame, groups: DataFrame, key: str, is_hot: Column) -> DataFrame:
    """Join every row with its group without sending a hot group to one task.

    Fewer than ``HOT_SHARE`` groups can be hot, so those are broadcast; the
    others are joined by a shuffle in which no key has many rows.
    """
    hot, rest = groups.where(is_hot), groups.where(~is_hot)
    hot_keys = F.broadcast(hot.select(key))
    return rows.join(F.broadcast(hot), key).unionByName(rows.join(hot_keys, key, "left_anti").join(rest, key))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    As ``duplicate_groups`` decides, but of rows that repeat both id and text
    one stays. Texts that the filter shows to be unique are not shuffled.
    """
    columns = docs.columns
    # Positional names keep clear of any column the table may bring.
    plain = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    doc_id, text = (F.col(f"c{columns.index(c)}") for c in (id_col, text_col))
    hashed = plain.withColumn("text_hash", F.xxhash64(ascii_lower(text_or_empty(text))))
    hashes = staged(hashed.select("text_hash"), "text_hashes")
    bits = _filter_size(hashes.count(), filter_bits)
    flagged = with_repeat_flag(hashed, staged(repeated_cells(hashes, bits), "repeated_cells"), bits)
    once = flagged.where(~F.col("maybe_repeated"))
    several = flagged.where("maybe_repeated").withColumn("sha", F.sha2(ascii_lower(text_or_empty(text)), 256))
    everything = F.struct(doc_id.alias("id"), *[F.col(c) for c in plain.columns])
    stay = several.groupBy("sha").agg(F.max_by(everything, F.struct(doc_id.isNotNull(), doc_id)).alias("row")).select("row.*")
    return once.select(*plain.columns).unionByName(stay.select(*plain.columns)).toDF(*columns)
