"""Best-fit packing of documents into sequences of fixed length.

Documents are cut only where they are longer than a sequence. What decides
where a piece goes is its length alone, so the plan is made over the histogram
of lengths: at most ``max_tokens`` counts, whatever the number of documents.
Best-fit decreasing over counts places whole runs of equal pieces at once, and
each piece then takes the slot that the plan has for its rank among the pieces
of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm import token_ids
from salesmart.llm.staging import staged

MAX_TOKENS = 4096

PIECES = "doc_id {id}, piece int, start long, length int, ids_crc32 long, ids binary, task int, nth long"
PLAN = "length int, rank_from long, rank_to long, per_sequence int, sequence_from long, offset_from int"


def plan_slots(counts: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``{length: count}``.

    Returns rows (length, rank_from, rank_to, per_sequence, sequence_from,
    offset_from): the pieces of this length with ranks from rank_from up to
    rank_to go, ``per_sequence`` at a time, one behind the other from
    offset_from on, to the sequences from sequence_from on.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, count)
    levels: list[int] = []  # keys of room, ascending
    plan, opened = [], 0

    def put_back(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in room:
                room[free] = []
                insort(levels, free)
            room[free].append((first, count))

    for length in sorted((n for n in counts if n > 0), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(levels, length)
            if at < len(levels):
                free = levels[at]
                first, count = room[free].pop()
                if not room[free]:
                    del room[free], levels[at]
            else:
                free, first, count = max_tokens, opened, -(-left // (max_tokens // length))
                opened += count
            # While the room left still takes this length, it is the best fit for the next piece too.
            each = free // length
            full = min(count, left // each)
            if full:
                plan.append((length, rank, rank + full * each, each, first, max_tokens - free))
                put_back(free - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < count and left:
                plan.append((length, rank, rank + left, left, first + full, max_tokens - free))
                put_back(free - left * length, first + full, 1)
                full, left = full + 1, 0
            put_back(free, first + full, count - full)
    return plan


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int, id_col: str, text_col: str, keep_ids: bool) -> DataFrame:
    """Every document's pieces, numbered within their task and length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_ids.load(tokenizer), np.array([end_id], "<u4").tobytes()
        width = encoder.width(end_id)
        seen: Counter[int] = Counter()
        task = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, 1, 8 << 20):
                doc_ids = part.column(0)
                row, out = [], []
                for i, ids in enumerate(encoder.encode_batch(part.column(1))):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                        own = ids[at : at + 4 * max_tokens]
                        n = len(own) // 4
                        row.append(i)
                        out.append((piece, at // 4, n, zlib.crc32(own), token_ids.pack_ids(np.frombuffer(own, "<u4"), width) if keep_ids else None, task, seen[n]))
                        seen[n] += 1
                columns = list(zip(*out))
                kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                names = ("piece", "start", "length", "ids_crc32", "ids", "task", "nth")
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(row)), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc_id", *names]
                )

    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(cut, PIECES.format(id=plain.schema["doc_id"].dataType.simpleString()))


def slices(batch: pa.RecordBatch, text_at: int, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` bytes of text each, so that long texts don't add up in memory."""
    import pyarrow.compute as pc

    if not batch.num_rows:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(size // most)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        yield batch.slice(a, b - a)


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    max_tokens: int = MAX_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """Pack all documents into few sequences of at most ``max_tokens`` tokens.

    A document's tokens are its text's ids (null: none) and ``end_id``, so even
    an empty text takes one place. Longer documents are cut into full pieces
    and a rest. Returns one row per piece: doc_id, piece, start (its document's
    tokens before it), length, ids_crc32, sequence_id, offset and, with
    ``keep_ids``, the ids as ``token_ids.unpack_ids`` reads them. Rows that repeat
    an id are packed each for itself; other columns are not read.
    """
    spark = docs.sparkSession
    pieces = staged(tokenized_pieces(docs, tokenizer, end_id, max_tokens, id_col, text_col, keep_ids), "pieces")
    by_task = staged(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece_lengths")
    # One row for each of max_tokens lengths at most.
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_slots(histogram, max_tokens), PLAN)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    slot = F.col("rank") - F.col("rank_from")
    fits = (F.col("p.length") == F.col("s.length")) & (F.col("rank") >= F.col("rank_from")) & (F.col("rank") < F.col("rank_to"))
    return (
        ranked.alias("p")
        .join(F.broadcast(plan.alias("s")), fits)
        .select(
            "doc_id",
            "piece",
            "start",
            F.col("p.length").cast("long").alias("length"),
            "ids_crc32",
            (F.col("sequence_from") + F.floor(slot / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("offset_from") + (slot % F.col("per_sequence")) * F.col("p.length")).cast("long").alias("offset"),
            *(["ids"] if keep_ids else []),
        )
    )
