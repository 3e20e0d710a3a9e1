"""Near duplicates by SimHash, found through deletion-variant signatures.

Two 64-bit fingerprints that differ in at most ``max_bits`` places are cut into
``max_bits // 2 + 1`` segments: one of these then differs in at most one bit.
Every fingerprint is indexed under each of its segments with each of its bits
deleted in turn, so two such fingerprints share a signature. An equality join
brings them together and the whole fingerprints are compared. Where there are
so many fingerprints that unrelated ones would often share a segment, segments
are shorter and a signature joins several of them, which makes it longer.

Equal fingerprints are one entry of the index. A dense group of near copies
shares many signatures, and its pairs are not listed: members are first
compared with one leader for each signature, and after that only across
components, which loses no connection.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.exact_dedup import HOT_SHARE, join_with_hot_keys
from salesmart.llm.packing import slices
from salesmart.llm.staging import staged
from salesmart.operators.components import components

SEED = 42
_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes: the bits set in over half of them.

    Eight bits are counted at a time, one in each byte of a word, over runs of
    at most 255 so that no byte overflows.
    """
    runs = -(-counts // 255)
    first_run = np.cumsum(runs) - runs
    starts = np.repeat(np.cumsum(counts) - counts, runs) + 255 * (np.arange(runs.sum()) - np.repeat(first_run, runs))
    out = np.zeros(len(counts), np.uint64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts).view(np.uint8).reshape(-1, 8)
        over_half = 2 * np.add.reduceat(lanes.astype(np.int64), first_run) > counts[:, None]
        for byte in range(8):
            out |= over_half[:, byte].astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """XXH64 of every run of words; of all words where there are fewer. ``bytes`` folds and splits by ASCII alone."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    return np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, map(slice, first, last)), repeat(SEED)), np.uint64, len(last))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long of the same bits) of every row; zero for texts without words."""
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 2 << 20):
                hashes = [shingle_hashes(t or "", shingle_words) for t in part.column(1).to_pylist()]
                counts = np.array([len(h) for h in hashes])
                out = np.zeros(len(hashes), np.uint64)
                if counts.any():
                    out[counts > 0] = majority_bits(np.concatenate(hashes), counts[counts > 0])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(out.view(np.int64))], names=["doc_id", "fingerprint"])

    return plain.mapInArrow(sign, f"doc_id {plain.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def signature_masks(fingerprints: int, max_bits: int) -> np.ndarray:
    """The bits that each signature keeps, as signed longs.

    Of ``max_bits + n`` segments some ``n + 1`` differ in one bit at most
    together. The fewest segments are taken with which signatures have more
    values than there are fingerprints, so that few unrelated ones share one.
    """
    cuts = [(max_bits // 2 + 1, 1), *((max_bits + n, n + 1) for n in range(1, 5))]
    segments, joined = next((c for c in cuts if fingerprints <= 1 << (64 * c[1] // c[0] - 1)), cuts[-1])
    bounds = [64 * i // segments for i in range(segments + 1)]
    masks = []
    for chosen in combinations(zip(bounds, bounds[1:]), joined):
        bits = [1 << bit for start, end in chosen for bit in range(start, end)]
        masks += [sum(bits) - deleted for deleted in bits]
    return np.array(masks, np.uint64).view(np.int64)


def _signatures(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint under each of its signatures: a hash of the bits kept and of their places."""
    masks = F.lit(signature_masks(distinct.count(), max_bits))
    kept = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return distinct.select("fingerprint", F.explode(masks).alias("mask")).select("fingerprint", F.xxhash64("mask", kept).alias("signature"))


def _close(a: str, b: str, max_bits: int) -> Column:
    return (F.col(a) != F.col(b)) & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits)


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``node`` and ``component`` for every fingerprint that another one is near to."""
    index = _signatures(distinct, max_bits).repartition("signature")
    # Each signature has its own mask, so that the many signatures of a dense group have different leaders.
    mask = F.xxhash64("signature")
    shared = (
        index.groupBy("signature").agg(F.min(F.col("fingerprint").bitwiseXOR(mask)).alias("least"), F.count(F.lit(1)).alias("size"))
        .where("size > 1").select(F.col("signature").alias("shared"), F.col("least").bitwiseXOR(F.xxhash64("signature")).alias("leader"), "size")
    )
    wanted = (F.col("signature") == F.col("shared")) & ((F.col("size") > 2) | _close("fingerprint", "leader", max_bits))
    members = staged(index.join(shared, wanted).drop("shared"), "shared_signatures")
    links = members.where(_close("fingerprint", "leader", max_bits)).select(F.col("fingerprint").alias("a"), F.col("leader").alias("b"))
    found = staged(components(links), "fingerprint_components")

    # Signatures of three and more may hold links that don't involve the leader; within a component they add nothing.
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("nodes"))
    named = (
        members.where("size > 2").select("signature", "fingerprint")
        .join(found.join(sizes, "component").withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("signature", "fingerprint", F.coalesce("component", "fingerprint").alias("component"), F.coalesce("nodes", F.lit(1)).alias("nodes"))
    )
    named = staged(named, "named_signatures")
    mixed = named.groupBy("signature").agg(
        F.max(F.struct("nodes", "component"))["component"].alias("main"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high")
    strays = named.join(mixed, "signature").where("component != main").select("signature", F.col("fingerprint").alias("a"), F.col("component").alias("own"))
    across = strays.join(named, "signature").where((F.col("own") != F.col("component")) & _close("a", "fingerprint", max_bits))
    more = staged(across.select("a", F.col("fingerprint").alias("b")), "links_across")
    if more.isEmpty():
        return found
    return components(more.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id among all documents that can be reached
    over links between fingerprints with at most ``max_bits`` differing bits,
    the document itself included; null only where none of them has an id.
    Texts without words, null ones too, share the fingerprint zero and are
    linked like any other. Other columns are not read.
    """
    signed = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = staged(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("size")), "fingerprint_classes")
    linked = staged(linked_fingerprints(classes.select("fingerprint"), max_bits), "linked_fingerprints")
    placed = classes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staged(placed.join(names, "component").select("fingerprint", "component_id", "size"), "named_fingerprints")
    rows = signed.count()
    return join_with_hot_keys(signed, named, "fingerprint", F.col("size") * HOT_SHARE > rows).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id, and all columns.

    Rows that share an id stay or go together; rows without an id can't be
    named and stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    columns = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped")).distinct()
    return plain.join(dropped, F.col(f"c{columns.index(id_col)}") == F.col("dropped"), "left_anti").toDF(*columns)
