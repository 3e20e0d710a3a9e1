"""Near duplicates among embeddings by iterative quantisation.

A rotation learned on a bounded sample turns vectors so that the signs of their
components make balanced codes of 64 bits. The codes are cut into parts, and each
part indexes its own Hamming table. Vectors that agree in all bits of at least
one part share a table entry and are compared by cosine on the original values,
in double precision. Those that agree in no part are not compared.

Parts get longer with the number of vectors, so that an entry holds about
``BLOCK`` of them at any size. Longer parts agree more rarely, so there are also
more tables, as many as it takes to bring together the share ``RECALL`` of the
pairs right at the threshold; nearer pairs meet more often. Their further bits
come from further rotations.

Equal vectors are one entry. Large table entries are compared block by block in
separate tasks. Tasks return counts and one link per vector and block, so the
pairs of a dense group are compared and never listed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.exact_dedup import HOT_SHARE, join_with_hot_keys
from salesmart.llm.staging import staged
from salesmart.operators.components import components

SAMPLE = 20_000  # vectors that the rotations are learned from
FEW = 100  # vectors of a length that are too few to learn from
BITS = 64  # of a code from one rotation
RECALL = 0.97
BLOCK = 2048  # vectors of a table entry that are compared at once


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that very large and very small values keep their direction."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = 40, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the code: principal directions, then the rotation nearest to a binary cube."""
    mean = sample.mean(0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    random = np.random.default_rng(seed)
    directions = axes[:, ::-1][:, :bits]
    if directions.shape[1] < bits:  # short vectors get more bits from random directions
        directions = np.hstack([directions, random.normal(size=(len(directions), bits - directions.shape[1]))])
    reduced = centred @ directions
    rotation, _ = np.linalg.qr(random.normal(size=(bits, bits)))
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (u @ v).T
    return mean, directions @ rotation


def random_directions(length: int, bits: int = BITS, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection for vectors of a length that is too rare to learn from."""
    return np.zeros(length), np.random.default_rng(seed).normal(size=(length, bits))


def _usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def table_plan(vectors: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a part, and number of tables.

    A balanced bit differs between two vectors with the probability that their
    angle has in a half turn.
    """
    width = max(8, math.ceil(math.log2(max(vectors, 1) / BLOCK)))
    agree = (1 - math.acos(min(max(threshold, 0.0), 1.0)) / math.pi) ** width
    return width, 1 if agree == 1 else math.ceil(math.log(1 - recall) / math.log(1 - agree))


def table_entries(unit: np.ndarray, rotations: list[tuple[np.ndarray, np.ndarray]], width: int, tables: int) -> np.ndarray:
    """The entry of every vector (row) in every table (column)."""
    signs = np.hstack([(unit - mean) @ projection >= 0 for mean, projection in rotations])[:, : width * tables]
    return signs.reshape(len(unit), tables, width) @ (1 << np.arange(width))


def _coded(classes: DataFrame, width: int, tables: int) -> DataFrame:
    """Every vector once for each table, under its entry there. Each length has rotations of its own."""
    rows = classes.orderBy(F.xxhash64("class_id")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    lengths, seeds = rows.map(len), range(5, 5 + -(-width * tables // BITS))
    samples = {int(n): _unit(np.stack([*rows[lengths == n]]).astype(float)) for n, count in lengths.value_counts().items() if count >= FEW}
    rotations = {n: [learn_rotation(sample, seed=seed) for seed in seeds] for n, sample in samples.items()}

    def encode(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("embedding").to_numpy(zero_copy_only=False)
            sizes, entries = np.array([len(v) for v in vectors]), np.zeros((len(vectors), tables), np.int32)
            for n in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == n)
                turned = rotations.get(n) or [random_directions(n, seed=seed) for seed in seeds]
                entries[at] = table_entries(_unit(np.stack(vectors[at]).astype(float)), turned, width, tables)
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * tables), pa.array(entries.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "entries"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    coded = classes.mapInArrow(encode, f"{kinds}, entries array<int>").withColumn("length", F.size("embedding"))
    return coded.select("*", F.posexplode("entries").alias("table", "entry"))


def _compare(threshold: float):
    """For one block, or two blocks of an entry: links of each vector, counted only in the first table where the pair meets."""

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("class_id").to_numpy()
        copies, side = (group.column(c).to_numpy() for c in ("copies", "side"))
        entries = np.stack(group.column("entries").to_numpy())
        table, own = group.column("table")[0].as_py(), group.column("left")[0].as_py() == group.column("right")[0].as_py()
        unit = _unit(np.stack(group.column("embedding").to_numpy()).astype(float))
        a = np.flatnonzero(side == 0)
        b = a if own else np.flatnonzero(side == 1)
        near = unit[a] @ unit[b].T >= threshold
        if own:
            np.fill_diagonal(near, False)
        for t in range(table):
            near &= entries[a, t][:, None] != entries[b, t][None, :]
        roots_a, roots_b = _roots(near, ids[a], ids[b])
        columns = [ids[a], near @ copies[b], roots_a]
        if not own:
            columns = [np.concatenate(c) for c in zip(columns, (ids[b], copies[a] @ near, roots_b))]
        linked = columns[1] > 0
        return pa.table({"class_id": columns[0][linked], "links": columns[1][linked].astype(np.int64), "root": columns[2][linked]})

    return compare


def _roots(near: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a block reaches over its links."""
    if not near.any():
        return ids_a, ids_b
    none = max(ids_a.max(), ids_b.max())
    while True:
        to_b = np.minimum(ids_b, np.where(near, ids_a[:, None], none).min(0))
        to_a = np.minimum(ids_a, np.where(near, to_b[None, :], none).min(1))
        if (to_a == ids_a).all() and (to_b == ids_b).all():
            return to_a, to_b
        ids_a, ids_b = to_a, to_b


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, recall: float = RECALL, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id and kept.

    Two vectors are linked if their labels are equal and not null and their
    cosine is ``threshold`` or more. ``component_id`` is the smallest id that
    can be reached over links. Vectors of different lengths have no cosine.
    Vectors that are null, zero, or hold null or non-finite components link with
    nothing and stay. Rows that repeat an id are vectors of their own.
    """
    rows = staged(
        vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"), F.col(label_col).alias("label")), "vectors"
    )
    comparable = _usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    usable = rows.where(comparable).withColumn("vector_key", F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    classes = staged(usable.groupBy("vector_key", "label", "embedding").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies")), "vector_classes")
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    coded = staged(_coded(classes, *table_plan(most, threshold, recall)), "vector_codes")

    entry = ["label", "length", "table", "entry"]
    sizes = coded.groupBy(*entry).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK)
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    pair = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("left"), F.greatest("block", other).alias("right"), (F.col("block") > other).cast("int").alias("side")),
    )
    dealt = coded.join(sizes, entry).withColumn("blocks", blocks).withColumn("block", block).withColumn("pair", F.explode(pair))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    found = staged(
        dealt.select(*entry, "pair.left", "pair.right", "pair.side", "class_id", "copies", "entries", "embedding")
        .groupBy(*entry, "left", "right")
        .applyInArrow(_compare(threshold), f"class_id {id_type}, links long, root {id_type}"),
        "vector_links",
    )
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    joined = components(found.where("class_id != root").select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    named = (
        classes.join(links, "class_id", "left").join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("vector_key", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
    )
    alone = rows.where(~comparable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    hot = F.col("copies") * HOT_SHARE > rows.count()
    placed = join_with_hot_keys(usable.select("vec_id", "vector_key"), staged(named, "vector_groups"), "vector_key", hot).select("vec_id", "n_links", "component_id")
    return placed.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
