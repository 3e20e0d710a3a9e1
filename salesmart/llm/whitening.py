"""Whitening of embeddings: decorrelated components of variance one.

Vectors are scaled and cut to whole numbers, so that sums over them are exact
whatever the order of the tasks. The components are fitted on every distinct
vector once, so copies don't pull them. Their covariance is added up from one
small matrix per task. Single-precision eigenvectors of it are the start, and
the iteration of Ogita and Aishima, which is matrix multiplication only,
corrects them in double precision. Eigenvectors whose eigenvalues lie too close
together for it are turned among themselves by solving the small problem that
they span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.staging import staged

SCALE = 256
CLOSE = 1e-5  # gap between eigenvalues, as a share of the matrix, that single precision can't be trusted with
MAX_TASKS = 2048  # that add up matrices; each sends one, so what is shuffled has a bound


def refined_eigenvectors(a: np.ndarray, x: np.ndarray, rounds: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of the symmetric ``a``, from the approximate eigenvectors in the columns of ``x``.

    Each round measures how far the columns are from orthonormal (``r``) and
    ``a`` from diagonal in them (``s``), and corrects both to second order. The
    correction of a pair is divided by the gap between its eigenvalues, so pairs
    that are closer than ``CLOSE``, or than the error left, are only kept
    orthonormal. Every second round ends with a sub-solve of each cluster of
    such pairs, shifted by its mean, which separates them.
    """
    size = np.linalg.norm(a)
    for turn in range(rounds):
        r, s = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        gap = values[None, :] - values[:, None]
        error = 2 * (np.linalg.norm(s - np.diag(values)) + size * np.linalg.norm(r))
        near = max(error, CLOSE * size)
        apart = np.abs(gap) > near
        x = x + x @ np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
        if turn % 2:
            order = np.argsort(-values)
            x, values = x[:, order], values[order]
            for cluster in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > near) + 1):
                if len(cluster) > 1:
                    part = x[:, cluster]
                    shifted = part.T @ (a @ part - values[cluster].mean() * part)
                    x[:, cluster] = part @ np.linalg.eigh((shifted + shifted.T) / 2)[1][:, ::-1]
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order] / np.linalg.norm(x[:, order], axis=0)


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors, from a single-precision start. Directions without variance are left out."""
    scale = np.trace(covariance)
    if not scale > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    scaled = covariance / scale
    values, vectors = refined_eigenvectors(scaled, np.linalg.eigh(scaled.astype(np.float32))[1][:, ::-1].astype(float))
    some = values > len(values) * np.finfo(float).eps
    return values[some] * scale, vectors[:, some]


@dataclass
class Whitening:
    """What is known of the vectors of one length."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact sum of (n x - sums) squared for each row, in whole numbers of any size."""
        n, most = self.n, int(np.abs(x).max(initial=0)) + 1
        sums = self.sums
        if most * max(most, int(np.abs(sums).max(initial=0))) * x.shape[1] >= 1 << 62:
            x, sums = x.astype(object), sums.astype(object)
        squares, products, constant = (x * x).sum(1), (x * sums).sum(1), sum(int(s) ** 2 for s in sums)
        return [n * n * int(q) - 2 * n * int(p) + constant for q, p in zip(squares, products)]


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * c)`` for every component; null if the vector or a component is null or not finite."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(values, lambda c: F.floor(c * scale)))


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length with the places and the matrix of its vectors."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    starts = column.offsets.to_numpy()[:-1] - column.offsets[0].as_py()
    for length in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == length)
        yield length, at, flat[starts[at][:, None] + np.arange(length)]


def _added_up(vectors: DataFrame, matrix: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each length the sum of ``matrix(length, vectors)`` over all vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, x in _by_length(batch.column(0)):
                sums[length] = sums.get(length, 0) + np.atleast_2d(matrix(length, x))
        for length, m in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(m)), pa.array(range(len(m))), pa.array(m.tolist(), pa.list_(pa.float64()))], names=["length", "i", "part"])

    def merge(group: pa.Table) -> pa.Table:
        total = np.sort(np.stack(group.column("part").to_numpy()), axis=0).sum(0)  # sorted, so that the order of the tasks changes nothing
        return pa.table({"length": group.column("length")[:1], "i": group.column("i")[:1], "part": pa.array([total.tolist()])})

    kinds = "length long, i long, part array<double>"
    rows = vectors.coalesce(MAX_TASKS).mapInArrow(add, kinds).groupBy("length", "i").applyInArrow(merge, kinds).collect()
    return {length: np.array([r["part"] for r in sorted((r for r in rows if r["length"] == length), key=lambda r: r["i"])]) for length in {r["length"] for r in rows}}


def fit(distinct: DataFrame, components: int) -> dict[int, Whitening]:
    """Learn from every row of ``distinct``, whose only column ``x`` holds whole numbers. Each length is fitted for itself.

    The driver receives one matrix for each length, with as many rows and columns as the vectors have components.
    """
    totals = distinct.select(F.size("x").alias("length"), F.posexplode("x").alias("i", "v")).groupBy("length", "i").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("sum"))
    found: dict[int, list] = {}
    for r in totals.orderBy("length", "i").collect():
        found.setdefault(r["length"], []).append((r["n"], r["sum"]))
    n, sums = {k: v[0][0] for k, v in found.items()}, {k: np.array([s for _, s in v]) for k, v in found.items()}
    vectors = distinct.where(F.size("x") > 0)

    def spread(rows: np.ndarray) -> np.ndarray:
        return rows.T @ rows

    models = {}
    for length, total in _added_up(vectors, lambda k, x: spread(x - sums[k] / n[k])).items():
        covariance = total / n[length]
        values, axes = principal_components(covariance)
        models[length] = Whitening(n[length], sums[length], values[:components], axes[:, :components], float(np.trace(covariance)))
    models = {k: m for k, m in models.items() if len(m.values)}
    # How white the whitened vectors are, measured on them.
    known = vectors.where(F.size("x").isin(*models)) if models else vectors.limit(0)
    means = {k: total[0] / n[k] for k, total in _added_up(known, lambda k, x: models[k].project(x).sum(0)).items()}
    for length, total in _added_up(known, lambda k, x: spread(models[k].project(x) - means[k])).items():
        models[length].identity_error = float(np.abs(total / n[length] - np.eye(len(total))).max())
    return models


def whitened_vectors(vectors: DataFrame, components: int = 4, scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each vector and component: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    ``n`` counts the distinct vectors fitted on; ``deviation`` is the exact sum
    over dimensions of (n x - sum of all x) squared; ``explained`` is the
    component's share of all variance; ``identity_error`` is the largest entry of
    the whitened vectors' covariance minus the identity.

    Rows whose vector is null or holds null or non-finite components are left
    out. Components without any variance don't exist, so a table of equal
    vectors, like an empty one, gives no rows. Vectors of different lengths have
    nothing in common and are whitened apart. Repeated rows each have their
    result; other columns are not read.
    """
    x = whole_numbers(F.col(vector_col), scale)
    rows = staged(vectors.select(F.col(id_col).alias("vec_id"), x.alias("x")).where("x IS NOT NULL"), "whole_number_vectors")
    models = fit(staged(rows.select("x").distinct(), "distinct_vectors"), components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, vectors in _by_length(batch.column(1)):
                if model := models.get(length):
                    k = len(model.values)
                    deviations = [str(d) for d in model.deviations(vectors) for _ in range(k)]
                    columns = (
                        np.tile(np.arange(1, k + 1, dtype=np.int32), len(at)), np.full(k * len(at), model.n), deviations, model.project(vectors).ravel(),
                        np.tile(model.values / model.trace, len(at)), np.full(k * len(at), model.identity_error),
                    )
                    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(at, k))), *map(pa.array, columns)], names=names)

    id_type = rows.schema["vec_id"].dataType.simpleString()
    kinds = f"vec_id {id_type}, component int, n long, deviation string, whitened double, explained double, identity_error double"
    return rows.mapInArrow(whiten, kinds).withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)"))
