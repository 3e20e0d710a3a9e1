"""Document quality by attention-based multiple-instance learning.

A label belongs to a document, while what spoils a document may stand in one
of its passages. So every passage is encoded for itself, gated attention learns
from the document labels how much each passage counts, and the document's score
is taken from the weighted mean of its passages.

A passage is encoded by its signs and layout, and by its words: each word counts
as good or bad as far as it stands in more good or bad documents of the sample.

The model is small and is fitted in the driver on at most ``max_labelled``
documents; scoring is one pass over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.packing import slices
from salesmart.llm.staging import staged

MAX_LABELLED = 6000
PASSAGE_BYTES = 1500
MAX_FITTED = 200_000  # passages that the model is fitted on

# Classes of UTF-8 bytes: each ASCII sign is its own, letters are upper, lower or beyond ASCII.
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.zeros(256, np.uint8)
_CLASS[128:] = 1
_CLASS[ord("a") : ord("z") + 1] = 2
_CLASS[ord("A") : ord("Z") + 1] = 3
_CLASS[ord("0") : ord("9") + 1] = 4
_CLASS[[9, 10, 11, 12, 13]] = 5
_CLASS[32] = 6
_CLASS[_SIGNS] = np.arange(len(_SIGNS)) + 7
CLASSES = 7 + len(_SIGNS)
FEATURES = CLASSES + 6

WORD_BUCKETS = 1 << 16  # words are told apart by their CRC-32 modulo this
PRIOR_DOCUMENTS = 4  # a word counts in full only if it stands in many more documents
NO_WORDS = np.zeros(WORD_BUCKETS, np.float32)


def word_odds(good: np.ndarray, bad: np.ndarray, good_share: float) -> np.ndarray:
    """For each word how much likelier it makes a good document, as a logarithm; 0 for words in no document of the sample."""
    if not 0 < good_share < 1:
        return NO_WORDS
    prior = PRIOR_DOCUMENTS * good_share, PRIOR_DOCUMENTS * (1 - good_share)
    return np.log((good + prior[0]) / (bad + prior[1]) * (prior[1] / prior[0])).astype(np.float32)


def passages(text: str, odds: np.ndarray = NO_WORDS) -> np.ndarray:
    """One row of features for each passage; the empty text is one passage of zeros."""
    raw = text.encode("utf-8", "replace")
    n = max(1, -(-len(raw) // PASSAGE_BYTES))
    rows = np.zeros((n, FEATURES), np.float32)
    for row, k in zip(rows, range(n)):
        part = raw[len(raw) * k // n : len(raw) * (k + 1) // n]
        if not part:
            continue
        share = np.bincount(_CLASS[np.frombuffer(part, np.uint8)], minlength=CLASSES) / len(part)
        row[:CLASSES] = np.log1p(200 * share)
        if words := part.split():
            known = odds[np.fromiter(map(crc32, words), np.uint32, len(words)) % WORD_BUCKETS]
            row[CLASSES:] = (
                sum(map(eq, words, words[1:])) / len(words),
                len(set(words)) / len(words) ** 0.9,
                np.log1p(len(part) / len(words)),
                np.log1p(len(words)) / 5,
                np.maximum(known, 0).mean(),
                np.minimum(known, 0).mean(),
            )
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Gated attention over passages; ``weights`` holds encoder, both gates, attention and output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    odds: np.ndarray

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """``x``: standardised passages of all documents; ``first``: where each document's begin."""
        w, sizes = self.weights, np.diff([*first, len(x)])
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, s = np.tanh(h @ w["tanh_gate"]), _sigmoid(h @ w["sigmoid_gate"])
        a = (t * s) @ w["attend"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, first), sizes))
        a /= np.repeat(np.add.reduceat(a, first), sizes)
        z = np.add.reduceat(a[:, None] * h, first)
        return {"h": h, "t": t, "s": s, "a": a, "z": z, "sizes": sizes, "p": _sigmoid(z @ w["out"] + w["out_bias"])}

    def score(self, texts: list[str | None]) -> np.ndarray:
        documents = [passages(t or "", self.odds) for t in texts]
        first = np.cumsum([0, *map(len, documents[:-1])])
        return self.forward((np.concatenate(documents) - self.mean) / self.scale, first)["p"]


def fit(documents: list[np.ndarray], labels: np.ndarray, odds: np.ndarray = NO_WORDS, steps: int = 400, width: int = 16, seed: int = 7) -> Model:
    """Fit by Adam on the logistic loss. Without labels of both kinds every score is their smoothed mean."""
    r, y = np.random.default_rng(seed), np.asarray(labels, float)
    shapes = {"encode": (FEATURES, width), "encode_bias": (width,), "tanh_gate": (width, width), "sigmoid_gate": (width, width), "attend": (width,), "out": (width,), "out_bias": ()}
    rate = (y.sum() + 1) / (len(y) + 2)
    w = {k: r.normal(0, 0.3 if k != "encode" else 0.15, s) for k, s in shapes.items()}
    w["out_bias"] = np.array(np.log(rate / (1 - rate)))
    x = np.concatenate([np.zeros((1, FEATURES)), *documents])
    model = Model(x.mean(0), x.std(0) + 0.05, w, odds)
    if len(set(y.tolist())) < 2:
        w["out"] = np.zeros(width)
        return model
    x = (x[1:] - model.mean) / model.scale
    first = np.cumsum([0, *map(len, documents[:-1])])
    moment, square = {k: 0.0 for k in w}, {k: 0.0 for k in w}
    for step in range(1, steps + 1):
        f = model.forward(x, first)
        d_out = (f["p"] - y) / len(y)
        d_z = np.repeat(d_out[:, None] * w["out"], f["sizes"], 0)
        gain = (d_z * f["h"]).sum(1)
        d_a = f["a"] * (gain - np.repeat(np.add.reduceat(f["a"] * gain, first), f["sizes"]))
        d_t = d_a[:, None] * w["attend"] * f["s"] * (1 - f["t"] ** 2)
        d_s = d_a[:, None] * w["attend"] * f["t"] * f["s"] * (1 - f["s"])
        d_h = (f["a"][:, None] * d_z + d_t @ w["tanh_gate"].T + d_s @ w["sigmoid_gate"].T) * (1 - f["h"] ** 2)
        slope = {
            "encode": x.T @ d_h, "encode_bias": d_h.sum(0), "tanh_gate": f["h"].T @ d_t, "sigmoid_gate": f["h"].T @ d_s,
            "attend": (d_a[:, None] * f["t"] * f["s"]).sum(0), "out": f["z"].T @ d_out, "out_bias": d_out.sum(),
        }
        for k in w:
            g = slope[k] + 1e-4 * w[k]
            moment[k] = 0.9 * moment[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            w[k] = w[k] - 0.03 * (moment[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def _odds_by_half(sample: DataFrame) -> list[np.ndarray]:
    """Word odds learned from each half of the labelled documents, and from both."""
    words = F.array_distinct(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"))
    counts = [F.count_if((F.col("half") == half) & (F.col("good") == good)) for half in (0, 1) for good in (True, False)]
    documents = np.array(sample.agg(*counts).first(), float).reshape(2, 2)
    found = np.zeros((WORD_BUCKETS, 2, 2))
    bucketed = sample.select("half", "good", F.explode(words).alias("word")).groupBy((F.crc32(F.encode("word", "UTF-8")) % WORD_BUCKETS).alias("bucket"))
    for row in bucketed.agg(*counts).collect():  # WORD_BUCKETS rows at most
        found[row[0]] = np.reshape(row[1:], (2, 2))
    return [
        word_odds(found[:, halves, 0].sum(1), found[:, halves, 1].sum(1), documents[halves, 0].sum() / max(documents[halves].sum(), 1))
        for halves in ([0], [1], [0, 1])
    ]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> Model:
    """Fit on the labelled documents, or on ``max_labelled`` of them, chosen by a hash of their ids.

    They are fewer if they are so long that they have more than ``MAX_FITTED`` passages together; each one counts whole.
    Rows of ``labels`` without an id or a label don't count.

    What words say is learned from one half of the documents for the other, so
    that the model doesn't trust words more than it can on unknown documents.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    order = [F.xxhash64("id"), "id", "label", "size"]
    sized = texts.select("id", F.coalesce(F.ceil(F.octet_length("text") / PASSAGE_BYTES), F.lit(0)).alias("size"))
    before = F.sum("size").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    chosen = sized.join(known, "id").orderBy(*order).limit(max_labelled).withColumn("before", F.coalesce(before, F.lit(0)))
    sample = chosen.where(F.col("before") < MAX_FITTED).select("id", "label")

    id_type = texts.schema["id"].dataType.simpleString()
    half = F.pmod(F.xxhash64(F.lit("half"), "id"), F.lit(2)).cast("int")
    labelled = staged(texts.join(F.broadcast(sample), "id").select("id", (F.col("label") >= 0.5).alias("good"), half.alias("half"), "text"), "labelled_documents")
    first_odds, second_odds, odds = _odds_by_half(labelled)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves, found = batch.column("half").to_pylist(), batch.column("text").to_pylist()
            rows = [passages(t or "", first_odds if h else second_odds).tobytes() for h, t in zip(halves, found)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("good"), pa.array(rows, pa.binary())], names=["id", "good", "passages"])

    fetched = labelled.mapInArrow(encode, f"id {id_type}, good boolean, passages binary")
    rows = sorted(fetched.collect(), key=lambda r: (r["id"], r["good"], r["passages"]))
    bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(bags, np.array([r["good"] for r in rows]), odds)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row; a null text scores as the empty one."""
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = model.score(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.float64())], names=["doc_id", "score"])

    return plain.mapInArrow(rate, f"doc_id {plain.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: Model, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns, in one pass without a shuffle."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                found = model.score(part.column(at).to_pylist())
                yield part.filter(pa.array(found >= threshold))

    return docs.mapInArrow(keep, docs.schema)
