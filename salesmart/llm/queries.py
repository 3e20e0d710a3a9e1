"""The corpus operators applied to whole tables with production parameters.

Every function takes ``(spark, data_dir)`` and reads ``documents.parquet`` or
another table below that folder. Tokenizer files are looked up in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    common_lines, embedding_dedup, exact_dedup, main_text, mixing, packing, personal_data, quality, simhash, token_alignment, token_records, url_rules, whitening,
)
from salesmart.sources.layers import fresh_dir

TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
GOOD = 0.7
# Rule and whether it blocks.
URL_RULES = [("net/", True), ("example.net/en/", False), ("example.com/de/", True), ("org/fr/", False)]
HELD_OUT = "crc32(cast(doc_id AS string)) % 4 = 2"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_dedup.duplicate_groups(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels; the rest serve to measure it."""
    docs = table(spark, data_dir, "documents")
    model = quality.train(docs, table(spark, data_dir, "labels").where(f"NOT ({HELD_OUT})"))
    return quality.score(docs, model).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_path(), end_id=1, keep_ids=False)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mixture(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules let each page in, and which rule decided."""
    return url_rules.judged_urls(table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links to near ones with the same label, and the group they make."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to record files, read the files back, and report what each document has there."""
    folder = fresh_dir(spark, "llm", "token_records")
    index = token_records.write_records(table(spark, data_dir, "documents"), folder, tokenizer_path(), end_id=2)
    return token_records.read_records(index, folder).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.span_report(personal_data.personal_spans(table(spark, data_dir, "documents")))


def token_alignment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers stand for each other in every document, scored by all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.alignment_report(table(spark, data_dir, "documents"), f"{folder}/{BYTE_LEVEL}", f"{folder}/{PIECES}")


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    left = common_lines.without_common_lines(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding. Deviations beyond 64 bits are null."""
    return whitening.whitened_vectors(table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
