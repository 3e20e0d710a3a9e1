"""Lines that many documents share, such as menus, licence notes and signatures, removed everywhere.

Every text is cut into lines, and every line gets a key: the line without white
space at its ends and with A-Z in lower case. The keys are hashed and exploded,
and the documents that hold a hash are counted. Lines whose key is common are
found again by position, and what is left of each text is put together in order.

Only hashes and positions are shuffled by key. A line that a third of all
documents hold is counted inside each task first, and its places are found by
broadcasting it, so no task gets all of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.exact_dedup import HOT_SHARE, join_with_hot_keys
from salesmart.llm.packing import slices
from salesmart.llm.staging import staged
from salesmart.llm.text_keys import ascii_lower, text_or_empty

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _line_hashes(text: Column, min_chars: int) -> Column:
    """A 128-bit hash for each line in order; null where the key has fewer than ``min_chars`` characters."""
    keys = F.transform(F.transform(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE))), ascii_lower)
    return F.transform(keys, lambda key: F.when(F.char_length(key) >= min_chars, F.unhex(F.md5(key))))


def common_hashes(rows: DataFrame, min_documents: int) -> DataFrame:
    """``line_hash`` of the lines that ``min_documents`` rows or more hold, with the number of those ``documents``."""
    once = rows.select(F.explode(F.array_distinct("hashes")).alias("line_hash")).where("line_hash IS NOT NULL")
    return once.groupBy("line_hash").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= min_documents)


def without_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, text without its common lines, n_lines before and n_dropped.

    Lines end at ``\\n``. A null or empty text is one empty line. A line is common
    if ``min_documents`` rows hold its key and the key has ``min_chars``
    characters or more; all its copies go, the first one too. Each row counts as
    a document of its own, also if rows repeat or have no id. An empty table
    gives an empty result. Other columns are not read.
    """
    text = text_or_empty(F.col(text_col))
    rows = staged(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.monotonically_increasing_id().alias("row"), _line_hashes(text, min_chars).alias("hashes")), "texts_by_line"
    )
    common = staged(common_hashes(rows, min_documents), "common_lines")
    lines = rows.select("row", F.posexplode("hashes").alias("position", "line_hash")).where("line_hash IS NOT NULL")
    # Documents that hold a line are at most its places, so fewer than HOT_SHARE lines can be hot.
    total = rows.agg(F.sum(F.size("hashes"))).first()[0] or 0
    places = join_with_hot_keys(lines, common, "line_hash", F.col("documents") * HOT_SHARE > total)
    dropped = places.groupBy("row").agg(F.collect_list("position").alias("dropped"))

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 8 << 20):
                texts, n_lines, n_dropped = [], [], []
                for text, gone in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    left = text.split("\n")
                    n_lines.append(len(left))
                    n_dropped.append(len(gone or ()))
                    if gone:
                        out = set(gone)
                        text = "\n".join(line for i, line in enumerate(left) if i not in out)
                    texts.append(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                    names=["doc_id", "text", "n_lines", "n_dropped"],
                )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(dropped, "row", "left").select("doc_id", "text", "dropped").mapInArrow(put_together, f"doc_id {id_type}, text string, n_lines long, n_dropped long")
