"""From documents to packed sequences, on small and odd tables made up here."""

from __future__ import annotations

import os
from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import token_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length int"
GOOD = "The committee met again in the old town hall and talked about the new bridge, number {}, for more than two hours. "


def tables(spark, folder, rows, labels):
    spark.createDataFrame([(*r, len(r[1] or ""), 7) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_good_documents_arrive_whole(spark, tmp_path):
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ane", "ilo", "ure", "est", "ond")]
    good = [(i, GOOD.format(i) + " ".join(Random(i).choices(words, k=90)), "en", f"s{i % 2}") for i in range(60)]
    spoiled = [(100 + i, "$$$ ### 0x00 %%% " * (20 + i), "en", "s0") for i in range(40)]
    odd = [(200, None, None, None), (201, "", "en", None), (202, good[3][1], "en", "s1"), (203, good[4][1] * 300, "en", "s0"), (204, good[5][1].upper(), None, "s1")]
    tables(spark, str(tmp_path), [*good, *spoiled, *odd], [(r[0], int(r[0] < 100), 0) for r in (*good, *spoiled)] + [(205, None, 0)])

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        docs = kept.cache()
    left = {r.doc_id for r in docs.collect()}
    # Of equal texts the one with the largest id stays; near copies go to the smallest.
    assert left >= {i for i in range(60) if i not in (3, 4, 5)} and not left & set(range(100, 140)) and not {3, 5} & left

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert max(p.offset + p.length for p in pieces) <= 4096
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [tokenizer.decode(token_ids.unpack_ids(p.ids).tolist()).replace("</w>", "") for p in pieces]
    assert any("the old town hall" in t for t in texts) and not any("0x00" in t for t in texts)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_tables_without_texts(spark, tmp_path, rows):
    tables(spark, str(tmp_path), rows, [])
    assert len(corpus_pipeline.run(spark, str(tmp_path)).collect()) <= len(rows) * 2
