"""Operators on documents against brute force, on small tables made up here."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from salesmart.llm import exact_dedup, mixing, packing, personal_data, quality, simhash, token_ids, token_records

TEXTS = [
    "one two three four five six seven", "ONE two three four five six seven", None, "", "  \n", "É é ß", "é é ß", "one", "x" * 40_000,
    "the card 4111 1111 1111 1111, 4111 1111 1111 1112", "mail a.b@c.example.org_x@d.example or 10.0.0.999 10.1.2.3.4", "call +1 (212) 555-0100 ((", "word, " * 9000,
]
SCHEMA = "doc_id long, text string, source string, kept string, word string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with copies, a repeated row, null ids and sources, and columns named like the operators' own."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "k", None) for i, t in enumerate(TEXTS * 2)]
    return spark.createDataFrame([*rows, rows[0], (None, "one two", "s1", None, "w")], SCHEMA).repartition(3).cache()


def fold(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_exact_groups(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(fold(r.text), []).append(r.doc_id)
    expected = sorted(
        (str(i), str(max((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    )
    for bits in (64, 1 << 20):  # a filter that is full, and one that is not
        got = exact_dedup.duplicate_groups(docs, filter_bits=bits).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == expected
        stay = exact_dedup.drop_duplicates(docs, filter_bits=bits)
        assert stay.columns == docs.columns and sorted(fold(r.text) for r in stay.collect()) == sorted(groups)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    got = simhash.near_duplicate_groups(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(got) == docs.count() and all(int(r.fingerprint, 16) == fingerprint(texts[r.doc_id]) for r in got)
    stay = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert set(stay) - {None} == {r.component_id for r in got if r.doc_id is not None}


@pytest.mark.parametrize("millions", [0, 10, 1000])
def test_near_fingerprints_share_a_signature(millions):
    random = np.random.default_rng(2)
    masks = simhash.signature_masks(millions * 1_000_000, 4)
    assert len(set(masks.tolist())) == len(masks) and min(int(m).bit_count() for m in masks.view(np.uint64)) >= np.log2(millions + 1) + 20
    for _ in range(3000):
        flips = sum(1 << int(b) for b in random.choice(64, 4, replace=False))
        assert (masks.view(np.uint64) & np.uint64(flips) == 0).any()


@pytest.mark.parametrize("more", [0, 10_000_000])
def test_links_between_fingerprints_are_complete(spark, monkeypatch, more):
    masks = simhash.signature_masks
    monkeypatch.setattr(simhash, "signature_masks", lambda fingerprints, max_bits: masks(fingerprints + more, max_bits))
    random = np.random.default_rng(1)
    marks = [int(x) for x in random.integers(-(2**63), 2**63, 40)]
    for base in marks[:12]:  # chains and dense groups
        for _ in range(25):
            flips = random.choice(64, random.integers(1, 5), replace=False)
            base = marks[-1] if random.random() < 0.3 else base
            marks.append(int(np.int64(base) ^ np.bitwise_or.reduce(np.left_shift(np.int64(1), flips))))
    marks = sorted(set(marks))
    root = {m: m for m in marks}

    def find(m):
        while root[m] != m:
            m = root[m]
        return m

    for a, b in combinations(marks, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = simhash.linked_fingerprints(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), 4)
    got = {r.node: r.component for r in found.collect()}
    groups = lambda of: sorted(sorted(m for m in marks if of(m) == g) for g in {of(m) for m in marks})
    assert groups(lambda m: got.get(m, m)) == groups(find)


def test_mixture_meets_its_targets(spark, docs):
    rows = [(i, " ".join(["w"] * (50 + 7 * i % 300)), f"s{i % 4}") for i in range(400)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixture(many).collect()
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * total) and len(got) == 400
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(target, rel=0.01) and target <= 2 * own[0].source_size
    assert all(r.taken <= 2 * r.size for r in got) and sorted(got) == sorted(mixing.mixture(many).collect())
    words = {r.doc_id: r.taken for r in got}
    mixed = {}
    for r in mixing.mixed_documents(many).collect():
        mixed[r.doc_id] = mixed.get(r.doc_id, 0) + len(r.text.split())
    assert {i: n for i, n in words.items() if n} == mixed
    assert mixing.mixture(docs).count() == docs.distinct().count() and mixing.mixed_documents(docs).columns == docs.columns


def test_source_targets(spark):
    """Weights 5, 2, 1, 5 in the order of names; the small first source stops at twice its size."""
    rows = [(f"{s}{i}", "w " * n, s) for s, n in (("a", 10), ("b", 400), ("c", 100), ("d", 490)) for i in range(10)]
    got = {r.source: r.target for r in mixing.mixture(spark.createDataFrame(rows, "doc_id string, text string, source string")).collect()}
    left = 15_000 - 200
    assert got == pytest.approx({"a": 200, "b": left * 2 / 8, "c": left / 8, "d": left * 5 / 8})


def test_mix_joins_no_words_that_stood_apart(spark):
    texts = [" ".join(f"w{i}" for i in range(n)) for n in (3000, 500, 90)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(docs, share=0.5).collect()
    assert len(mixed) and any("\n\n" in r.text for r in mixed)
    for r in mixed:
        assert all(passage.strip() + " " in texts[r.doc_id] + " " for passage in r.text.split("\n\n"))


def test_permutation_is_one(spark):
    from pyspark.sql import functions as F

    for n in (1, 2, 7, 100):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3))).collect()
        assert sorted(r[0] for r in got) == list(range(n))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded(tokenizer, text, end):
    return [*token_ids.load(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_packing_places_every_token_once(docs, tokenizer):
    known = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    got = packing.pack(known, tokenizer, 1, max_tokens=512).collect()
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 512
    for d in known.collect():
        own = sorted((r for r in got if r.doc_id == d.doc_id), key=lambda r: r.piece)
        assert np.concatenate([token_ids.unpack_ids(r.ids) for r in own]).tolist() == encoded(tokenizer, d.text, 1)


@pytest.mark.parametrize("counts", [{}, {1: 5}, {10: 3, 7: 9, 3: 50, 1: 2}, {6: 7}, {n: n % 4 for n in range(1, 11)}])
def test_plan_fills_slots_without_overlap(counts):
    used, ranks = {}, {}
    for length, low, high, each, first, offset in packing.plan_slots(counts, 10):
        for rank in range(low, high):
            ranks.setdefault(length, []).append(rank)
            used.setdefault(first + (rank - low) // each, []).extend(range(offset + (rank - low) % each * length, offset + ((rank - low) % each + 1) * length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items() if c}
    assert all(sorted(u) == list(range(len(u))) and len(u) <= 10 for u in used.values())


def test_token_files_round_trip(spark, docs, tokenizer, tmp_path):
    known = docs.dropDuplicates(["doc_id"])
    index = token_records.write_records(known, str(tmp_path / "records"), tokenizer, 2)
    got = sorted(token_records.read_records(index, str(tmp_path / "records")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in known.collect()), key=lambda i: (i is not None, i or 0))
    texts, start = {r.doc_id: r.text for r in known.collect()}, 0
    for r in got:
        ids = np.array(encoded(tokenizer, texts[r.doc_id], 2), "<u4")
        assert r.start == start and zlib.crc32(r.ids) == zlib.crc32(ids.tobytes())
        start += len(ids)
    record = bytearray(token_records.frame(b"payload"))
    record[14] ^= 1  # damaged on purpose
    with pytest.raises(ValueError):
        token_records.unframe(bytes(record))


def test_blocks_of_a_mix_in_shards(spark):
    """Made-up words, each in one place only, so that every block shows where it comes from."""
    rows = [(i, " ".join(f"{'abc'[i % 3]}{i}_{k}" for k in range(i % 50)) + " \n", "abc"[i % 3]) for i in range(300)] + [(900, None, "a"), (901, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_blocks(docs, block_words=8, shard_draws=100).collect()
    counts, texts = Counter((r.source, r.shard) for r in got), {(r.source, r.block): r.text for r in got}
    assert all(texts[r.source, r.block] == r.text and len(r.text.split()) <= 8 for r in got)
    words = [w for t in texts.values() for w in t.split()]
    assert len(words) == len(set(words))
    taken = Counter()
    for r in mixing.mixture(docs, block_words=8).collect():
        taken[r.source] += r.taken
    assert {s: sum(len(r.text.split()) for r in got if r.source == s) for s in taken} == dict(taken)
    # Shards differ in their counts, as drawn, and none strays far from its share.
    shards = {shard for _, shard in counts}
    assert len(shards) == len(got) // 100 + 1 > 5
    for source in "abc":
        of_source = [counts[source, shard] for shard in shards]
        mean = sum(of_source) / len(shards)
        assert len(set(of_source)) > 1 and all(abs(n - mean) < 5 * mean**0.5 for n in of_source)
    # Within a block, pieces of different documents are apart and each is a run of its text.
    whole = {" ".join((t or "").split()) for _, t, _ in rows}
    assert all(any(piece in text for text in whole) for t in texts.values() for piece in t.split("\n\n"))


def test_quality_on_held_out_rows(spark):
    """Made-up documents; a bad one has shouting in a single passage."""
    random = np.random.default_rng(2)
    text = lambda n: " ".join("".join(random.choice([*"abcdefghijkl"], random.integers(2, 9))) for _ in range(n))
    rows = [(i, text(400) + (" BUY!! NOW!! " * 40 if i % 3 == 0 else "") + text(300), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table.drop("quality"), table.where("doc_id < 200").drop("text"))
    got = {r.doc_id: r.score for r in quality.score(table, model).collect()}
    assert np.mean([(got[i] >= 0.5) == q for i, _, q in rows if i >= 200]) > 0.95
    assert quality.keep_good(table, model, 0.5).count() == sum(s >= 0.5 for s in got.values())
    unlabelled = quality.train(table, table.where("doc_id < 0"))
    assert {round(r.score, 6) for r in quality.score(table, unlabelled).collect()} == {0.5}


def test_quality_tells_documents_apart_by_their_words_alone(spark):
    """Made-up documents; each bad word is a good one read backwards, so signs and lengths say nothing."""
    random = np.random.default_rng(3)
    good = ["".join(random.choice([*"abcdefghijkl"], 6)) for _ in range(300)]
    kinds = [[w[::-1] for w in good], good]
    rows = [(i, " ".join(random.choice(kinds[i % 2], 20 + i)), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality.score(table, quality.train(table.drop("quality"), table.where("doc_id < 250").drop("text"))).where("doc_id >= 250").collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in got]) > 0.95


def test_a_passage_counts_alike_in_a_long_document():
    size = quality.PASSAGE_BYTES
    spoiled, plain = ("BUY!! NOW!! " * size)[:size], ("some plain words " * size)[:size]
    rows = quality.passages(plain * 300 + spoiled + plain * 300)
    assert len(rows) == 601 and (rows[300] == quality.passages(spoiled)[0]).all()


def test_personal_spans(docs):
    got = {r.doc_id: r for r in personal_data.span_report(personal_data.personal_spans(docs)).collect() if r.doc_id is not None}
    # The two card numbers stand apart by a comma; only the first passes the Luhn check.
    assert got[9].n_card == 1 and got[9].spans.startswith("card:9:28")
    assert got[10].n_email == 2 and got[10].n_ip == 1
    assert got[11].n_phone == 1 and got[0].spans == "" and got[0].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_personal_data_in_other_forms(spark):
    # All numbers and addresses are made up for this test.
    texts = []
    for i in range(120):
        texts += [
            f"Tel. +49 ({30 + i % 60}) {1000 + 7 * i} {5000 + 11 * i} today", f"from 10.{i}.3.{i + 9} at night",
            f"write to {chr(97 + i % 26)}anna@firma.example soon", f"write to anna.{i}@firma{i % 7}.example soon",
            f"order {4000_0000_0000_0000 + 977 * i} shipped", f"part {100_000 + i}-{i + 10} in stock", f"login root@node{i} failed",
        ]
    asked = ["Tel. (030) 1234 5678 today", "write to müller@firma.example, soon", "login root@node failed", "from 10.1.2.3 at night"]
    docs = spark.createDataFrame(list(enumerate(asked + texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.span_report(personal_data.personal_spans(docs)).where("doc_id < 4").collect()}
    assert [got[i].spans for i in range(4)] == ["phone:5:20", "email:9:29,email:11:29", "", "ip:5:13"]
    assert [(got[i].n_email, got[i].n_phone) for i in range(2)] == [(0, 0), (1, 0)]


def test_empty_tables(spark, tokenizer, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    model = quality.fit([], np.zeros(0))
    for result in (
        exact_dedup.duplicate_groups(none), exact_dedup.drop_duplicates(none), simhash.near_duplicate_groups(none), simhash.drop_near_duplicates(none), mixing.mixture(none),
        mixing.mixed_documents(none), packing.pack(none, tokenizer, 1), quality.score(none, model), quality.keep_good(none, model), personal_data.personal_spans(none),
        token_records.read_records(token_records.write_records(none, str(tmp_path / "none"), tokenizer, 2), str(tmp_path / "none")),
    ):
        assert result.count() == 0
