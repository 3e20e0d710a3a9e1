"""Common lines, whitened vectors and aligned tokens against brute force, on small tables made up here."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from salesmart.llm import common_lines, token_alignment, whitening

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
LINES = [None, "", "\n", "Menu\nfirst text\n Menu \t\n\nend", "MENU\r\nsecond\n\n\n", "menu", "É menu\né menu", "a\n" * 3000, "tail\n menu", "menu\x0b\nmenu\nmenu", " menu\nz"]


def test_lines_that_documents_share(spark):
    rows = [(i, t, "x", None) for i, t in enumerate([*LINES, *LINES[3:7]])] + [(None, "menu\nown", "x", None), (3, LINES[3], "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, hashes string").repartition(3)

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})

    for min_documents, min_chars in ((3, 1), (2, 5), (1, 0)):
        held = Counter(k for r in rows for k in {key(line) for line in (r[1] or "").split("\n")})
        expected = Counter()
        for doc_id, text, *_ in rows:
            lines = (text or "").split("\n")
            left = [line for line in lines if held[key(line)] < min_documents or len(key(line)) < min_chars]
            expected[doc_id, "\n".join(left), len(lines), len(lines) - len(left)] += 1
        assert Counter(map(tuple, common_lines.without_common_lines(docs, min_documents, min_chars).collect())) == expected
    assert common_lines.without_common_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("values", [[9.0, 4.0, 1.0, 0.5, 0.1], [3.0, 3.0, 3.0, 1.0, 1.0], [2.0, 2 - 1e-9, 2 - 2e-9, 1e-3, 1e-3 - 1e-12], [5.0, 1e-5, 1e-9, 0.0, 0.0]])
def test_eigenvectors_reach_double_precision(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    start = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(float)
    found, vectors = whitening.refined_eigenvectors(a, start)
    assert np.abs(found - values).max() < 1e-14 * 10 and np.abs(vectors.T @ vectors - np.eye(5)).max() < 1e-14
    assert np.abs(a @ vectors - vectors * found).max() < 1e-14 * 10


def test_whitened_vectors(spark):
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(60, 6)) @ r.normal(size=(6, 6))).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [], [0.0] * 6, vectors[0], vectors[0], [1e9, 0.0, 0.0], [0.0, 1.0, 0.0], [-0.001, 0.0, 0.0]]
    rows = [(i, v, 1, "x") for i, v in enumerate([*vectors, *odd])] + [(0, vectors[0], 1, "x"), (None, vectors[1], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int, x string").repartition(3)
    got = defaultdict(list)
    for row in whitening.whitened_vectors(table).collect():
        got[row.vec_id, row.component].append(row)

    for length, sources in ((6, [*rows[:60], *rows[65:68]]), (3, rows[68:71])):
        whole = [(i, tuple(int(np.floor(256 * c)) for c in v)) for i, v, *_ in sources]
        distinct = np.array(sorted({x for _, x in whole}), float)
        n, sums = len(distinct), [sum(int(c) for c in column) for column in distinct.T]
        centred = distinct - distinct.mean(0)
        covariance = centred.T @ centred / n
        values, axes = np.linalg.eigh(covariance)
        for component in range(1, min(4, int((values > 1e-12 * values.sum()).sum())) + 1):
            e, axis = values[-component], axes[:, -component]
            expected = [(np.array(x) - distinct.mean(0)) @ axis / np.sqrt(e) for _, x in whole]
            found = [got[i, component][0] for i, _ in whole]
            assert np.allclose(np.abs([f.whitened for f in found]), np.abs(expected), rtol=1e-6, atol=1e-9)
            assert abs(np.dot([f.whitened for f in found], expected)) == pytest.approx(np.dot(expected, expected))
            assert all(f.n == n and f.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums)) for f, (_, x) in zip(found, whole))
            assert found[0].explained == pytest.approx(e / values.sum(), rel=1e-9) and found[0].identity_error < 1e-6
    assert len(got[0, 1]) == 2 and len(got[None, 1]) == 1 and not {i for i, _ in got} & {60, 61, 62, 63, 64}
    for none in (table.limit(0), table.where("vec_id = 0")):
        assert whitening.whitened_vectors(none).count() == 0


TEXTS = [
    None, "", " ", "\n", "hello world", " hello  world ", "It's 12345 o'clock; don't   go.\r\n\tTabs\tand lines\n\n  here \n", "<|endoftext|> <s> </s> <0x0A>", "a▁b", "\x00 nul", "naïve façade — “quoted” …",
    "日本語のテキスト と 中文", "emoji 👩‍👩‍👧 🇩🇪 x", "word " * 3000, "x" * 5000, "a a a a b a;\r b", "no break wide　space", "﻿mark ﬁ ligature", "hello world", "1.000.000,00 € 50%",
]


def brute_force(texts):
    """The contract of the alignment, text by text, on tokens of whole texts."""
    a, b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(token_alignment.byte_letters())}
    found = []
    for text in texts:
        raw, groups, links = (" " + text).encode() if text else b"", [], []
        if text:
            one, two = a.encode(" " + text, add_special_tokens=False), b.encode(text)
            bytes_a = [bytes(letters[c] for c in t) for t in one.tokens]
            bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in two]
            if b"".join(bytes_a) == b"".join(bytes_b) == raw:
                ends_a, ends_b = (np.cumsum([len(t) for t in tokens]) for tokens in (bytes_a, bytes_b))
                start = 0
                for end in sorted({*ends_a.tolist()} & {*ends_b.tolist()}):
                    own_a, own_b = ([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((one.ids, ends_a), (two, ends_b)))
                    groups.append((own_a, own_b))
                    links += [(x, y) for x in own_a for y in own_b]
                    start = end
        found.append((groups, links))
    count = Counter(pair for _, links in found for pair in set(links))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for groups, links in found:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


def test_aligned_tokens(spark):
    texts = [*TEXTS, *[f"{t} again" for t in TEXTS if t]]
    expected = Counter((i, *row) for i, row in enumerate(brute_force(texts)))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, planes string, a int").repartition(3)
    assert Counter(map(tuple, token_alignment.alignment_report(docs, BYTE_LEVEL, PIECES).collect())) == expected
    assert token_alignment.alignment_report(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0


def test_bitmaps_keep_their_places():
    r = np.random.default_rng(5)
    for n in (1, 511, 512, 513, token_alignment.CHUNK):
        places = np.sort(r.permutation(token_alignment.CHUNK)[:n])
        times = r.integers(1, 9, n)
        bitmaps = token_alignment.planes(places, times)
        back = np.zeros(token_alignment.CHUNK, int)
        for digit, bitmap in enumerate(bitmaps):
            back[token_alignment.places_of(bitmap)] += 1 << digit
        assert np.array_equal(np.flatnonzero(back), places) and np.array_equal(back[places], times)
