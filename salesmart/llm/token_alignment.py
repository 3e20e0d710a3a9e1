"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers encode each text. Where a token of either ends at the same byte,
the text is cut; the tokens of a piece are linked, each of one tokenizer with
each of the other. Such a pair of ids is the better a translation, the more
documents hold it linked.

Every pair has an inverted list: compressed bitmaps of the documents that hold
it, one for each chunk of ``CHUNK`` documents. How often a document links the
pair is a number cut into binary digits, and every digit has a bitmap (a plane)
of its own. OR-ing the planes gives the documents, and counting the bits of each
plane, weighted by its digit, gives the links. Bitmaps of different chunks share
no document, so their counts add up. Going through the lists once more brings
the corpus-wide counts back to the documents.

Running text repeats its words, so both tokenizers see each word once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.packing import slices
from salesmart.llm.staging import staged
from salesmart.llm.token_ids import LAST_LATIN, byte_letters

CHUNK = 8192  # documents in a bitmap
MAX_POSTINGS = 2_000_000  # after which a chunk ends early
MAX_WORDS = 500_000  # kept with their ids, about 250 bytes each; a full table starts afresh
# Neither tokenizer has a token that runs on over these places: a space or line end after a visible character, a sign
# after a letter, and a visible character after a single line end.
WORD_START = re.compile(r"(?<=\S)(?=[ \n])|(?<=[A-Za-z])(?=[,.;:!?])|(?<=\S\n)(?=\S)")
# Texts with these are cut by the pattern above: white space in runs, or other than spaces and line ends, and the mark that the quick way uses.
UNEVEN = re.compile(r"[\s\x00](?:\s|(?<![ \n]))")
SIGN = re.compile(r"[,.;:!?](?<=[A-Za-z].)")
CROSSES_WORDS = re.compile("[^\\s▁][ \n▁]|[A-Za-z][,.;:!?]")

_loaded: dict[tuple[str, str], "WordAligner"] = {}


def load(byte_level: str, pieces: str) -> "WordAligner":
    """The aligner of these two files, kept for the life of the worker process."""
    if (byte_level, pieces) not in _loaded:
        _loaded[byte_level, pieces] = WordAligner(byte_level, pieces)
    return _loaded[byte_level, pieces]


class WordAligner:
    """Token ids of single words in both tokenizers, found out when first asked for."""

    def __init__(self, byte_level: str, pieces: str):
        self.a, self.b = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        self.tokenize, self.letters = self.a.model.tokenize, byte_letters()
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.by_word = not any(map(CROSSES_WORDS.search, names))
        self.a_sizes = np.array([len(self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())])  # a letter for each byte
        self.b_sizes = np.array([len(p) for p in self.piece_bytes])
        # Ids as they are written, by what stands behind them.
        self.a_names, self.b_names = ({end: np.array([f"{i}{end}" for i in range(n)], object) for end in ends} for n, ends in ((len(self.a_sizes), ",|"), (len(names), ",;")))
        self.forget()

    def forget(self) -> None:
        """Start with no words: ``slots`` numbers those that are known, and the arrays hold their ids and where these begin."""
        self.slots: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int64)] * 2
        self.starts = [np.zeros(1, np.int64)] * 2

    def words(self, text: str) -> list[str]:
        """Parts of a space and the text that can be encoded apart. Most texts are cut at the same places more quickly, by marks."""
        text = " " + text
        if not self.by_word:
            return [text]
        if UNEVEN.search(text):
            return WORD_START.split(text)
        return SIGN.sub("\x00\\g<0>", text).replace(" ", "\x00 ").replace("\n", "\x00\n\x00").strip("\x00").split("\x00")

    def first_ids(self, word: str) -> list[int]:
        """Ids of the byte-level tokenizer. Latin letters, with or without a space before, are one piece to its splitter, so the model can take their bytes directly."""
        spaced = word[0] == " "
        if (word[1:] if spaced else word).isalpha():
            if word.isascii():
                return [t.id for t in self.tokenize(self.letters[32] + word[1:] if spaced else word)]
            if max(word) <= LAST_LATIN:
                return [t.id for t in self.tokenize("".join(map(self.letters.__getitem__, word.encode())))]
        return self.a.encode(word, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> None:
        """Enter the ids of new words. A word that the pieces don't give back byte for byte has none."""
        if len(self.slots) > MAX_WORDS:
            self.forget()
        new = [w for w in words if w not in self.slots]
        # The model puts a space before a text and never joins a line end with anything, so what follows both is the word alone.
        pieces = [ids[2:] for ids in self.b.encode(["\n" + w for w in new], num_threads=1)]
        if b"".join(map(self.piece_bytes.__getitem__, chain.from_iterable(pieces))) != "".join(new).encode("utf-8", "replace"):
            pieces = [ids if b"".join(map(self.piece_bytes.__getitem__, ids)) == w.encode("utf-8", "replace") else [] for w, ids in zip(new, pieces)]
        for i, found in enumerate((list(map(self.first_ids, new)), pieces)):
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.ids[i] = np.concatenate([self.ids[i], np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())])
            self.starts[i] = np.concatenate([self.starts[i], self.starts[i][-1] + np.cumsum(sizes)])
        self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))

    def align(self, column: pa.Array) -> "AlignedWords":
        """Groups and links of distinct words, for all of them at once."""
        words = column.to_pylist()
        self.learn(words)
        slot, raw, word = np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words)), pc.binary_length(column).to_numpy().astype(np.int64), np.arange(len(words))
        (a_start, n_a), (b_start, n_b) = ((starts[slot], starts[slot + 1] - starts[slot]) for starts in self.starts)
        a = self.ids[0][_expanded(a_start, n_a)]
        sound = (n_b > 0) & (np.bincount(np.repeat(word, n_a), self.a_sizes[a], len(words)) == raw)
        n_a, n_b = np.where(sound, n_a, 0), np.where(sound, n_b, 0)
        a, b = self.ids[0][_expanded(a_start, n_a)], self.ids[1][_expanded(b_start, n_b)]

        # Words lie one behind the other, so places where tokens end are compared over all of them.
        a_ends, b_ends, word_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]), np.cumsum(np.where(sound, raw, 0))
        cut = np.zeros((2, (word_ends[-1] if len(word_ends) else 0) + 1), bool)
        cut[0, a_ends], cut[1, b_ends] = True, True
        cuts = np.cumsum(cut.all(0))
        a_group, b_group, n_groups = cuts[a_ends - 1], cuts[b_ends - 1], np.diff(cuts[word_ends], prepend=0)
        a_size, b_size = (np.bincount(g, minlength=cuts[-1]) for g in (a_group, b_group))
        group_word = np.repeat(word, n_groups)

        # Each group written out: its first ids, then the others.
        parts = np.empty(len(a) + len(b), object)
        before_a, before_b = np.cumsum(b_size) - b_size, np.cumsum(a_size)
        last_a, last_b = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
        parts[np.arange(len(a)) + before_a[a_group]] = np.where(last_a, self.a_names["|"][a], self.a_names[","][a])
        parts[np.arange(len(b)) + before_b[b_group]] = np.where(last_b, self.b_names[";"][b], self.b_names[","][b])
        parts, ends = parts.tolist(), np.cumsum(n_a + n_b).tolist()
        written = ["".join(parts[i:j]) for i, j in zip([0, *ends], ends)]

        # Equal ids in a group are counted before they are paired, so a long run of one sign makes few pairs.
        (a_key, a_times), (b_key, b_times) = (_summed(g << 32 | ids, np.ones(len(g), np.int64)) for g, ids in ((a_group, a), (b_group, b)))
        partners = np.bincount(b_key >> 32, minlength=cuts[-1])
        each = partners[a_key >> 32]
        other = _expanded((np.cumsum(partners) - partners)[a_key >> 32], each)
        own = np.repeat(np.arange(len(a_key)), each)
        links = np.bincount(group_word, a_size * b_size, len(word)).astype(np.int64)
        pair_word = group_word[a_key[own] >> 32]
        return AlignedWords(
            sound, np.stack([n_a, n_b, n_groups, links], 1), written,
            (a_key[own] & 0xFFFFFFFF) << 32 | b_key[other] & 0xFFFFFFFF, a_times[own] * b_times[other], np.bincount(pair_word, minlength=len(word)),
        )


class AlignedWords(NamedTuple):
    """``counts``: tokens of both, groups, links; ``pairs`` and their ``times``: ``n_pairs`` of each word, one word behind the other."""

    sound: np.ndarray
    counts: np.ndarray
    written: list[str]
    pairs: np.ndarray
    times: np.ndarray
    n_pairs: np.ndarray


def _expanded(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs in one array."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _summed(key: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, each with the sum of its ``times``."""
    order = np.argsort(key, kind="stable")
    key, times = key[order], times[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first], np.add.reduceat(times, first) if len(first) else times


def align_texts(aligner: WordAligner, texts: list[str | None]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text n_a, n_b, n_groups and n_links, and its groups; then the links of all texts as arrays of pair, text and times."""
    split = [aligner.words(t) if t else [] for t in texts]
    column = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
    found = aligner.align(column.dictionary)
    word, sizes = column.indices.to_numpy(), np.fromiter(map(len, split), np.int64, len(split))
    text, ends, n_words = np.repeat(np.arange(len(split)), sizes), np.cumsum(sizes), max(len(found.sound), 1)
    whole = np.ones(len(split), bool)
    whole[text[~found.sound[word]]] = False
    counts = np.vstack([np.zeros((1, 4), np.int64), np.cumsum(found.counts[word], 0)])
    totals = np.where(whole[:, None], counts[ends] - counts[ends - sizes], 0)
    at = word.tolist()
    written = ["".join([found.written[w] for w in at[j - n : j]])[:-1] if good else "" for good, j, n in zip(whole, ends.tolist(), sizes.tolist())]

    keep = whole[text]
    held, times = _summed(text[keep] * n_words + word[keep], np.ones(keep.sum(), np.int64))
    own = held % n_words
    each = found.n_pairs[own]
    place = _expanded((np.cumsum(found.n_pairs) - found.n_pairs)[own], each)
    pairs, pair_no = np.unique(found.pairs, return_inverse=True)
    key, times = _summed(np.repeat(held // n_words, each) * len(pairs) + pair_no[place], np.repeat(times, each) * found.times[place])
    n_pairs = max(len(pairs), 1)
    return totals, written, (pairs[key % n_pairs], (key // n_pairs).astype(np.int32), times.astype(np.int32))


def compressed(places: np.ndarray) -> bytes:
    """A bitmap of ``CHUNK`` bits: the places of its bits, two bytes each, or all bits where that is shorter."""
    if 2 * len(places) < CHUNK // 8:
        return places.astype("<u2").tobytes()
    bits = np.zeros(CHUNK, bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def places_of(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))) if len(bitmap) == CHUNK // 8 else np.frombuffer(bitmap, "<u2")


def planes(places: np.ndarray, times: np.ndarray) -> list[bytes]:
    """One bitmap for each binary digit of ``times``, the lowest first."""
    return [compressed(places[times >> k & 1 == 1]) for k in range(int(times.max()).bit_length())]


ALIGNED = "chunk long, place int, doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a int, b int, planes array<binary>, documents long, links long"
COLUMNS = {
    "chunk": pa.int64(), "place": pa.int32(), "doc_id": None, "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(),
    "a": pa.int32(), "b": pa.int32(), "planes": pa.list_(pa.binary()), "documents": pa.int64(), "links": pa.int64(),
}


def aligned(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document (``place`` is not null) and one per pair of ids and chunk (``planes`` is not null), written in one pass."""
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kinds = ALIGNED.format(id=plain.schema["doc_id"].dataType.simpleString())

    def table(id_type: pa.DataType, **columns: pa.Array) -> pa.RecordBatch:
        """All columns, null where none is given."""
        n = len(columns["chunk"])
        return pa.RecordBatch.from_arrays([columns[k] if k in columns else pa.nulls(n, t or id_type) for k, t in COLUMNS.items()], names=list(COLUMNS))

    def lists(id_type: pa.DataType, chunk: int, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pair, place, times = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(pair, kind="stable")
        pair, place, times = pair[order], place[order], times[order]
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        ends = np.append(first[1:], len(pair))
        for at in range(0, len(first), 10_000):
            a, b = first[at : at + 10_000], ends[at : at + 10_000]
            own = pair[a]
            yield table(
                id_type, chunk=pa.array(np.full(len(a), chunk)), a=pa.array((own >> 32).astype(np.int32)), b=pa.array((own & 0xFFFFFFFF).astype(np.int32)),
                planes=pa.array([planes(place[i:j], times[i:j]) for i, j in zip(a.tolist(), b.tolist())], pa.list_(pa.binary())),
                documents=pa.array(b - a), links=pa.array(np.add.reduceat(times[: b[-1]], a, dtype=np.int64)),
            )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk, used, found = load(byte_level, pieces), TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            id_type = batch.column(0).type
            for slice_ in slices(batch, 1, 4 << 20):
                for part in (slice_.slice(i, CHUNK // 4) for i in range(0, slice_.num_rows, CHUNK // 4)):
                    if found and (used + part.num_rows > CHUNK or sum(len(f[0]) for f in found) > MAX_POSTINGS):
                        yield from lists(id_type, chunk, found)
                        chunk, used, found = chunk + 1, 0, []
                    totals, written, (pair, text, times) = align_texts(aligner, part.column(1).to_pylist())
                    found.append((pair, text + np.int32(used), times))
                    digests = pa.array([hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written])
                    yield table(
                        id_type, chunk=pa.array(np.full(len(totals), chunk)), place=pa.array(np.arange(used, used + len(totals), dtype=np.int32)), doc_id=part.column(0),
                        **dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, totals.T))), groups_sha256=digests,
                    )
                    used += len(totals)
        if found:
            yield from lists(id_type, chunk, found)

    return plain.mapInArrow(align, kinds)


def pair_counts(found: DataFrame) -> DataFrame:
    """a, b, the number of documents that hold the pair linked, the number of links, and whether no other b has more documents for this a."""
    counts = found.where("planes IS NOT NULL").groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    # An id of one tokenizer has no more partners than the other has ids.
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def document_scores(found: DataFrame, counts: DataFrame) -> DataFrame:
    """chunk, place, n_best (links that are best for their a) and count_sum (documents of the pair, summed over links) of documents with links."""
    lists = found.where("planes IS NOT NULL").select("chunk", "a", "b", "planes").join(counts.select("a", "b", "documents", "best"), ["a", "b"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, planes_, documents, best in zip(*(c.to_pylist() for c in batch.columns)):
                if chunk not in sums:
                    sums[chunk] = np.zeros((CHUNK, 2), np.int64)
                for digit, bitmap in enumerate(planes_):
                    sums[chunk][places_of(bitmap)] += (best << digit, documents << digit)
        for chunk, both in sums.items():
            place = np.flatnonzero(both[:, 1]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), chunk)), *map(pa.array, (place, both[place, 0], both[place, 1]))], names=["chunk", "place", "n_best", "count_sum"])

    return lists.repartition("chunk").select("chunk", "planes", "documents", "best").mapInArrow(score, "chunk long, place int, n_best long, count_sum long")


def alignment_report(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``byte_level`` names a byte-level BPE file, which encodes the text with a
    space before it, and ``pieces`` a SentencePiece model, which adds that space
    itself. Null and empty texts, and those that either tokenizer doesn't give
    back byte for byte, have no tokens: their numbers are 0 and the digest is
    empty. Rows that repeat are documents of their own; other columns are not read.
    """
    found = staged(aligned(docs, byte_level, pieces, id_col, text_col), "token_alignment")
    scores = document_scores(found, staged(pair_counts(found), "token_pairs"))
    documents = found.where("place IS NOT NULL").select("doc_id", "chunk", "place", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    none = F.lit(0).cast("long")
    return documents.join(scores, ["chunk", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"
    )
