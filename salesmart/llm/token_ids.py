"""Exact token ids of whole texts, at several times the tokenizer's own speed.

Running text repeats its words, so each worker process keeps the ids of the
words it has met and asks the tokenizer for new ones only. This holds for
tokenizers that drop white space and never let a token cross it, as the
word-level BPE files with a ``</w>`` suffix do; ``WordTokenizer`` checks the
file for it and encodes whole texts with any other.
"""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_WORDS = 500_000  # kept in memory, about 150 bytes each; a full table starts afresh
LAST_LATIN = "\u024f"
TAIL = ".,;:!?$%&*#|"

_loaded: dict[str, "WordTokenizer"] = {}


def load(path: str) -> "WordTokenizer":
    """The tokenizer of this file, kept for the life of the worker process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """One byte with the width of an id in bytes, then the ids, little-endian."""
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def unpack_ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype("<u4")


def byte_letters() -> list[str]:
    """How byte-level models write each byte: printable Latin-1 characters as themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_BYTE_LETTERS = byte_letters()


class _Words(dict):
    """Ids of single words, found out when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.encode, self.tokenize = tokenizer.encode, tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        """Lower-case Latin letters pass the normaliser and the splitter unchanged, so the model takes their bytes as they are.

        A word that ends in signs after a letter has the ids of both parts, one after the other.
        """
        core = word.rstrip(TAIL)
        letters = core.lower()
        if not letters.isalpha() or not letters.isascii() and max(letters) > LAST_LATIN:
            ids = self[word] = array("I", self.encode(word, add_special_tokens=False).ids).tobytes()
            return ids
        ids = self.get(letters)
        if ids is None:
            spelled = letters if letters.isascii() else "".join(map(_BYTE_LETTERS.__getitem__, letters.encode()))
            ids = self[letters] = array("I", [t.id for t in self.tokenize(spelled)]).tobytes()
        if len(core) < len(word):
            ids += self[word[len(core) :]]
        if letters != word:
            self[word] = ids
        return ids


class WordTokenizer:
    """``encode_batch`` gives each text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            self.by_word = _ignores_white_space(json.load(f))
        self.words = _Words(self.tokenizer)

    def width(self, *more_ids: int) -> int:
        """Bytes that the largest id takes, ``more_ids`` included."""
        return 2 if max(self.tokenizer.get_vocab_size() - 1, *more_ids) < 1 << 16 else 4

    def encode_batch(self, texts: pa.Array) -> list[bytes]:
        """Null texts have no ids. Words are split and numbered by Arrow, so each is looked up once a batch."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        known = [self.words[w] for w in words.dictionary.to_pylist()]
        pool = np.frombuffer(b"".join(known), "<u4")
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(sizes) - sizes
        word = words.indices.to_numpy()
        ends = np.cumsum(sizes[word])
        total = int(ends[-1]) if len(ends) else 0
        ids = pool[np.repeat(starts[word] - ends + sizes[word], sizes[word]) + np.arange(total)].tobytes()
        cuts = (4 * np.append(0, ends)[split.offsets.to_numpy() - split.offsets[0].as_py()]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


def _ignores_white_space(spec: dict) -> bool:
    """Whether the file lower-cases, splits into runs of letters, digits or signs, and marks ends of words."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    split = steps[0]
    pattern = (split.get("pattern") or {}).get("Regex", "")
    lower = any(n.get("type") == "Lowercase" for n in (spec.get("normalizer") or {}).get("normalizers", []))
    return (
        lower
        and spec["model"].get("end_of_word_suffix") == "</w>"
        and split.get("invert") is True
        and split.get("behavior") == "Removed"
        and pattern.endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    )
