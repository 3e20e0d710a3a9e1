"""Block and allow lists for URLs, as a sorted array of digests.

Every rule is a host and the beginning of a path, such as ``example.net/en/``.
The array holds the 64-bit XXH64 of each rule in ascending order, with the full
strings behind it. Workers map the file into memory, so all of an executor's
workers share one copy; they look up every host suffix and path beginning of a
batch of URLs in one vectorised binary search, and compare the stored strings,
since digests may collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.shared_files import open_folder
from salesmart.llm.text_keys import ascii_lower
from salesmart.sources.layers import fresh_dir

MAX_RULE_BYTES = 1 << 30  # of a list; each executor holds one copy of it
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, _PARTS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


class RuleArray:
    """Sorted digests over full strings, in one buffer that can be a memory-mapped file.

    Layout, in unsigned 64-bit integers: number of rules; number of path
    lengths; length of the longest host; the path lengths; the digests; where each string ends, doubled, plus
    one if the rule blocks. The strings follow.
    """

    def __init__(self, data: np.ndarray):
        rules, lengths, self.longest_host = (int(n) for n in data[:24].view("<u8"))
        numbers = data[24 : 24 + 8 * (lengths + 2 * rules)].view("<u8")
        self.path_lengths = numbers[:lengths].tolist()
        self.digests, marks = numbers[lengths : lengths + rules], numbers[lengths + rules :]
        self.marks, self.strings = marks, data[24 + numbers.nbytes :]

    @staticmethod
    def pack(rules: Iterable[tuple[str, bool]]) -> bytes:
        """``rules``: (rule, whether it blocks). A rule given with both verdicts blocks."""
        merged: dict[bytes, bool] = {}
        lengths, longest_host = set(), 0
        for rule, blocks in rules:
            merged[rule.encode()] = merged.get(rule.encode(), False) or blocks
            host = len(rule.partition("/")[0])
            lengths.add(len(rule) - host)
            longest_host = max(longest_host, host)
        order = sorted((xxh64_intdigest(rule), rule) for rule in merged)
        ends = np.cumsum([len(rule) for _, rule in order], dtype=np.uint64)
        blocks = np.array([merged[rule] for _, rule in order], np.uint64)
        numbers = [len(order), len(lengths), longest_host, *sorted(lengths), *(d for d, _ in order)]
        return np.array(numbers, "<u8").tobytes() + (ends * np.uint64(2) + blocks).astype("<u8").tobytes() + b"".join(r for _, r in order)

    def string(self, i: int) -> bytes:
        start = int(self.marks[i - 1]) >> 1 if i else 0
        return self.strings[start : int(self.marks[i]) >> 1].tobytes()

    def match(self, hosts: list[str], paths: list[str]) -> list[tuple[str, bool] | None]:
        """For each URL the longest rule that fits it, and whether that rule blocks; of equally long ones that with the longer host."""
        row, keys = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            # Only endings of the host that a rule's host can equal; before them, places where no label starts are skipped at once.
            at = 0
            if len(host) > self.longest_host:
                at = host.find(".", len(host) - self.longest_host - 1) + 1
                if not at:
                    continue
            while True:
                for n in self.path_lengths:
                    if n <= len(path):
                        row.append(i)
                        keys.append((host[at:] + path[:n]).encode("utf-8", "replace"))
                at = host.find(".", at) + 1
                if not at:
                    break
        found: list[tuple[str, bool] | None] = [None] * len(hosts)
        wanted = np.fromiter(map(xxh64_intdigest, keys), "<u8", len(keys))
        place = np.searchsorted(self.digests, wanted)
        open_ = np.flatnonzero(place < len(self.digests))
        while len(open_ := open_[self.digests[place[open_]] == wanted[open_]]):
            for k in open_.tolist():
                if self.string(int(place[k])) == keys[k]:
                    best = found[row[k]]
                    if best is None or len(keys[k]) > len(best[0].encode()):
                        found[row[k]] = keys[k].decode(), bool(int(self.marks[place[k]]) & 1)
            place[open_] += 1
            open_ = open_[place[open_] < len(self.digests)]
        return found


def publish_rules(df: DataFrame, rules: Iterable[tuple[str, bool]]) -> str:
    """Write the array to the shared folder and have Spark copy it to every executor, later ones too; returns its name."""
    data = RuleArray.pack(rules)
    if len(data) > MAX_RULE_BYTES:
        raise ValueError(f"the rules take {len(data)} bytes; an executor holds {MAX_RULE_BYTES} at most")
    folder, name = fresh_dir(df.sparkSession, "llm", "url_rules"), f"url-rules-{uuid.uuid4().hex}"
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    with files.open_output_stream(f"{path}/{name}") as out:
        out.write(data)
    df.sparkSession.sparkContext.addFile(f"{folder}/{name}")
    return name


def judged_urls(pages: DataFrame, rules: Iterable[tuple[str, bool]], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Host, path, the rule that fits (or null) and the verdict for every row of ``pages``.

    ``default`` is the verdict where no rule fits, as for null and empty URLs.
    Rows that repeat are judged each for itself; other columns are not read.
    """
    name = publish_rules(pages, rules)
    url = F.col(url_col).cast("string")
    plain = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = RuleArray(np.memmap(SparkFiles.get(name), np.uint8, "r"))
        for batch in batches:
            found = array.match(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            rule = pa.array([f and f[0] for f in found], pa.string())
            verdict = pa.array([default if f is None else "block" if f[1] else "allow" for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], names=["page_id", "host", "path", "rule", "verdict"])

    id_type = plain.schema["page_id"].dataType.simpleString()
    return plain.mapInArrow(judge, f"page_id {id_type}, host string, path string, rule string, verdict string")
