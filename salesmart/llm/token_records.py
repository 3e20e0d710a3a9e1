"""Token ids of a corpus in binary record files with an offset index.

A file is a run of records. Each record is framed so that a reader can check
it and skip it:

    8 bytes   length of the payload
    4 bytes   masked CRC-32 of those 8 bytes
    n bytes   payload: bytes per id (1), then the ids
    4 bytes   masked CRC-32 of the payload

All numbers are little-endian and unsigned. Ids take two bytes each where the
vocabulary allows it, otherwise four. Masking (rotate right by 15 bits, add
0xA282EAD8) keeps checksums of data that holds checksums sound. The index is a
Parquet table beside the files with one row per record, so readers can take
records in any order without scanning.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm import token_ids
from salesmart.llm.packing import slices
from salesmart.llm.shared_files import open_folder

READ_BYTES = 68 << 20  # of one file that a single read task is dealt


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one whole record; ValueError if any part of it is damaged."""
    size, size_crc = struct.unpack_from("<QI", record)
    if size_crc != masked_crc(record[:8]) or len(record) != size + 16:
        raise ValueError("damaged record length")
    payload = record[12:-4]
    if struct.unpack_from("<I", record, len(record) - 4)[0] != masked_crc(payload):
        raise ValueError("damaged record")
    return payload


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every document's ids and ``end_id`` below ``folder`` in ascending order of ids; returns the index.

    Null texts have the end id alone; null document ids come first. A file's
    name holds the attempt that wrote it, and the index names only files of
    attempts that succeeded, so what a lost executor leaves behind is not read.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids.load(tokenizer)
        width, end = encoder.width(end_id), struct.pack("<I", end_id)
        task, store, offset, first = TaskContext.get(), None, 0, 0
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.records"
        with ExitStack() as open_files:
            for batch in batches:
                for part in slices(batch, 1, 8 << 20):
                    if store is None:
                        files, path = open_folder(folder)
                        files.create_dir(path, recursive=True)
                        store = open_files.enter_context(files.open_output_stream(f"{path}/{name}"))
                    rows = []
                    for ids in encoder.encode_batch(part.column(1)):
                        ids = np.frombuffer(ids + end, "<u4")
                        record = frame(token_ids.pack_ids(ids, width))
                        store.write(record)
                        rows.append((task.partitionId(), name, offset, len(record), first, len(ids)))
                        offset, first = offset + len(record), first + len(ids)
                    kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                        names=["doc_id", "part", "file", "offset", "bytes", "first_token", "n_tokens"],
                    )

    id_type = plain.schema["doc_id"].dataType.simpleString()
    index = plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, f"doc_id {id_type}, part int, file string, offset long, bytes long, first_token long, n_tokens long"
    )
    index.write.parquet(f"{folder}/index")
    return read_index(docs, folder)


def read_index(df: DataFrame, folder: str) -> DataFrame:
    """One row per record, with ``start``: how many ids all records before it hold."""
    index = df.sparkSession.read.parquet(f"{folder}/index")
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    before = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before"))
    return index.join(before, "part").withColumn("start", F.col("before") + F.col("first_token")).drop("before", "first_token")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read back the records that ``index`` lists: doc_id, start and ids (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        files, path = open_folder(folder)
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                out = []
                for file, offset, size in zip(*(rows.column(c).to_pylist() for c in ("file", "offset", "bytes"))):
                    if file != name:
                        name, source = file, files.open_input_file(f"{path}/{file}")
                    out.append(token_ids.unpack_ids(unframe(source.read_at(size, offset))).tobytes())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("start"), pa.array(out, pa.binary())], names=["doc_id", "start", "ids"])

    id_type = index.schema["doc_id"].dataType.simpleString()
    dealt = index.repartition("file", F.floor(F.col("offset") / READ_BYTES)).sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(read, f"doc_id {id_type}, start long, ids binary")
