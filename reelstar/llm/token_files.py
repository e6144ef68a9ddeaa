"""Token ids as framed binary records with an index for shuffled reads.

A file holds one record for each document, in ascending key order::

    length of the payload   8 bytes
    masked checksum of it   4 bytes
    payload                 the document's ids, two bytes each
    masked checksum of it   4 bytes

All numbers are little-endian.  A checksum is the CRC-32 rotated by 15 bits
plus a constant, so that checksums of data that holds checksums stay sound.
Beside each file lies an index of 16 bytes a record: its key and its offset in
the file, so that records can be read in any order.

Tasks write through ``pyarrow.fs`` to a folder that all executors share, each
attempt under a name of its own.  Only files named by a finished task count.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelstar.llm.token_ids import END_ID, encoder
from reelstar.llm.words import text_slices
from reelstar.session import shuffle_partitions

_HEAD = struct.Struct("<QI")
_CHECK = struct.Struct("<I")
INDEX = np.dtype([("key", "<i8"), ("offset", "<u8")])
_FILES_SCHEMA = "part int, path string, records long, tokens long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, _CHECK.pack(masked_checksum(size)), payload, _CHECK.pack(masked_checksum(payload))))


def read_record(file, offset: int | None = None) -> bytes:
    """The payload at an offset of the index, or the next one; checks both sums."""
    if offset is not None:
        file.seek(offset)
    size, check = _HEAD.unpack(file.read(_HEAD.size))
    if masked_checksum(struct.pack("<Q", size)) != check:
        raise ValueError("damaged record length")
    payload = file.read(size)
    if len(payload) != size or masked_checksum(payload) != _CHECK.unpack(file.read(_CHECK.size))[0]:
        raise ValueError("damaged record")
    return payload


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write every document's ids, each with an end id, in ascending key order.

    A null or empty text has the end id alone.  Keys are whole numbers and not
    null.  Returns the list of files: ``path``, ``records``, ``tokens`` and
    ``start``, the ids in all files before it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([END_ID], "<u2").tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.tokens"
        index, offset, payload = [], 0, 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                keys = batch["key"].to_numpy()
                for low, high in text_slices(batch["text"]):
                    texts = batch["text"].slice(low, high - low).fill_null("").to_pylist()
                    entries = np.empty(high - low, INDEX)
                    entries["key"] = keys[low:high]
                    for i, ids in enumerate(encode(texts)):
                        record = frame(ids + end)
                        entries["offset"][i] = offset
                        offset += out.write(record)
                        payload += len(ids) + 2
                    index.append(entries)
        with store.open_output_stream(f"{root}/{name}.index") as out:
            for entries in index:
                out.write(entries.tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "path": f"{folder}/{name}", "records": sum(map(len, index)), "tokens": payload // 2}],
            pa.schema([("part", pa.int32()), ("path", pa.string()), ("records", pa.int64()), ("tokens", pa.int64())]),
        )

    spark = docs.sparkSession
    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    files = (
        rows.repartitionByRange(shuffle_partitions(spark), "key")
        .sortWithinPartitions("key")
        .mapInArrow(write, _FILES_SCHEMA)
        .collect()  # one row for each file
    )
    files.sort(key=lambda f: f.part)
    starts = accumulate((f.tokens for f in files), initial=0)
    return spark.createDataFrame(
        [(f.path, f.records, f.tokens, start) for f, start in zip(files, starts)],
        "path string, records long, tokens long, start long",
    )


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every record of the listed files, in any order.

    Columns: the key, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian, four bytes each).  Damaged records fail the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_stream(f"{path}.index") as file:
                    index = np.frombuffer(file.read(), INDEX)
                start = row["start"]
                with store.open_input_stream(path, buffer_size=1 << 20) as file:
                    for at in range(0, len(index), 500):
                        keys = index["key"][at : at + 500]
                        ids = [np.frombuffer(read_record(file), "<u2").astype("<u4") for _ in keys]
                        counts = np.array([len(x) for x in ids])
                        ends = start + np.cumsum(counts)
                        start = int(ends[-1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys), pa.array(ends - counts), pa.array(counts), pa.array([x.tobytes() for x in ids], pa.binary())],
                            ["key", "start", "n_tokens", "ids"],
                        )

    dealt = files.repartition(max(1, files.count()))
    return dealt.mapInArrow(read, "key long, start long, n_tokens long, ids binary").withColumnRenamed("key", key)
