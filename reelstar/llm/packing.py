"""Packing of token sequences into training windows by best-fit decreasing.

Documents longer than a window are first cut into full windows.  All pieces
are dealt over the partitions by document and packed there, longest first:
each goes into the open window that it fills most tightly, found by a segment
tree over the remaining room.  A partition is packed ``CHUNK`` pieces at a
time, in the order of documents, so memory is bounded and a repeated task
packs alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelstar.llm.token_ids import END_ID, encoder
from reelstar.llm.words import text_slices

WINDOW = 2048
CHUNK = 1 << 15


class OpenWindows:
    """Windows with room left, counted in a segment tree over that room."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        if room:
            self.windows[room].append(window)
            self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.count[node]
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray, int]:
    """The window of each length, its offset there, and the number of windows."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, used = OpenWindows(size), 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        found = opened.take_tightest(length)
        room, into = found or (size, used)
        used += found is None
        window[at], offset[at] = into, size - room
        opened.add(room - length, into)
    return window, offset, used


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """Every document's ids with an end id, cut into pieces of at most ``size``.

    A null or empty text has the end id alone.  Columns: the key, ``start``
    (ids of the document before the piece), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian, two bytes each).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([END_ID], "<u2").tobytes()
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                rows, starts, totals, pieces = [], [], [], []
                texts = batch["text"].slice(low, high - low).fill_null("").to_pylist()
                for row, ids in enumerate(encode(texts), low):
                    ids += end
                    for start in range(0, len(ids), 2 * size):
                        rows.append(row)
                        starts.append(start // 2)
                        totals.append(len(ids) // 2)
                        pieces.append(ids[start : start + 2 * size])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].take(pa.array(rows, pa.int64())),
                        pa.array(starts, pa.int64()),
                        pa.array([len(x) // 2 for x in pieces], pa.int64()),
                        pa.array(totals, pa.int64()),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["key", "start", "length", "doc_tokens", "ids"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    pieces = rows.mapInArrow(cut, f"key {kind}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumnRenamed("key", key)


def pack(pieces: DataFrame, key: str = "doc_id", size: int = WINDOW) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has the key, ``start`` and ``length`` of at most ``size``.
    Every sequence is filled without gaps from offset 0.  Further columns stay.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            lengths = np.concatenate([b["length"].to_numpy() for b in held])
            if len(lengths) and lengths.max() > size:
                raise ValueError(f"a piece is longer than {size}")
            window, offset, used = best_fit_decreasing(lengths, size)
            at = 0
            for b in held:
                to = at + b.num_rows
                yield pa.RecordBatch.from_arrays(
                    [*b.columns, pa.array(window[at:to] + sequence), pa.array(offset[at:to])],
                    [*b.schema.names, "sequence_id", "offset"],
                )
                at = to
            sequence += used
            held.clear()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK:
                yield from packed()
        if held:
            yield from packed()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.repartition(key)
        .sortWithinPartitions(key, "start")
        .mapInArrow(fill, f"{schema}, sequence_id long, offset long")
    )
