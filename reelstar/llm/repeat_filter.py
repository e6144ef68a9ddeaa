"""A filter of values that may occur more than once, of fixed size.

Every value owns one or two cells.  The first pass counts how often each cell
is hit; a value can only be repeated if all its cells were hit twice.  Tasks
send the cells that they hit, grouped by block, and each block is counted where
its cells meet, so neither the driver nor a task holds more than the filter
itself: ``CELLS`` bits, 32 MB, for each level.  The filter never misses a
repeated value.  It passes more single ones the fuller it is, which costs its
users some shuffled rows but never changes their results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelstar.session import shuffle_partitions

CELLS = 1 << 28
BLOCK = 1 << 20

_PARTS = BLOCK >> 16
_CELLS_SCHEMA = "block int, hits binary"


def _cells(values: np.ndarray, probes: int) -> list[np.ndarray]:
    """The cells of each 64-bit value, for one or two probes."""
    low, high = values & np.uint64(CELLS - 1), values >> np.uint64(36)
    return [x.astype(np.uint32) for x in (low, high)[:probes]]


def _pack(hits: np.ndarray) -> bytes:
    """Sorted cells of one block in two bytes each, after the count of each 65,536 cells."""
    counts = np.bincount(hits >> 16 & (_PARTS - 1), minlength=_PARTS)
    return counts.astype("<u4").tobytes() + hits.astype("<u2").tobytes()


def _unpack(packed: pa.Buffer) -> np.ndarray:
    counts = np.frombuffer(packed, "<u4", _PARTS)
    return np.repeat(np.arange(_PARTS) << 16, counts) + np.frombuffer(packed, "<u2", offset=4 * _PARTS)


def _hit_rows(values: np.ndarray, probes: int, most: int) -> Iterator[pa.RecordBatch]:
    """The cells of the values by block; a value counts ``most`` times at most."""
    values, counts = np.unique(values, return_counts=True)
    hits = np.concatenate(_cells(np.repeat(values, np.minimum(counts, most)), probes))
    hits.sort()
    edges = np.searchsorted(hits, np.arange(0, CELLS + 1, BLOCK))
    blocks = np.flatnonzero(np.diff(edges))
    rows = [_pack(hits[edges[b] : edges[b + 1]]) for b in blocks]
    yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(rows, pa.binary())], ["block", "hits"])


def _count_blocks(levels: tuple[int, ...]):
    """Bits of the cells hit as often as each level, for the blocks that a task gets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, hits in zip(batch["block"].to_pylist(), batch["hits"]):
                cells = _unpack(hits.as_buffer())
                first = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
                times = np.diff(np.concatenate((first, [len(cells)])))
                so_far = counts.setdefault(block, np.zeros(BLOCK, np.uint8))
                so_far[cells[first]] = np.minimum(so_far[cells[first]] + times, max(levels))
        for block, so_far in counts.items():
            bits = b"".join(np.packbits(so_far >= level, bitorder="little").tobytes() for level in levels)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([bits], pa.binary())], ["block", "hits"])

    return count


class RepeatFilter:
    """The finished filter, sent to the tasks compressed."""

    def __init__(self, spark: SparkSession, bits: np.ndarray, probes: int):
        self.shape, self.probes = bits.shape, probes
        self.packed = spark.sparkContext.broadcast(pa.compress(pa.py_buffer(bits), "lz4", asbytes=True))

    @cached_property
    def bits(self) -> np.ndarray:
        raw = pa.decompress(self.packed.value, self.shape[0] * self.shape[1], "lz4")
        return np.frombuffer(raw, np.uint8).reshape(self.shape)

    def may_repeat(self, values: np.ndarray, level: int = 0) -> np.ndarray:
        """False for values that certainly occur less often than the level."""
        found = np.ones(len(values), bool)
        for cells in _cells(values, self.probes):
            found &= (self.bits[level][cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
        return found


def repeat_filter(
    rows: DataFrame,
    values: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    probes: int = 2,
    levels: tuple[int, ...] = (2,),
) -> RepeatFilter:
    """Filter of the unsigned 64-bit values that ``values`` draws from the rows.

    ``values`` runs in the tasks.  The filter has one set of bits for each of
    ``levels``, for values that may occur as often, at most 255 times.
    """

    def hit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for found in values(batches):
            held.append(found)
            size += len(found)
            if size > 1 << 19:
                yield from _hit_rows(np.concatenate(held), probes, max(levels))
                held, size = [], 0
        if size:
            yield from _hit_rows(np.concatenate(held), probes, max(levels))

    spark = rows.sparkSession
    blocks = (
        rows.mapInArrow(hit, _CELLS_SCHEMA)
        .repartition(min(shuffle_partitions(spark), CELLS // BLOCK), "block")
        .mapInArrow(_count_blocks(levels), _CELLS_SCHEMA)
    )
    bits = np.zeros((len(levels), CELLS // 8), np.uint8)
    for row in blocks.toLocalIterator():  # one block's bits at a time
        bits[:, row.block * BLOCK // 8 : (row.block + 1) * BLOCK // 8] = np.frombuffer(row.hits, np.uint8).reshape(len(levels), -1)
    return RepeatFilter(spark, bits, probes)
