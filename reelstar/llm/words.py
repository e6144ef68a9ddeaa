"""Words and word windows of whole texts, as numpy arrays over Arrow buffers.

A word is a run of bytes other than the space and the control characters 9 to
13.  These are single bytes in UTF-8 and never occur inside a longer
character, so words are cut without decoding the text.  Words and windows are
compared by 64-bit hashes: with b billion distinct windows about b * b / 37 of
them share their hash with another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (in a new array)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]


def _power(n: int, inverse: bool) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse modulo 2**64."""
    key = "inverse" if inverse else "power"
    have = _powers.get(key)
    if have is None or len(have) < n:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= SLICE_BYTES + 1:
            _powers[key] = have
    return have[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each range of values, the same wherever the range lies."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(len(values), False), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(len(values) + 1, True)[starts])


def range_hashes_of_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes."""
    return range_hashes(_BYTE[data], starts, ends)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text; a longer text stands alone."""
    if not len(texts):
        return
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0)).astype(np.int64)
    start = total = 0
    for row, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield start, row
            start, total = row, 0
        total += size
    yield start, len(sizes)


class Words(NamedTuple):
    """Words of several texts.

    Text i has the words first[i] to first[i + 1] and the bytes offsets[i] to
    offsets[i + 1].
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of every word, with A-Z read as a-z if ``fold_case``."""
        table = _LOWER if fold_case else _BYTE
        return range_hashes(table[self.data], self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(texts: pa.Array) -> Words:
    """Words of every text; a null text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[begins] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[begins[begins > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` words inside one text, and its first word."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    at = np.flatnonzero(left >= size)
    return range_hashes(hashes, at, at + size), at
