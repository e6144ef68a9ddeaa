"""A priority queue that keeps most of its items on disk when it grows."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace
from itertools import count

_BLOCK = 1000


def _written(items: list[tuple]) -> Iterator[tuple]:
    """Write sorted items to a nameless file, which ends with this iterator or its process, and read them back."""
    with tempfile.TemporaryFile() as file:
        for at in range(0, len(items), _BLOCK):
            pickle.dump(items[at : at + _BLOCK], file)
        blocks = -(-len(items) // _BLOCK)
        del items
        file.seek(0)
        yield ()
        for _ in range(blocks):
            yield from pickle.load(file)


class SpillingQueue:
    """Items come out smallest first; at most ``most`` of them, and a block of each written run, are in memory.

    Like the spilled rows of a sort, written runs belong to one task and are
    never read by another: a task that is run again makes its own.
    """

    def __init__(self, most: int = 200_000):
        self.most = most
        self._held: list[tuple] = []
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self._number = count()

    def push(self, item: tuple) -> None:
        if len(self._held) >= self.most:
            run = _written(sorted(self._held))
            next(run)
            heappush(self._runs, (next(run), next(self._number), run))
            self._held = []
        heappush(self._held, item)

    def first(self) -> tuple | None:
        """The smallest item, which stays; ``None`` if there is none."""
        heads = [heap[0] for heap in (self._held,) if heap] + [run[0] for run in self._runs[:1]]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if not self._runs or self._held and self._held[0] <= self._runs[0][0]:
            return heappop(self._held)
        item, number, run = self._runs[0]
        following = next(run, None)
        if following is None:
            heappop(self._runs)
        else:
            heapreplace(self._runs, (following, number, run))
        return item
