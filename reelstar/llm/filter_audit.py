"""How document filters interact: what each removes alone, after the others, and in every order.

Every document has a set of filters that it fails.  Spark counts the documents
of each part by that set, so at most 2**n counts a part are left, however many
documents there are.  A decision diagram of these counts has one level for each
filter.  Swapping two adjacent levels changes only the nodes on them, and such
swaps lead through all orders of the filters.  In each order the path on which
every filter is passed gives what each step removes and keeps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Counts = tuple[int, ...]

_SPACE = r"[\x20\x09-\x0D]+"
_AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


class Node:
    """Documents alike in the filters above, split by whether they pass this level's filter."""

    __slots__ = ("passed", "failed", "counts")

    def __init__(self, passed: Node | None, failed: Node | None, counts: Counts):
        self.passed, self.failed, self.counts = passed, failed, counts


class Diagram:
    """Counts by the set of failed filters; equal parts of the diagram are one node."""

    def __init__(self, filters: str, failures: dict[frozenset[str], Counts]):
        self.order = list(filters)
        self.levels: list[list[Node]] = []
        width = len(next(iter(failures.values())))
        ends: dict[Counts, Node] = {}
        below = {}
        for number in range(1 << len(filters)):
            failed = frozenset(f for i, f in enumerate(reversed(filters)) if number >> i & 1)
            counts = failures.get(failed, (0,) * width)
            below[number] = ends.setdefault(counts, Node(None, None, counts))
        while len(below) > 1:
            shared: dict[tuple[int, int], Node] = {}
            below = {n: self._join(shared, below[2 * n], below[2 * n + 1]) for n in range(len(below) // 2)}
            self.levels.insert(0, list(shared.values()))
        self.root = below[0]

    @staticmethod
    def _join(shared: dict[tuple[int, int], Node], passed: Node, failed: Node) -> Node:
        pair = id(passed), id(failed)
        if pair not in shared:
            shared[pair] = Node(passed, failed, tuple(map(sum, zip(passed.counts, failed.counts))))
        return shared[pair]

    def swap(self, level: int) -> None:
        """Exchange a level with the next one; the nodes above and below them stay."""
        shared: dict[tuple[int, int], Node] = {}
        for node in self.levels[level]:
            first, second = node.passed, node.failed
            node.passed = self._join(shared, first.passed, second.passed)
            node.failed = self._join(shared, first.failed, second.failed)
        self.levels[level + 1] = list(shared.values())
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """Along the path of documents that pass: each filter, what it removes and what is left."""
        node = self.root
        for name in self.order:
            yield name, node.failed.counts, node.passed.counts
            node = node.passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, one after the other, to meet every order of n things once."""
    if n < 2:
        return
    others, to_front = adjacent_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if to_front else range(n - 1)
        place = next(others, None)
        if place is None:
            return
        yield place + to_front
        to_front = not to_front


def _every_order(failures: dict[frozenset[str], Counts], filters: str) -> list[tuple]:
    """A row for each order and step; the counts are documents, good ones and toxic ones."""
    diagram = Diagram(filters, failures)
    orders = {"".join(diagram.order): list(diagram.steps())}
    for place in adjacent_swaps(len(filters)):
        diagram.swap(place)
        orders["".join(diagram.order)] = list(diagram.steps())
    alone, last, total = {}, {}, defaultdict(int)
    for steps in orders.values():
        alone[steps[0][0]] = steps[0][1][0]
        last[steps[-1][0]] = steps[-1][1][0]
        for name, removed, _ in steps:
            total[name] += removed[0]
    return [
        (order, step, kept[0], removed[0], alone[name] - removed[0], last[name], removed[1], removed[2], total[name])
        for order, steps in orders.items()
        for step, (name, removed, kept) in enumerate(steps, 1)
    ]


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """Every order of the filters, step by step, for each part.

    ``counts`` has columns ``part``, ``failed`` (the letters of the failed
    filters), ``documents``, ``good`` and ``toxic``, with one row for each part
    and set at most.  ``filters`` names each filter by one letter; n filters
    have n! orders, so this is for up to about seven.  No counts, no rows.
    """

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        failures = {frozenset(r.failed): (r.documents, r.good, r.toxic) for r in part.itertuples()}
        rows = [(part["part"].iloc[0], *row) for row in _every_order(failures, filters)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in _AUDIT.split(", ")])

    return counts.groupBy("part").applyInPandas(audit, _AUDIT)


#: Letters of the text filters below, and of the one for repeated texts.
TEXT_FILTERS, REPEATED = "ABCD", "E"


def text_failures(words: Column, text: Column) -> dict[str, Column]:
    """Few words, few distinct words, many capitals, symbols."""
    n_words = F.size(words)
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    tests = (
        n_words < 200,
        100 * F.size(F.array_distinct(words)) < 50 * n_words,
        100 * capitals > 3 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    )
    return dict(zip(TEXT_FILTERS, tests))


def count_failures(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang"
) -> DataFrame:
    """Documents of each part by the filters that they fail, with their good and toxic ones.

    A null text counts as empty, and a null part as the empty string.  Of equal
    texts anywhere in the table all but the one with the smallest key fail ``E``,
    also if they repeat that key; a null key comes before all others.  A key with several labels is good
    or toxic if one of them says so.  Texts are not shuffled, only their hashes,
    and copies of a text are counted before they meet.
    """
    read = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).withColumn("words", F.array_remove(F.split("text", _SPACE, -1), ""))
    failed = F.concat(*(F.when(test, name).otherwise("") for name, test in text_failures(F.col("words"), F.col("text")).items()))
    judged = read.select("key", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("sha"))
    known = labels.groupBy(F.col(key).alias("key")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    cell = ["part", "failed", "good", "toxic"]
    copies = (
        judged.join(known, "key", "left")
        .na.fill(0, ["good", "toxic"])
        .groupBy("sha", *cell)
        .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("key")).alias("first"))
    )
    # One row of each text passes, from the group of copies that holds the smallest key.
    place = F.struct("first", *cell)
    passes = (place == F.min(place).over(Window.partitionBy("sha"))).cast("int")
    both = F.explode(
        F.array(
            F.struct(F.col("failed"), F.col("passes").alias("n")),
            F.struct(F.concat("failed", F.lit(REPEATED)).alias("failed"), (F.col("documents") - F.col("passes")).alias("n")),
        )
    )
    return (
        copies.withColumn("passes", passes)
        .select("part", "good", "toxic", both.alias("x"))
        .groupBy("part", "x.failed")
        .agg(F.sum("x.n").alias("documents"), F.sum(F.col("x.n") * F.col("good")).alias("good"), F.sum(F.col("x.n") * F.col("toxic")).alias("toxic"))
    )
