"""Groups of texts whose sets of word n-grams are similar by Jaccard's measure.

Two sets can only be similar enough if they share one of their first few
n-grams in any order that holds for all sets.  Rare n-grams come first here, by
a filter of fixed size that tells which may occur again and which often, so
that the prefix of an ordinary text holds nothing that another text has.  Over
a large corpus the filter passes most n-grams.  Prefixes are then matched first,
and only sets that share an n-gram there are read again and kept whole.

Candidates are sets that share a prefix n-gram and pass three bounds on their
overlap: from their sizes, from the n-gram's place in both, and from marks that
all their n-grams leave.  Each n-gram flips one of ``MARKS`` bits, so two sets
differ in at least as many n-grams as bits.  The join itself applies all three:
texts made of the same few sentences share n-grams, but no pair of them is
written.  Every pair left is verified once.

A group of thousands of similar texts has millions of such pairs.  It is found
without them: in each of ``ROUNDS`` rounds, sets that share an n-gram are only
compared with one of them, the one with the fewest n-grams of its own, as the
original of many altered copies has.  Sets that links join by then need no
comparison.  All pairs that are left are compared at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.llm.components import connected_components
from reelstar.llm.repeat_filter import repeat_filter
from reelstar.llm.words import mix, range_hashes, split_words, text_slices, window_hashes
from reelstar.operators import lookup, spread, tasks_for
from reelstar.operators.joins import fits_broadcast
from reelstar.session import fresh_folder

NGRAM = 5
PERCENT = 80
MARKS = 512
ROUNDS = 2

#: Up to so many pairs of two numbers are sent to every task.
MOST_PAIRS = 1_000_000

#: An n-gram hit this often counts as frequent and comes last.
_LEVELS = (2, 64)
_PROBES = 1


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct n-grams of every text, as sorted hashes.

    A-Z count as a-z.  A text with fewer than ``size`` words has all of them as
    its only n-gram; one without words has an empty set.
    """
    words = split_words(texts)
    hashes = words.hashes(fold_case=True)
    grams, at = window_hashes(hashes, words.first, size)
    edges = np.searchsorted(at, words.first)
    counts = words.counts()
    few = np.flatnonzero((counts > 0) & (counts < size))
    whole = dict(zip(few.tolist(), range_hashes(hashes, words.first[few], words.first[few + 1])))
    return [
        np.array([whole[i]], np.uint64) if i in whole else np.unique(grams[edges[i] : edges[i + 1]]) for i in range(len(texts))
    ]


def _set_hash(grams: np.ndarray) -> int:
    """One number for a set, as a signed one."""
    total = np.array([len(grams)], np.uint64) + grams.sum(dtype=np.uint64)
    return int(mix(total).view(np.int64)[0])


def _marks(grams: np.ndarray) -> np.ndarray:
    """The bits that an odd number of the n-grams flip, in 64-bit numbers."""
    flips = np.bincount((grams % np.uint64(MARKS)).astype(np.int64), minlength=MARKS) & 1
    return np.packbits(flips.astype(bool)).view(np.int64)


def _new_sets(size: int):
    """Draws the n-grams of texts, once for equal sets in a task."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        seen: set[int] = set()
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                sets = {_set_hash(x): x for x in ngram_sets(batch["text"].slice(low, high - low), size)}
                new = [x for node, x in sets.items() if node not in seen and len(x)]
                seen.update(sets)
                if new:
                    yield np.concatenate(new)

    return draw


def _prefix_size(n, percent: int):
    """How many n-grams of a set of n hold one of every similar set; for numbers and columns."""
    needed = (percent * n + 99) / 100
    return n - (F.floor(needed) if isinstance(n, Column) else int(needed)) + 1


def _describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Every row's key, set size ``n`` and set hash ``node``, null for the empty set.

    The first row with a set in a task also has, as ``prefix``, those n-grams of
    its prefix that may be shared, if there are any.
    """
    filled = repeat_filter(docs.select("text"), _new_sets(size), _PROBES, _LEVELS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                sets = ngram_sets(batch["text"].slice(low, high - low), size)
                ends = np.cumsum([len(x) for x in sets])
                every = np.concatenate(sets)
                often = sum(filled.may_repeat(every, level).astype(np.uint8) for level in range(len(_LEVELS)))
                nodes, prefixes = [], []
                for grams, end in zip(sets, ends):
                    node = _set_hash(grams) if len(grams) else None
                    nodes.append(node)
                    rank = often[end - len(grams) : end]
                    first = np.argsort(rank, kind="stable")[: _prefix_size(len(grams), percent)] if len(grams) else []
                    shared = grams[first][rank[first] > 0] if len(grams) else grams
                    prefixes.append(shared.view(np.int64) if len(shared) and node not in seen else None)
                    seen.add(node)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].slice(low, high - low),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array(nodes, pa.int64()),
                        pa.array(prefixes, pa.list_(pa.int64())),
                    ],
                    ["key", "n", "node", "prefix"],
                )

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(describe, f"key {kind}, n long, node long, prefix array<long>")


def _shared_entries(rows: DataFrame, percent: int) -> DataFrame:
    """For every set, the n-grams of its prefix that another set has in its own.

    ``place`` is the n-gram's place in the prefix, and ``own`` the number of
    n-grams there that no other set shares.  The filter only guesses what is
    shared, and the more n-grams there are the worse, so they are counted here.
    """
    held, length = rows.where("prefix is not null"), _prefix_size(F.col("n"), percent)
    tasks = tasks_for(held.agg(F.sum(F.size("prefix"))).first()[0] or 0)
    entries = held.select("node", "n", (length - F.size("prefix")).alias("ahead"), F.posexplode("prefix").alias("at", "gram"))
    entries = spread(entries.select("gram", "node", "n", (F.col("ahead") + F.col("at")).alias("place")), tasks, "gram")
    same_gram = Window.partitionBy("gram")
    met = entries.withColumn("shared", F.min("node").over(same_gram) != F.max("node").over(same_gram)).where("shared")
    return met.drop("shared").distinct().withColumn("own", length - F.count("gram").over(Window.partitionBy("node")))


def _row_hashes(nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One number for each pair of a set and the row that stands for it."""
    return mix(mix(nodes.view(np.uint64)) + ids.view(np.uint64))


def _contents(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """The ``chosen`` sets: ``node``, ``n``, all ``grams``, and the ``marks`` that these leave.

    ``chosen`` names one row for each ``node`` by the hash of its key, ``id``.  A
    filter finds these rows, so no text is shuffled.  It may pass a few others,
    and rows with the same key, so a set can come more than once.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (_row_hashes(np.asarray(batch["node"]), np.asarray(batch["id"])) for batch in batches)

    wanted = repeat_filter(chosen.select("node", "id"), draw, levels=(1,))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                sets = ngram_sets(batch["text"].slice(low, high - low), size)
                nodes = [_set_hash(x) for x in sets]
                found = wanted.may_repeat(_row_hashes(np.array(nodes, np.int64), np.asarray(batch["id"].slice(low, high - low))))
                new = {node: x for node, x, held in zip(nodes, sets, found) if held and node not in seen}
                seen.update(new)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(list(new), pa.int64()),
                        pa.array([len(x) for x in new.values()], pa.int64()),
                        pa.array([x.view(np.int64) for x in new.values()], pa.list_(pa.int64())),
                        pa.array([_marks(x) for x in new.values()], pa.list_(pa.int64())),
                    ],
                    ["node", "n", "grams", "marks"],
                )

    return docs.select(F.xxhash64("key").alias("id"), "text").mapInArrow(read, "node long, n long, grams array<long>, marks array<long>")


def _overlap(n: Column, m: Column, percent: int) -> Column:
    """The least number of n-grams that similar sets of n and m share."""
    return F.ceil(percent * (n + m) / (100 + percent))


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two prefix entries with ``n`` and ``place`` can be the first common n-gram of similar sets.

    All others that the sets share then come after it in both.
    """
    n, m, i, j = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.place"), F.col(f"{b}.place")
    sizes = (100 * n >= percent * m) & (100 * m >= percent * n)
    return sizes & (F.least(n - i, m - j) >= _overlap(n, m, percent))


def _near(n: Column, m: Column, marks: Column, others: Column, percent: int) -> Column:
    """Whether sets of n and m with these marks can be similar."""
    apart = [F.bit_count(marks[i].bitwiseXOR(others[i])) for i in range(MARKS // 64)]
    return sum(apart[1:], apart[0]) <= n + m - 2 * _overlap(n, m, percent)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar; those that the marks allow are written to ``folder``."""
    small = {x: sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("marks").alias(f"marks_{x}")) for x in "ab"}
    alike = _near(F.col("n_a"), F.col("n_b"), F.col("marks_a"), F.col("marks_b"), percent)
    near = lookup(pairs, MOST_PAIRS).join(small["a"], "a").join(small["b"], "b").where(alike)
    near.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total")).distinct().write.parquet(folder)
    near = pairs.sparkSession.read.parquet(folder)
    met = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if fits_broadcast(met, MOST_PAIRS):  # then only their n-grams are shuffled
        sets = sets.join(F.broadcast(met), "node", "left_semi")
    grams = {x: sets.select(F.col("node").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab"}
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    both = near.join(grams["a"], "a").join(grams["b"], "b")
    return both.where((100 + percent) * shared >= percent * F.col("total")).select("a", "b")


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """The group of every text under links of at least ``percent`` Jaccard similarity.

    Columns: the key; ``n_ngrams``, the size of the text's set;
    ``component_id``, the smallest key that links lead to, its own included.
    Null texts, and those without words, are linked with nothing.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "similar")
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    _describe(texts, size, percent).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    _shared_entries(rows, percent).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    chosen = rows.where("prefix is not null").groupBy("node").agg(F.min(F.xxhash64("key")).alias("id"))
    _contents(texts, chosen.join(entries.select("node").distinct(), "node"), size).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    entry = F.struct("own", "n", "node", "place", "label")
    label, tested = F.col("label"), None
    labelled = entries.withColumn("label", F.col("node"))
    for step in range(ROUNDS + 1):
        groups = labelled.groupBy("gram").agg(F.min(entry).alias("main"), (F.min(label) != F.max(label)).alias("open"))
        # An n-gram whose sets are all in one group stays so: later rounds read only the others.
        labelled.join(groups.where("open").drop("open"), "gram").write.parquet(f"{folder}/open/step={step}")
        labelled = spark.read.parquet(f"{folder}/open/step={step}")
        rest = labelled.where(label != F.col("main.label"))
        if step < ROUNDS:  # compare with the main set, and later with the main one of those outside its group
            met = rest.select("gram", entry.alias("x"), "main")
            if step:
                met = met.join(rest.groupBy("gram").agg(F.min(entry).alias("next")), "gram")
            met = met.select("x", F.explode(F.array_distinct(F.array("main", "next")) if step else F.array("main")).alias("y"))
        else:
            marks = sets.select("node", "marks")
            others = labelled.join(marks, "node").select(F.col("gram").alias("shared"), entry.alias("y"), F.col("marks").alias("y_marks"))
            either = (F.col("y.label") == F.col("main.label")) | (F.col("x.node") < F.col("y.node"))
            wanted = (F.col("x.label") != F.col("y.label")) & either & _possible("x", "y", percent)
            wanted &= _near(F.col("x.n"), F.col("y.n"), F.col("x_marks"), F.col("y_marks"), percent)
            met = rest.join(marks, "node").select("gram", entry.alias("x"), "main", F.col("marks").alias("x_marks"))
            met = met.join(others, (F.col("gram") == F.col("shared")) & wanted)
        met = met.where((F.col("x.label") != F.col("y.label")) & _possible("x", "y", percent))
        pairs = met.select(*_pair("x.node", "y.node")).distinct()
        (pairs.join(tested, ["a", "b"], "left_anti") if tested else pairs).write.parquet(f"{folder}/pairs/step={step}")
        pairs = spark.read.parquet(f"{folder}/pairs/step={step}")
        _verified(pairs, sets, percent, f"{folder}/near/step={step}").write.parquet(f"{folder}/links/step={step}")
        links = spark.read.parquet(f"{folder}/links").select("a", "b")
        tested = spark.read.parquet(f"{folder}/pairs").select("a", "b")
        labels = connected_components(links)
        labelled = labelled.drop("label", "main").join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")

    smallest = rows.where("node is not null").groupBy("node").agg(F.min("key").alias("least"))
    named = smallest.join(labels, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    groups = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_node = named.join(groups, "component").select("node", "component_id")
    return rows.join(of_node, "node", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_ngrams"), F.coalesce("component_id", "key").alias("component_id")
    )


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """The rows with all their columns, without those that have a smaller key in their group."""
    groups = similar_groups(docs, key, text, size, percent)
    dropped = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(dropped, key, "left_anti").select(*docs.columns)
