"""Quality rules: text statistics and their robust multivariate outliers.

Each document gets counts of words, symbols, repeated lines and repeated
phrases.  Transformed to shares and logarithms they form a vector.  For every
language and source, a minimum-covariance-determinant estimate describes the
bulk of the vectors: starting from medians, mean and covariance are taken anew
over the ``CORE`` share of rows that lie nearest by the last estimate.  A
document too far from the bulk by its Mahalanobis distance is rejected.

Every group leans on the next wider one (a source on its language, a language on
the corpus), whose averages count as ``LEAN`` more rows of it.  So a group of a
few texts is judged much like its language, a large one by itself, and no verdict
jumps when a group passes some size.

The estimates are aggregations over all rows, partial before they are shuffled,
and are sent to the rows.  No group is gathered anywhere, so one source may hold
most of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelstar.llm.words import mix, range_hashes_of_bytes, split_words, text_slices, window_hashes
from reelstar.operators.joins import lookup
from reelstar.session import fresh_folder

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")

#: Shares of the vector vary by at least this much, so that a value that most rows share allows for others.
SPREAD = 0.05
CORE = 0.75
STEPS = 5
LIMIT = 8.0
LEAN = 100

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!\"'()+,-./:;=?@[\\]^_`{}~")] = True


def _distinct_mask(values: np.ndarray) -> np.ndarray:
    """True at the first place of each value."""
    first = np.zeros(len(values), bool)
    first[np.unique(values, return_index=True)[1]] = True
    return first


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text; a null text has zeros.

    ``n_dup_lines``: lines with a word that equal an earlier line of the text.
    ``n_repeat_words``: words in five-word windows found at least twice in the
    text, the first time included.
    """
    words = split_words(texts)
    data, ends = words.data, words.offsets

    def per_text(flags: np.ndarray, at: np.ndarray = ends) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[at])

    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate((ends[:-1][np.diff(ends) > 0], breaks + 1)))
    begins = begins[begins < len(data)]
    stops = np.concatenate((begins[1:], [len(data)]))[: len(begins)]
    stops = stops - (data[stops - 1] == 10) if len(begins) else stops
    filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, begins)
    begins, stops = begins[filled], stops[filled]
    text_of = np.searchsorted(ends, begins, "right").astype(np.uint64)
    repeated_line = ~_distinct_mask(mix(range_hashes_of_bytes(data, begins, stops) + text_of))
    first_line = np.searchsorted(begins, ends)

    windows, at = window_hashes(words.hashes(), words.first, 5)
    text_of = np.searchsorted(words.first, at, "right").astype(np.uint64)
    _, inverse, times = np.unique(mix(windows + text_of), return_inverse=True, return_counts=True)
    twice = at[times[inverse] > 1] if len(at) else at
    cover = np.bincount(twice, minlength=len(words.starts) + 5) - np.bincount(twice + 5, minlength=len(words.starts) + 5)
    covered = np.cumsum(cover)[: len(words.starts)] > 0

    letters = per_text((data & 0xC0) != 0x80)
    spaces = per_text((data == 32) | ((data > 8) & (data < 14)))
    return {
        "n_words": words.counts(),
        "word_chars": letters - spaces,
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": per_text(repeated_line, first_line),
        "n_repeat_words": per_text(covered, words.first),
        "n_lines": np.diff(first_line),
        "n_capitals": per_text(_CAPITAL[data]),
        "n_marks": per_text(_MARK[data]),
    }


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text", by: tuple[str, ...] = ()) -> DataFrame:
    """The key, the columns ``by`` and the ``COUNTS`` of every whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                some = batch.slice(low, high - low)
                counts = count_statistics(some["text"])
                kept = [some[c] for c in some.schema.names if c != "text"]
                names = [c for c in some.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], [*names, *COUNTS]
                )

    kept = {"key": key} | {f"by{i}": c for i, c in enumerate(by)}
    rows = docs.select(*(docs[c].alias(name) for name, c in kept.items()), docs[text].alias("text"))
    kinds = [f"{name} {docs.schema[c].dataType.simpleString()}" for name, c in kept.items()]
    counted = rows.mapInArrow(count, ", ".join([*kinds, *(f"{c} long" for c in COUNTS)]))
    return counted.withColumnsRenamed(kept)


def _vector() -> list[Column]:
    """Statistics that do not grow with the text; a text without words has zeros."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p(F.col("word_chars") / words),
        F.log1p(F.col("n_symbols") / words),
        F.log1p(F.col("n_marks") / words),
        F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        F.col("n_repeat_words") / words,
    ]


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of the columns x0, x1, ... by ``center`` and ``inverse``."""
    apart = [F.col(f"x{i}") - F.col("center")[i] for i in range(size)]
    terms = [
        apart[i] * apart[j] * F.col("inverse")[i * size + j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)
    ]
    return sum(terms[1:], terms[0])


def _inverted(groups: DataFrame, size: int) -> DataFrame:
    """Turn each group's means and mean products into ``center`` and ``inverse``."""

    @F.udf("array<double>")
    def invert(center, products):
        spread = np.reshape(products, (size, size)) - np.outer(center, center)
        return np.linalg.inv(spread + np.eye(size) * SPREAD**2).ravel().tolist()

    return groups.select("cell", "center", invert("center", "products").alias("inverse"))


def _in_each_cell(rows: DataFrame) -> GroupedData:
    """Group rows by every one of their ``cells``, so that each counts in its group and in all wider ones."""
    nested = rows.select("*", F.posexplode("cells").alias("depth", "cell"))
    return nested.withColumn("wider", F.get("cells", F.col("depth") - 1)).groupBy("depth", "cell", "wider")


def _leaning(groups: DataFrame, depth: int, values: list[str]) -> DataFrame:
    """Averages of the narrowest groups, each leaning on those of its wider group.

    ``groups`` has ``n`` rows behind each average; an average of no rows is null
    and leaves the wider group's.
    """
    out = groups.where(F.col("depth") == 0).select("cell", *(F.coalesce(v, F.lit(0.0)).alias(v) for v in values))
    for level in range(1, depth + 1):
        wide = out.withColumnsRenamed({"cell": "wider"} | {v: f"wider_{v}" for v in values})
        own = groups.where(F.col("depth") == level).join(wide, "wider")
        leaning = {v: (F.coalesce(v, F.lit(0.0)) * F.col("n") + F.col(f"wider_{v}") * LEAN) / (F.col("n") + LEAN) for v in values}
        out = own.select("cell", *(value.alias(v) for v, value in leaning.items()))
    return out


def robust_outliers(
    statistics: DataFrame, key: str = "doc_id", by: tuple[str, ...] = ("lang", "source"), failed: str | None = None
) -> DataFrame:
    """Add ``distance``, each row's Mahalanobis distance from the bulk of its group.

    Null values of ``by`` form groups of their own.  Rows where the column
    ``failed`` is true are measured but do not shape the estimates.
    """
    spark = statistics.sparkSession
    folder = fresh_folder(spark, "statistics")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vector = _vector()
    size = len(vector)
    names = [f"x{i}" for i in range(size)]
    products = {f"p{i}_{j}": F.col(names[i]) * F.col(names[j]) for i in range(size) for j in range(i, size)}
    center = F.array(*names).alias("center")
    cells = [F.to_json(F.array(*(F.col(c).cast("string") for c in by[:depth]))) for depth in range(1, len(by) + 1)]
    nested = {"cells": F.array(F.lit("all"), *cells), "shapes": ~F.col(failed) if failed else F.lit(True)}
    rows = written(statistics.withColumns(dict(zip(names, vector)) | nested), "rows")
    rows = rows.withColumn("cell", F.element_at("cells", -1))

    shaping = rows.select("cells", *(F.when(F.col("shapes"), F.col(x)).alias(x) for x in names))
    medians = _in_each_cell(shaping).agg(F.count("x0").alias("n"), *(F.percentile_approx(x, 0.5, 1000).alias(x) for x in names))
    spread = [F.col(a) * F.col(b) + (0.1**2 if a == b else 0.0) for a in names for b in names]
    groups = _leaning(written(medians, "medians"), len(by), names).select("cell", center, F.array(*spread).alias("products"))
    for step in range(STEPS + 1):
        estimates = lookup(written(_inverted(groups, size), f"step-{step}"))
        measured = rows.join(estimates, "cell").withColumn("square", _distance(size)).drop("center", "inverse")
        if step < STEPS:
            # Limits lean by their logarithms: a few far texts in a small group would lift a plain mean above themselves.
            squares = measured.select("cells", F.when(F.col("shapes"), F.col("square")).alias("square"))
            edge = F.log(F.greatest(F.percentile_approx("square", CORE, 1000), F.lit(1e-9)))
            edges = written(_in_each_cell(squares).agg(F.count("square").alias("n"), edge.alias("edge")), f"edges-{step}")
            limits = lookup(written(_leaning(edges, len(by), ["edge"]), f"limits-{step}"))
            near = F.col("shapes") & (F.col("square") <= F.exp("edge") * (1 + 1e-9))
            core = measured.join(limits, "cell").select("cells", *(F.when(near, F.col(x)).alias(x) for x in names))
            values = {x: F.col(x) for x in names} | products
            sums = core.groupBy("cells").agg(F.count("x0").alias("n"), *(F.sum(value).alias(v) for v, value in values.items()))
            means = [F.try_divide(F.sum(v), F.sum("n")).alias(v) for v in values]
            means = written(_in_each_cell(sums).agg(F.sum("n").alias("n"), *means), f"means-{step}")
            square = [F.col(f"p{min(i, j)}_{max(i, j)}") for i in range(size) for j in range(size)]
            groups = _leaning(means, len(by), list(values)).select("cell", center, F.array(*square).alias("products"))
    measured = measured.withColumn("distance", F.sqrt(F.greatest("square", F.lit(0.0))))
    return measured.drop("square", "cell", "cells", "shapes", *names)


def judge(statistics: DataFrame, key: str = "doc_id", by: tuple[str, ...] = ("lang", "source"), limit: float = LIMIT) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to the statistics.

    Texts with fewer than ten words, or with over a fifth of their words in
    repeated phrases, fail outright and do not shape the estimates.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = statistics.withColumn("base_failed", failed)
    return robust_outliers(rows, key, by, "base_failed").withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))
