"""Quality classifier: a linear support-vector machine on Naive Bayes features.

A text is the set of its n-grams: pairs and triples of bytes, and runs of one
to three word shapes.  A word's shape says which kinds of characters it has
and whether it repeats the word before.  Each n-gram's indicator is scaled by
the logarithm of how much likelier it is in good texts than in bad ones, and
the vector is brought to length one.  On these vectors a hinge-loss model is
fitted by dual coordinate descent.  A logistic curve, fitted to margins of
rows left out in turn, makes scores of its margins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.words import split_words, text_slices

BUCKETS = 1 << 18
FIT_ROWS = 6000
FOLDS = 3
PENALTY = 1.0
EPOCHS = 12

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KINDS = [np.zeros(256, bool) for _ in range(5)]
_KINDS[0][65:91] = True
_KINDS[1][97:123] = True
_KINDS[2][48:58] = True
_KINDS[3][128:] = True
_KINDS[4][[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _bucket(codes: np.ndarray, salt: int) -> np.ndarray:
    return ((codes.astype(np.uint64) * np.uint64(8) + np.uint64(salt)) * _MULTIPLIER >> np.uint64(46)).astype(np.int64)


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature numbers of every text, below ``BUCKETS``."""
    words = split_words(texts)
    data = words.data.astype(np.int64)
    shapes = np.zeros(len(words.starts), np.int64)
    for kind, table in enumerate(_KINDS):
        seen = np.concatenate(([0], np.cumsum(table[words.data])))
        shapes |= np.minimum(seen[words.ends] - seen[words.starts], 3 if kind == 4 else 1) << kind
    hashes = words.hashes(fold_case=True)
    same = np.concatenate(([False], hashes[1:] == hashes[:-1]))[: len(shapes)]
    same[words.first[:-1][words.counts() > 0]] = False
    shapes |= same.astype(np.int64) << 7
    mark = np.zeros(BUCKETS, np.int64)
    for i in range(len(texts)):
        b, s = data[words.offsets[i] : words.offsets[i + 1]], shapes[words.first[i] : words.first[i + 1]]
        pairs, runs = b[:-1] << 8 | b[1:], s[:-1] << 8 | s[1:]
        found = np.concatenate(
            (
                _bucket(pairs, 0),
                _bucket(pairs[:-1] << 8 | b[2:], 1),
                _bucket(s, 2),
                _bucket(runs, 3),
                _bucket(runs[:-1] << 8 | s[2:], 4),
            )
        )
        order = np.arange(len(found))
        mark[found] = order
        yield found[mark[found] == order]


class Model(NamedTuple):
    """Score of a text: a logistic curve over the weights of its features."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        length = np.sqrt(np.square(self.ratios[features]).sum()) or 1.0
        return float(self.weights[features].sum() / length + self.bias)

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -30, 30))))


def _log_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much likelier each feature is in good rows, as a logarithm; each count plus one."""
    counts = np.ones((2, BUCKETS))
    for features, label in zip(rows, good):
        counts[int(label), features] += 1
    counts /= counts.sum(1, keepdims=True)
    return np.log(counts[1] / counts[0])


def _fit_hinge(rows: list[np.ndarray], good: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights, ratios and bias by dual coordinate descent; rarer labels weigh more."""
    ratios = _log_ratios(rows, good)
    values = [ratios[x] / (np.sqrt(np.square(ratios[x]).sum()) or 1.0) for x in rows]
    signs = np.where(good, 1.0, -1.0)
    share = good.mean()
    limits = PENALTY * np.where(good, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    dual, weights, bias = np.zeros(len(rows)), np.zeros(BUCKETS), 0.0
    random = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            x, v, y = rows[i], values[i], signs[i]
            slack = y * (weights[x] @ v + bias) - 1
            new = min(max(dual[i] - slack / 2, 0.0), limits[i])  # |x| = 1 and the bias adds 1
            if new != dual[i]:
                change = (new - dual[i]) * y
                weights[x] += change * v
                bias += change
                dual[i] = new
    return weights * ratios, ratios, bias


def _fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve, by Newton's method with a weak prior."""
    x = np.stack((margins, np.ones(len(margins))), 1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        gradient = x.T @ (p - good) + 0.01 * at
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
        at = at - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit_rows(rows: list[np.ndarray], labels: list[int]) -> Model:
    """Fit the model to feature sets and their labels, 1 for good and 0 for bad.

    With rows of one label only, every score is that label's share plus one
    over the number of rows plus two.
    """
    good = np.array(labels, bool)
    if not good.any() or good.all():
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0, float(np.log(share / (1 - share))))
    margins, fold = np.zeros(len(rows)), np.arange(len(rows)) % FOLDS
    for k in range(FOLDS):
        inside = np.flatnonzero(fold != k)
        part = Model(*_fit_hinge([rows[i] for i in inside], good[inside]), 1.0, 0.0)
        for i in np.flatnonzero(fold == k):
            margins[i] = part.margin(rows[i])
    return Model(*_fit_hinge(rows, good), *_fit_curve(margins, good))


def fit(docs: DataFrame, label: str = "quality", text: str = "text", rows: int = FIT_ROWS, key: str = "doc_id") -> Model:
    """Fit the model to about ``rows`` labelled rows at most, chosen by the hash of their key and text.

    So copies of a text are thinned like all rows.  Rows without a label are left out.  A null text counts as empty.
    """
    labelled = docs.select(docs[key].alias("key"), docs[text].alias("text"), docs[label].cast("int").alias("label"))
    labelled = labelled.where("label is not null")
    share = min(1.0, rows / max(labelled.count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64("key", "text"), F.lit(1 << 20)) < share * (1 << 20))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.astype(np.int32).tobytes() for x in text_features(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.binary())], ["label", "features"])

    found = sample.select("text", "label").mapInArrow(extract, "label int, features binary").collect()  # bounded by ``rows``
    found.sort(key=lambda r: (r.label, r.features))
    np.random.default_rng(0).shuffle(found)
    return fit_rows([np.frombuffer(r.features, np.int32) for r in found], [r.label for r in found])


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the ``score`` of every whole text, higher for better ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                scores = [shared.value.score(x) for x in text_features(batch["text"].slice(low, high - low))]
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(low, high - low), pa.array(scores, pa.float64())], ["key", "score"]
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(rate, f"key {kind}, score double").withColumnRenamed("key", key)
