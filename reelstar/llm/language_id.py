"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams, most
frequent first.  A document has such a list too.  Its out-of-place distance to
a language adds up, over the document's n-grams, how far each one stands from
its place in the profile, and the full length of the profile if it is missing
there.  The nearest language wins.

N-grams have one to three characters.  They are taken from lower-cased runs of
letters with a blank at either end, over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_SIZE = 400
FIT_CHARACTERS = 2_000_000

#: Texts in no known language share few n-grams with any profile and score lower.
LEAST_SCORE = 0.25

_CHUNK = 1 << 20
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Lower-case code point of every letter, and 32 for all other characters."""
    if not _letters:
        table = np.full(0x110000, 32, np.uint32)
        for code in range(0x110000):
            character = chr(code)
            if character.isalpha():
                lower = character.lower()
                table[code] = ord(lower) if len(lower) == 1 else code
        _letters.append(table)
    return _letters[0]


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as numbers, and how often each occurs."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letter_table()[codes]
    codes = np.concatenate(([32], codes, [32])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    found, counts = [], []
    for at in range(0, len(codes), _CHUNK):  # bounded sorts; n-grams reach into the next chunk
        some = codes[at : at + _CHUNK + 2]
        one = some[:_CHUNK]
        two = some[:-1][:_CHUNK] << np.uint64(21) | some[1:][:_CHUNK]
        three = two[: len(some) - 2] << np.uint64(21) | some[2:][:_CHUNK]
        two = two[(some[:-1][:_CHUNK] != 32) | (some[1:][:_CHUNK] != 32)]
        grams, n = np.unique(np.concatenate((one[one != 32], two, three)), return_counts=True)
        found.append(grams)
        counts.append(n)
    if len(found) == 1:
        return found[0], counts[0]
    grams, at = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; equal counts in the order of the n-grams."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    return grams[np.argsort(-counts, kind="stable")][:size]


class Profiles(NamedTuple):
    """Place of each n-gram in each language's profile; ``size`` where it is missing."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    size: int

    @classmethod
    def of(cls, ranked: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Profiles:
        languages = sorted(ranked)
        grams = np.unique(np.concatenate([ranked[x] for x in languages] or [np.zeros(0, np.uint64)]))
        places = np.full((len(grams) + 1, len(languages)), size, np.int64)
        for column, language in enumerate(languages):
            places[np.searchsorted(grams, ranked[language]), column] = np.arange(len(ranked[language]))
        return cls(languages, grams, places, size)

    def distances(self, text: str) -> np.ndarray | None:
        """Mean distance to each language over the text's n-grams, from 0 to 1; None without letters."""
        ranked = most_frequent(*count_ngrams(text), self.size)
        if not len(ranked) or not self.languages:
            return None
        at = np.searchsorted(self.grams, ranked)
        at[at == len(self.grams)] = 0
        at[self.grams[at] != ranked] = len(self.grams)
        places = self.places[at]
        apart = np.where(places == self.size, self.size, np.abs(places - np.arange(len(ranked))[:, None]))
        return apart.mean(0) / self.size


def fit_profiles(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    size: int = PROFILE_SIZE,
    characters: int = FIT_CHARACTERS,
    key: str = "doc_id",
) -> Profiles:
    """Profiles of all languages that label a row with text.

    At most about ``characters`` characters of each language are read, from
    rows chosen by the hash of their key and text, so the sample is spread over
    the whole input, copies included, and does not depend on its order.  Rows without a label or a
    text are left out.
    """
    rows = docs.select(docs[key].alias("key"), docs[lang].alias("lang"), docs[text].alias("text"))
    rows = rows.where("lang is not null and text is not null")
    totals = rows.groupBy("lang").agg(F.sum(F.length("text")).alias("total")).collect()  # one row a language
    share = {r.lang: min(1.0, characters / max(r.total, 1)) for r in totals}
    if not share:
        return Profiles.of({}, size)
    shares = docs.sparkSession.createDataFrame(list(share.items()), "lang string, share double")
    place = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 20))
    sample = rows.join(F.broadcast(shares), "lang").where(place < F.col("share") * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, document in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                grams, counts = count_ngrams(document)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"],
                )

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    best = (
        counted.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct(-F.col("n"), "gram"))), 1, size).alias("best"))
    )
    return Profiles.of({r.lang: np.array([x.gram for x in r.best], np.uint64) for r in best.collect()}, size)


def identify(docs: DataFrame, profiles: Profiles, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The nearest language of every whole text.

    Columns: the key; ``lang_pred``; ``score``, one minus the distance to that
    language, from 0 to 1; ``margin``, how much farther the next language is.
    A text that is null or has no letter is ``und`` with score and margin 0.
    Of equally near languages the first in alphabetical order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        for batch in batches:
            found = []
            for document in batch["text"]:
                far = shared.value.distances(document.as_py() or "")
                if far is None:
                    found.append((UNDETERMINED, 0.0, 0.0))
                    continue
                best, *others = np.sort(far)[:2]
                found.append((languages[int(far.argmin())], float(1 - best), float(others[0] - best) if others else 1.0))
            names, scores, margins = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(margins, pa.float64())],
                ["key", "lang_pred", "score", "margin"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {kind}, lang_pred string, score double, margin double"
    return rows.mapInArrow(predict, schema).withColumnRenamed("key", key)


def drop_unidentified(docs: DataFrame, profiles: Profiles, text: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """The rows with all their columns whose text resembles a known language.

    Rows go if their text is null, has no letter, or scores under ``least``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = [shared.value.distances(document.as_py() or "") for document in batch.column(place)]
            yield batch.filter(pa.array([x is not None and 1 - x.min() >= least for x in far], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
