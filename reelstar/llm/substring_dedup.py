"""Removal of passages that occur earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document.  Each word covered
by a window whose words also start earlier, in a document with a smaller key
or earlier in the same one, is removed.

A suffix automaton of everything earlier would have to hold the corpus.  The
windows are compared by their hashes instead, in three passes over the texts:

1. Each window has an anchor, its smallest hash of ``ANCHOR`` words.  Equal
   windows have equal anchors, and neighbouring windows mostly share theirs,
   so a filter of fixed size learns from few values which may be repeated.
2. Windows with such an anchor meet at the anchor and are compared.  A task
   answers for the windows that it has seen before and sends only the first of
   each kind, so a passage that a third of all documents share arrives once
   from each task.  A phrase that many texts have among other words is the
   anchor of as many different windows.  Those meet at their own hashes.
3. The found spans go back to their documents and are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.repeat_filter import repeat_filter
from reelstar.llm.words import Words, mix, split_words, text_slices, window_hashes

WINDOW = 20
ANCHOR = 8

#: Windows whose anchor may occur this often meet at their own hash instead.
FREQUENT = 64

#: A task compares this many candidate windows at a time.
HELD_WINDOWS = 1 << 22


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbours."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = np.minimum(out[:-step], out[step:])
        width += step
    return out


_PLACE_BITS = np.uint64(24)


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, anchor and first word of every window.

    An anchor's low bits tell its place, so that the same words further on
    count as another one; its high bits tell the words.
    """
    hashes = words.hashes()
    windows, at = window_hashes(hashes, words.first, size)
    if not len(at):
        return windows, windows, at
    short = min(ANCHOR, size)
    grams = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    found, place = window_hashes(hashes, words.first, short)
    places = place.astype(np.uint64) & np.uint64((1 << 24) - 1)
    grams[place] = found >> _PLACE_BITS << _PLACE_BITS | places
    return windows, _sliding_minimum(grams, size - short + 1)[at], at


def _anchor_values(anchors: np.ndarray) -> np.ndarray:
    """The same number for anchors of the same words."""
    return mix(anchors >> _PLACE_BITS)


def _anchors(size: int):
    """Draws the anchors of whole texts, each place once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                _, anchors, at = _windows(split_words(batch["text"].slice(low, high - low)), size)
                if len(at):
                    yield _anchor_values(anchors[np.concatenate(([True], anchors[1:] != anchors[:-1]))])

    return find


def _stretches(rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of neighbouring places in one row."""
    new = np.ones(len(places), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (places[1:] != places[:-1] + 1)
    first = np.flatnonzero(new)
    return first, np.concatenate((first[1:], [len(places)]))[: len(first)] - 1


_ENTRY_SCHEMA = "anchor long, key long, place int, span int, windows binary"


def _entries(anchors, keys, places, spans, windows: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array(anchors, pa.int64()), pa.array(keys), pa.array(places.astype(np.int32)), pa.array(spans.astype(np.int32))]
    return pa.RecordBatch.from_arrays([*columns, pa.array(windows, pa.binary())], ["anchor", "key", "place", "span", "windows"])


def _local_entries(anchors, windows, keys, places, size: int) -> Iterator[pa.RecordBatch]:
    """What one task knows of its candidate windows, given in the order of its texts.

    Neighbouring windows that are the first of their kind here become one entry
    with their hashes.  Others are repeats already: their entries have a span
    of words and no hashes, and are dealt by document.
    """
    order = np.lexsort((places, keys, windows))
    first = np.ones(len(windows), bool)
    first[order[1:]] = windows[order[1:]] != windows[order[:-1]]
    for at in (np.flatnonzero(first), np.flatnonzero(~first)):
        owner = anchors[at] if first[at].any() else keys[at]
        lows, highs = _stretches(owner if first[at].any() else keys[at], places[at])
        for low in range(0, len(lows), 1 << 14):
            some, last = at[lows[low : low + (1 << 14)]], at[highs[low : low + (1 << 14)]]
            if first[at[0]]:
                ends = zip(lows[low : low + (1 << 14)].tolist(), highs[low : low + (1 << 14)].tolist())
                packed = [windows[at[i : j + 1]].tobytes() for i, j in ends]
                yield _entries(_anchor_values(anchors[some]).view(np.int64), keys[some], places[some], np.zeros(len(some)), packed)
            else:
                yield _entries(keys[some], keys[some], places[some], places[last] - places[some] + size, [b""] * len(some))


def _resolve(size: int):
    """Spans of repeated words from entries sorted by anchor, key and place.

    In that order the first window of its kind is the earliest.  Only the
    windows of the anchor at hand are remembered from one batch to the next.
    """

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen = None, np.zeros(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors, keys, places, spans = (batch.column(i).to_numpy() for i in range(4))
            counts = np.asarray(pa.compute.binary_length(batch["windows"])) // 8
            windows = np.frombuffer(b"".join(batch["windows"].to_pylist()), np.uint64)
            row = np.repeat(np.arange(len(keys)), counts)
            place = places[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            later = np.ones(len(windows), bool)
            later[np.unique(windows, return_index=True)[1]] = False
            if anchors[0] == anchor:
                later |= np.isin(windows, seen)
            else:
                seen = seen[:0]
            last = windows[anchors[row] == anchors[-1]]
            seen = np.unique(np.concatenate((seen, last))) if anchors[-1] == anchor else np.unique(last)
            anchor = anchors[-1]
            low, high = _stretches(row[later], place[later])
            known = spans > 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((keys[known], keys[row[later][low]]))),
                    pa.array(np.concatenate((places[known], place[later][low])).astype(np.int32)),
                    pa.array(np.concatenate(((places + spans)[known], place[later][high] + size)).astype(np.int32)),
                ],
                ["key", "first", "end"],
            )

    return resolve


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """Words of each document that a window repeated from earlier covers.

    Columns: the key and ``spans``, an array of first words and word ends in
    turn, which may overlap.  Documents without such words are left out.  Keys
    are whole numbers; a null key counts as -2**63.  Rows that share a key are
    read as one document's, in any order.
    """
    rows = docs.select(F.coalesce(docs[key].cast("long"), F.lit(-(1 << 63))).alias("key"), docs[text].alias("text"))
    filled = repeat_filter(rows.select("text"), _anchors(size), levels=(2, FREQUENT))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        count = 0
        for batch in batches:
            keys = batch["key"].to_numpy()
            for low, high in text_slices(batch["text"]):
                words = split_words(batch["text"].slice(low, high - low))
                windows, anchors, at = _windows(words, size)
                keep = filled.may_repeat(_anchor_values(anchors))
                anchors, windows, at = anchors[keep], windows[keep], at[keep]
                anchors = np.where(filled.may_repeat(_anchor_values(anchors), 1), windows, anchors)
                text_of = np.searchsorted(words.first, at, "right") - 1
                held.append((anchors, windows, keys[low:high][text_of], at - words.first[text_of]))
                count += len(at)
                if count >= HELD_WINDOWS:
                    yield from _local_entries(*map(np.concatenate, zip(*held)), size)
                    held, count = [], 0
        if count:
            yield from _local_entries(*map(np.concatenate, zip(*held)), size)

    found = (
        rows.mapInArrow(compare, _ENTRY_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "key", "place")
        .mapInArrow(_resolve(size), "key long, first int, end int")
    )
    spans = found.groupBy("key").agg(F.flatten(F.collect_list(F.array("first", "end"))).alias("spans"))  # one document's
    return spans.select(F.nullif("key", F.lit(-(1 << 63))).alias(key), "spans")


def cut_words(words: Words, row: int, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends, in bytes, of the words of a text that no span covers."""
    starts, ends = words.starts[words.first[row] : words.first[row + 1]], words.ends[words.first[row] : words.first[row + 1]]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, spans[::2], 1)
    np.add.at(cover, np.minimum(spans[1::2], len(starts)), -1)
    keep = np.cumsum(cover)[:-1] == 0
    return starts[keep], ends[keep]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """The rows with ``text`` reduced to the words that stay, and two new columns.

    ``repeat_words`` counts the words of the input text, ``repeat_removed``
    those cut out.  A text that loses nothing stays as it is, white space
    included; the words left of others are joined by one space.  A null text
    stays null.  Other columns of the rows are kept.
    """
    spans = repeated_spans(docs, key, text, size)
    names = [f"c{i}" for i in range(len(docs.columns))]
    of = dict(zip(docs.columns, names))
    rows = docs.toDF(*names).join(spans.toDF("span_key", "spans"), F.col(of[key]).cast("long").eqNullSafe(F.col("span_key")), "left")
    rows = rows.drop("span_key")
    body = of[text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch[body]):
                some = batch.slice(low, high - low)
                words = split_words(some[body])
                raw = words.data.tobytes()
                texts, removed = some[body].to_pylist(), np.zeros(some.num_rows, np.int64)
                for row, found in enumerate(some["spans"]):
                    if found.is_valid:
                        starts, ends = cut_words(words, row, found.values.to_numpy())
                        removed[row] = words.first[row + 1] - words.first[row] - len(starts)
                        texts[row] = b" ".join([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]).decode()
                columns = [pa.array(texts, pa.string()) if name == body else some[name] for name in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(words.counts().astype(np.int64)), pa.array(removed)], [*names, "n", "removed"]
                )

    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, docs.schema))
    cleaned = rows.mapInArrow(cut, f"{schema}, n long, removed long")
    return cleaned.toDF(*docs.columns, "repeat_words", "repeat_removed")
