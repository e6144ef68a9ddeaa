"""Deduplication and language operators against brute-force versions over small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelstar.llm import components, exact_dedup, language_id, ngram_join, substring_dedup
from reelstar.llm.repeat_filter import RepeatFilter
from reelstar.llm.words import split_words, window_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, kept string"
ODD_TEXTS = [None, "", "   \n\t", "one", "é\x0bß \x85x", "a a a a a a a a a a a a", "x" * 5000]


def texts(seed: int, count: int, vocabulary: int = 30, longest: int = 60) -> list[str | None]:
    """Random texts over few words, with copies, near copies and odd ones."""
    rng = random.Random(seed)
    made: list[str | None] = [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(longest))) for _ in range(count)]
    for _ in range(count):
        words = (rng.choice(made) or "").split()
        for _ in range(rng.randrange(3)):
            if words:
                words[rng.randrange(len(words))] = f"n{rng.randrange(9)}"
        made.append(" ".join(words))
    return made + ODD_TEXTS


def frame(spark, values, partitions=3):
    """Documents with a column that shares its name with a result column."""
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(values)], DOCS).repartition(partitions)


def test_words_and_windows_follow_the_pattern():
    values = texts(1, 20) + ["A  b\nc", " lead", "trail "]
    words = split_words(pa.array(values))
    raw = words.data.tobytes()
    for i, text in enumerate(values):
        spans = range(words.first[i], words.first[i + 1])
        assert [raw[words.starts[w] : words.ends[w]].decode() for w in spans] == WORD.findall(text or "")
    hashes, at = window_hashes(words.hashes(), words.first, 3)
    found: dict[int, set] = {}
    for h, start in zip(hashes.tolist(), at.tolist()):
        found.setdefault(h, set()).add(tuple(raw[words.starts[w] : words.ends[w]] for w in range(start, start + 3)))
    assert all(len(x) == 1 for x in found.values())
    assert len(found) == len(set().union(*found.values()))


def test_copy_groups_keep_the_largest_key(spark):
    values = texts(2, 40)
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(values):
        groups.setdefault(text or "", []).append(i)
    got = {r.doc_id: r for r in exact_dedup.copy_groups(frame(spark, values)).collect()}
    assert len(got) == len(values)
    for text, ids in groups.items():
        for i in ids:
            sha = hashlib.sha256(text.encode()).hexdigest()
            assert tuple(got[i]) == (i, max(ids), len(ids), i == max(ids), sha)
    kept = exact_dedup.drop_copies(frame(spark, values))
    assert kept.columns == ["doc_id", "text", "kept"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_rows_find_their_group_whether_few_or_many_or_hot(spark):
    rows = spark.createDataFrame([(i, f"t{i % 7 if i % 2 else 0}") for i in range(90)], "key long, sha string")
    groups = rows.groupBy("sha").agg(F.count(F.lit(1)).alias("group_size"))
    want = sorted(map(tuple, rows.join(groups, "sha").collect()))
    for most, hot in ((100, 100), (2, 20), (0, 20), (2, 1000)):
        assert sorted(map(tuple, exact_dedup._with_group(rows, groups, most, hot).collect())) == want


def test_copies_of_whole_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "a", None)] * 3 + [(None, "a", None), (None, None, "b")], DOCS)
    assert sorted(map(tuple, exact_dedup.drop_copies(rows).collect()), key=str) == [(1, "a", None), (None, None, "b")]


def removed_words(values: list[str | None], size: int) -> list[str]:
    seen, left = set(), []
    for text in values:
        words = WORD.findall(text or "")
        cover = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                cover[i : i + size] = [True] * size
            seen.add(window)
        left.append(" ".join(w for w, c in zip(words, cover) if not c))
    return left


@pytest.mark.parametrize("size, frequent, held", [(1, 64, 1 << 22), (5, 64, 1 << 22), (20, 64, 1 << 22), (5, 3, 50), (20, 2, 1)])
def test_passages_that_occur_earlier_are_cut(spark, monkeypatch, size, frequent, held):
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    monkeypatch.setattr(substring_dedup, "HELD_WINDOWS", held)
    values = texts(3, 40, vocabulary=200, longest=90)
    cleaned = substring_dedup.remove_repeats(frame(spark, values), size=size)
    assert cleaned.columns == ["doc_id", "text", "kept", "repeat_words", "repeat_removed"]
    expected = removed_words(values, size)
    for row in cleaned.collect():
        before = WORD.findall(values[row.doc_id] or "")
        assert " ".join(WORD.findall(row.text or "")) == expected[row.doc_id]
        assert (row.repeat_words, row.repeat_removed) == (len(before), len(before) - len(expected[row.doc_id].split(" ") if expected[row.doc_id] else []))
        if not row.repeat_removed:
            assert row.text == values[row.doc_id]


def shingles(text: str | None, size: int) -> set:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def linked_groups(values: list[str | None], size: int, percent: int) -> list[int]:
    sets = [shingles(t, size) for t in values]
    group = list(range(len(values)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_groups_match_all_pairs(spark, size, percent):
    values = texts(4, 70, vocabulary=40) + ["W1 w2 w3", "w1 W2 w3"]
    got = {r.doc_id: r for r in ngram_join.similar_groups(frame(spark, values), size=size, percent=percent).collect()}
    assert [got[i].component_id for i in range(len(values))] == linked_groups(values, size, percent)
    assert [got[i].n_ngrams for i in range(len(values))] == [len(shingles(t, size)) for t in values]


def test_a_chain_of_many_near_copies_is_one_group(spark):
    words = [f"w{i}" for i in range(100)]
    values = [" ".join([f"n{i}" for i in range(k)] + words[k:]) for k in range(60)]
    got = ngram_join.similar_groups(frame(spark, values)).collect()
    assert {r.component_id for r in got} == set(linked_groups(values, 5, 80)) == {0}
    assert [r.doc_id for r in ngram_join.drop_similar(frame(spark, values)).collect()] == [0]


def test_texts_of_shared_sentences_write_few_pairs(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    sentences = [" ".join(f"s{i}w{j}" for j in range(12)) for i in range(120)]
    values = [" ".join(rng.sample(sentences, 15)) for _ in range(400)]
    values += [v + " more" for v in values[:5]]
    monkeypatch.setattr(ngram_join, "fresh_folder", lambda spark, purpose: str(tmp_path / "similar"))
    got = ngram_join.similar_groups(frame(spark, values)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(linked_groups(values, 5, 80)))
    assert spark.read.parquet(str(tmp_path / "similar" / "pairs")).where(f"step = {ngram_join.ROUNDS}").count() < 100


def test_a_full_filter_keeps_only_sets_that_may_be_similar(spark, tmp_path, monkeypatch):
    values = [" ".join(f"t{i}w{j}" for j in range(40)) for i in range(60)]
    values += [v + " more" for v in values[:5]]
    real = ngram_join.repeat_filter

    def full(rows, draw, probes=2, levels=(2,)):
        made = real(rows, draw, probes, levels)
        return made if levels == (1,) else RepeatFilter(spark, np.full(made.shape, 255, np.uint8), probes)

    monkeypatch.setattr(ngram_join, "repeat_filter", full)
    monkeypatch.setattr(ngram_join, "fresh_folder", lambda spark, purpose: str(tmp_path / "similar"))
    got = ngram_join.similar_groups(frame(spark, values)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(linked_groups(values, 5, 80)))
    assert spark.read.parquet(str(tmp_path / "similar" / "sets")).count() == 10


def test_components_of_a_random_graph(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(1000, 1060)]
    least = {x: x for pair in links for x in pair}
    for _ in range(70):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: c for n, c in least.items() if any(n in p and p[0] != p[1] for p in links)}


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_dedup.copy_groups(empty).count() == 0
    assert exact_dedup.drop_copies(empty).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert ngram_join.similar_groups(empty).count() == 0
    assert language_id.identify(empty, language_id.fit_profiles(empty, lang="kept")).count() == 0


def language_rows() -> list[tuple[int, str | None, str | None]]:
    """Made-up texts of two invented languages."""
    rng = random.Random(6)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["strå", "gnö", "pli", "wek"]}
    rows = []
    for i in range(200):
        lang = rng.choice(["aa", "bb"])
        rows.append((i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randrange(5, 50))), lang))
    return rows + [(200, None, "aa"), (201, "123 !?", None), (202, "", None), (203, "Kalo", None)]


def test_language_of_held_out_texts(spark):
    rows = language_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.fit_profiles(docs.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in language_id.identify(docs, profiles).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:200])
    assert [got[i].lang_pred for i in (200, 201, 202, 203)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = language_id.drop_unidentified(docs, profiles)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(200), 203}


def test_profiles_sample_every_common_text(spark):
    letters = "abcdefghijklmnopqrst"
    rows = [(i, letters[i % 20] * 5, "aa") for i in range(1000)]
    profiles = language_id.fit_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"), characters=2500)
    assert {ord(x) for x in letters} <= set(profiles.grams.tolist())


def test_long_texts_count_all_their_ngrams(monkeypatch):
    text = "Abc déf " * 50
    whole = language_id.count_ngrams(text)
    monkeypatch.setattr(language_id, "_CHUNK", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, language_id.count_ngrams(text)))
