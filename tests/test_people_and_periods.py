"""Ranks, histories, busiest periods, likely misspellings and keys against plain Python over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np

from reelstar.operators import smallest_keys
from reelstar.plans import diagnostics, history, reports, summaries
from reelstar.schemas import PERSON


def test_history_gives_back_every_state(spark, scratch):
    rng = random.Random(2)
    deliveries, states, now = [], [], set()
    for _ in range(4):
        rows = [(f"nm{rng.randrange(12)}", rng.choice(["A", "B", None]), rng.choice([None, 0, 180]), None, None) for _ in range(9)]
        deliveries.append(spark.createDataFrame(rows + rows[:2], PERSON.schema))
        now = {r for r in now if r[0] not in {x[0] for x in rows}} | {(i, n, h or 0, b, k) for i, n, h, b, k in rows}
        states.append(now)
    written = history.write_history(spark, deliveries, scratch)
    for number, state in enumerate(states, 1):
        got = [tuple(r) for r in history.people_after(written, number).collect()]
        assert len(got) == len(state) and set(got) == state
    again = history.apply_delivery(written, deliveries[-1], 4)
    assert sorted(map(str, again.collect())) == sorted(map(str, written.collect()))


def test_busiest_period_of_each_company(spark):
    rng = random.Random(3)
    start = dt.date(1999, 6, 1)
    rows = [(f"t{rng.randrange(25)}", rng.choice("ABC"), start + dt.timedelta(rng.choice([0, 364, 365, rng.randrange(1500)]))) for _ in range(120)]
    odd = [("t1", None, start), ("t1", "D", None), ("t1", "a ", start), ("t1", "a ", start)]
    film = spark.createDataFrame(rows + odd, "id string, production_company string, date_published date")
    want = {"a ": (1, start, start)}
    for company in "ABC":
        of = [(d, i) for i, c, d in rows if c == company]
        periods = [(len({i for d, i in of if 0 <= (d - s).days < 365}), s) for s in {d for d, _ in of}]
        films, first = max(periods, key=lambda p: (p[0], -p[1].toordinal()))
        want[company] = films, first, max(d for d, _ in of if 0 <= (d - first).days < 365)
    assert {r[0]: tuple(r)[1:] for r in reports.busiest_periods(film).collect()} == want


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_names_one_edit_apart(spark):
    rng = random.Random(4)
    names = sorted({"".join(rng.choices("aab é😀", k=rng.randrange(7))) for _ in range(150)})
    people = [(f"nm{i}", name) for i, name in enumerate(names)] + [("nm0", names[0]), ("x", names[5]), ("y", None)]
    got = [tuple(r) for r in diagnostics.name_typos(spark.createDataFrame(people, "person_id string, name string")).collect()]
    count = {name: len({i for i, n in people if n == name}) for name in names}
    want = {(a, b, count[a], count[b]) for a in names for b in names if a < b and one_edit(a, b)}
    assert len(got) == len(set(got)) and set(got) == want


def test_the_index_of_names_is_never_broadcast(spark):
    """It is far larger than the names, which alone would pass the limit."""
    people = spark.range(50).selectExpr("string(id) AS person_id", "concat('name ', id) AS name")
    typos = diagnostics.name_typos(people)
    typos.collect()
    assert "Broadcast" not in typos._jdf.queryExecution().executedPlan().toString()


def test_smallest_keys_match_an_exhaustive_search(spark):
    rng = random.Random(5)
    columns = ["a", "b", "c", "d", "e"]
    schema = ", ".join(f"{c} string" for c in columns)
    for spread in (3, 6):
        rows = {tuple(rng.choice([None, *map(str, range(spread))]) for _ in columns) for _ in range(25)}
        unique = [set(s) for n in range(1, 6) for s in combinations(range(5), n) if len({tuple(r[i] for i in s) for r in rows}) == len(rows)]
        want = {tuple(columns[i] for i in sorted(s)) for s in unique if not any(t < s for t in unique)}
        assert set(smallest_keys(spark.createDataFrame([*rows, *rows], schema))) == want
    assert smallest_keys(spark.createDataFrame([("x",) * 5] * 2, schema)) == [(c,) for c in columns]
    assert smallest_keys(spark.createDataFrame([], schema)) == []


def test_a_key_of_many_columns(spark):
    """Of the million column sets only the whole one is a key; far fewer are tried."""
    columns = [f"c{i}" for i in range(20)]
    rows = [tuple(-1 if i == place else i for place in range(20)) for i in range(20)] + [(i,) * 20 for i in range(20)]
    assert smallest_keys(spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))) == [tuple(columns)]


def test_changed_figures(spark):
    schema = "report string, group_values array<string>, measure string, value double"
    before = [("r", ["a", None], "total", 1.0), ("r", ["b"], "average_x", 1.0), ("r", ["c"], "total", None), ("r", ["d"], "total", 2.0), ("r", ["g"], "total", 3.0)]
    after = [("r", ["a", None], "total", 1.0), ("r", ["b"], "average_x", 1.0 + 1e-15), ("r", ["c"], "total", 0.0), ("r", ["e"], "total", None), ("r", ["g"], "total", 4.0)]
    got = reports.figure_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert {(r.group_values[0], r.change, r.old_value, r.new_value) for r in got} == {
        ("c", "changed", None, 0.0), ("d", "removed", 2.0, None), ("e", "added", None, None), ("g", "changed", 3.0, 4.0),
    }


def test_quantiles_from_monthly_summaries(spark):
    rng = random.Random(6)
    days = {f"t{i}": dt.date(rng.choice([2000, 2001]), rng.randrange(1, 13), 5) for i in range(4000)}
    film = spark.createDataFrame([*days.items(), ("t0", days["t0"]), ("t9999", None)], "id string, date_published date")
    genre = spark.createDataFrame([(i, g) for i in days for g in ("A", "B", None)[: rng.randrange(1, 4)]], "movie_id string, genre string")
    votes = {i: int(rng.paretovariate(1) * 10) for i in days}
    rating = spark.createDataFrame([(i, 5.0, v) for i, v in votes.items()] * 2 + [("t9999", 1.0, 1)], "movie_id string, avg_rating double, total_votes int")
    stored = summaries.monthly_summaries(film, genre, rating)
    got = {(r.genre, r.year, r.measure): r for r in summaries.rating_quantiles(stored).collect()}
    of_genre = {g: {r.movie_id for r in genre.where(f"genre = '{g}'").collect()} for g in "AB"}
    assert len(got) == 12
    for (g, year, measure), row in got.items():
        values = np.array([votes[i] if measure == "votes" else 5.0 for i in of_genre[g] if year in (None, days[i].year)])
        assert row["items"] == len(values)
        for name, q in summaries.QUANTILES.items():
            assert (values < row[name]).mean() <= q + 0.01 and (values <= row[name]).mean() >= q - 0.01
