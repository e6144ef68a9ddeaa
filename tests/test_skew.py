"""A film far larger than the rest: the fact is the same whether or not it is split over tasks.

The made-up catalogue gives one film dozens of directors, a large cast and
hundreds of copies of the same bridge rows, next to the ordinary random films.
"""

from __future__ import annotations

import re

import pytest

from reelstar.operators.joins import ROWS_PER_TASK, tasks_for
from reelstar.plans import audits, diagnostics, reports
from reelstar.plans import star as star_plan

from test_properties import as_inputs, brute_force_fact, random_catalogue


def with_hot_film(seed: int):
    data = random_catalogue(seed)
    hot = "m0"
    people = [f"p{i}" for i in range(25)]
    data["film_director"] += [(hot, p) for p in people[:20]] + [(hot, "p1")] * 200 + [(hot, None)]
    data["film_role"] += [(hot, p, c) for p in people for c in ("actor", "actress")] + [(hot, "p2", "actor")] * 300
    data["film_genre"] += [(hot, "Drama"), (hot, "Comedy")] + [(hot, "Drama")] * 200
    return data


def fact(spark, data, hot_rows, tasks=None):
    x = as_inputs(spark, data, partitions=4)
    genres = star_plan.dim_genre(x.film_genre)
    locations = star_plan.dim_location(x.film)
    return star_plan.fact_movies(
        x.film, x.film_director, x.film_role, x.film_genre, x.film_rating, genres, locations, hot_rows=hot_rows, tasks=tasks
    )


@pytest.mark.parametrize("hot_rows", [1, 10, 1_000_000])
def test_split_fact_matches_brute_force(spark, hot_rows):
    data = with_hot_film(6)
    df = fact(spark, data, hot_rows)
    rows = [tuple(r) for r in df.collect()]
    assert set(rows) == brute_force_fact(data)
    assert len(rows) == len(set(rows))
    assert df.columns == star_plan.FACT_MOVIES.column_names


def dealt_to(df) -> list[int]:
    """The numbers of tasks to which a plan deals rows by their values."""
    return [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", df._jdf.queryExecution().executedPlan().toString())]


def test_a_large_fact_takes_more_tasks(spark):
    data = with_hot_film(8)
    df = fact(spark, data, 10, tasks=23)
    assert 23 in dealt_to(df)
    assert {tuple(r) for r in df.collect()} == brute_force_fact(data)
    assert [tasks_for(n * ROWS_PER_TASK) for n in (1, 4, 600)] == [None, None, 600]


@pytest.mark.parametrize("count", [diagnostics.fact_fanout, audits.fact_key_audit])
def test_counts_over_a_large_fact_take_more_tasks(spark, count):
    df = fact(spark, with_hot_film(9), 10)
    assert 23 in dealt_to(count(df, 23))
    assert sorted(map(str, count(df, 23).collect())) == sorted(map(str, count(df).collect()))


def test_film_counts_of_many_people_take_more_tasks(spark):
    df = fact(spark, with_hot_film(9), 10)
    people = spark.createDataFrame([(f"p{i}", f"name {i % 7}") for i in range(25)], "person_id string, name string")
    count = reports.people_film_counts(df, people, 23)
    assert 23 in dealt_to(count)
    assert sorted(map(str, count.collect())) == sorted(map(str, reports.people_film_counts(df, people).collect()))


def test_hot_film_is_found_and_split(spark):
    data = with_hot_film(7)
    x = as_inputs(spark, data)
    people = x.film_role.select("movie_id", "name_id").toDF("movie_id", "person_id")
    hot = {r.movie_id: r._splits for r in star_plan.hot_films(people, 10).collect()}
    assert "m0" in hot and hot["m0"] > 1
    plan = fact(spark, data, 10)._jdf.queryExecution().executedPlan().toString()
    assert star_plan.SALT in plan
    assert "CartesianProduct" not in plan
