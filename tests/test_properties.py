"""Properties of the star over small random catalogues, checked against a brute-force build.

The random inputs keep film and person ids unique but include the odd rows a
delivery can hold: repeated bridge rows, director rows without a person, NULL
genres and categories, films missing a bridge or a rating.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from reelstar import jobs
from reelstar.plans import reports
from reelstar.plans import star as star_plan
from reelstar.schemas import INPUTS
from reelstar.sources.tables import Inputs

GENRES = ["Drama", "Comedy", "Action", "Horror", "Sci-Fi", "drama", "Ação"]
COUNTRIES = ["USA", "UK", "India", "USA, UK", "France", None]
CATEGORIES = ["actor", "actress", "director", None]


def _nulls_last(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def ordered(df):
    return sorted((tuple(r) for r in df.collect()), key=_nulls_last)


def random_catalogue(seed: int):
    rnd = random.Random(seed)
    films = [f"m{i}" for i in range(40)]
    people = [f"p{i}" for i in range(25)]
    film = []
    for m in films:
        day = None if rnd.random() < 0.1 else dt.date(2000 + rnd.randrange(20), rnd.randrange(1, 13), rnd.randrange(1, 29))
        gross = rnd.choice([None, f"$ {rnd.randrange(1, 10**6)}", f"INR {rnd.randrange(100)}"])
        film.append((m, f"T{rnd.randrange(30)}", 2000, day, rnd.randrange(20, 200), rnd.choice(COUNTRIES), gross, "English", "Co"))
    person = [(p, f"N{rnd.randrange(15)}", rnd.choice([None, 170]), None, None) for p in people]
    director = []
    role = []
    genre = []
    rating = []
    for m in films:
        for _ in range(rnd.randrange(0, 3)):
            director.append((m, rnd.choice(people + [None])))
        for _ in range(rnd.randrange(0, 4)):
            role.append((m, rnd.choice(people), rnd.choice(CATEGORIES)))
        for _ in range(rnd.randrange(0, 3)):
            genre.append((m, rnd.choice(GENRES + [None])))
        if rnd.random() < 0.8:
            rating.append((m, Decimal(rnd.randrange(10, 100)) / 10, rnd.randrange(1000), rnd.randrange(1, 11)))
    # Repeat some bridge rows as a delivery might.
    director += director[:3]
    role += role[:3]
    genre += genre[:3]
    return {
        "film": film, "person": person, "film_director": director,
        "film_role": role, "film_genre": genre, "film_rating": rating,
    }


def as_inputs(spark, data, partitions=None) -> Inputs:
    frames = {}
    for name, spec in INPUTS.items():
        df = spark.createDataFrame(data[name], spec.schema)
        frames[name] = df.repartition(partitions) if partitions else df
    return Inputs(**frames)


def brute_force_fact(data):
    genre_ids = {g: i + 1 for i, g in enumerate(sorted({g for _, g in data["film_genre"] if g is not None}))}
    location_ids = {c: i + 1 for i, c in enumerate(sorted({f[5] for f in data["film"] if f[5] is not None}))}
    ratings = {r[0]: r[1:] for r in data["film_rating"]}
    out = set()
    for m, _, _, day, _, country, gross, _, _ in data["film"]:
        genres = {g for fm, g in data["film_genre"] if fm == m and g is not None}
        categories = {c for fm, _, c in data["film_role"] if fm == m}
        directors = [n for fm, n in data["film_director"] if fm == m]
        people = [(n, c) for n in directors if n is not None for c in categories]
        if any(n is None for n in directors):
            people += [(n, c) for fm, n, c in data["film_role"] if fm == m]
        time_id = day.year * 10000 + day.month * 100 + day.day if day else None
        rating = ratings.get(m, (None, None, None))
        for g in genres:
            for person, category in people:
                out.add((m, person, genre_ids[g], time_id, location_ids.get(country), category, *rating, gross))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fact_matches_brute_force(spark, seed):
    data = random_catalogue(seed)
    star = star_plan.build_star(as_inputs(spark, data))
    got = {tuple(r) for r in star.fact_movies.collect()}
    assert got == brute_force_fact(data)
    assert star.fact_movies.count() == len(got)


@pytest.mark.parametrize("seed", [4, 5])
def test_reports_ignore_partitioning(spark, seed):
    data = random_catalogue(seed)

    def figures(partitions, shuffle):
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle))
        try:
            s = star_plan.build_star(as_inputs(spark, data, partitions))
            return (
                ordered(reports.genre_figures(s.fact_movies, s.dim_genre)),
                ordered(reports.people_film_counts(s.fact_movies, s.dim_person)),
                [tuple(r) for r in reports.top_movies(s.fact_movies, s.dim_movie).collect()],
            )
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert figures(1, 1) == figures(7, 13)


def test_star_refresh_rerun_changes_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    database = "reelstar_rerun_test"
    first = ordered(jobs.star_refresh(spark, root, out=scratch, database=database))
    fact_first = ordered(spark.table(f"{database}.fact_movies"))
    second = ordered(jobs.star_refresh(spark, root, out=scratch, database=database))
    fact_second = ordered(spark.table(f"{database}.fact_movies"))
    assert first == second
    assert fact_first == fact_second
    assert not spark.catalog.tableExists(f"{database}.film_staging")
