"""A written star changes in one step, and a later delivery brings it up to date."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.plans import star as star_plan
from reelstar.plans import updates, warehouse
from reelstar.schemas import INPUTS, STAR_ORDER
from reelstar.session import fresh_folder
from reelstar.sources.tables import read_inputs

from test_properties import as_inputs, random_catalogue
from test_skew import dealt_to


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def merged_folder(spark, root):
    """The inputs as a full delivery: ids of the second one replace those of the first, by plain SQL."""
    folder = fresh_folder(spark, "merged")
    good_people = jobs.load_delivery(spark, "person", read_inputs(spark, root, suffix="_update").person)
    for name, spec in INPUTS.items():
        key = spec.column_names[0]
        first, second = (spark.read.parquet(f"{root}/{name}{suffix}.parquet") for suffix in ("", "_update"))
        ids = {r[0] for r in (good_people if name == "person" else second).select(key).distinct().collect()}
        if name == "person":
            second = second.where(F.col(key).isin(list(ids)))
        first.where(~F.col(key).isin(list(ids))).unionByName(second).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def updated(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    database = f"updated_{request.param.replace('.', '')}"
    fact = rows(jobs.star_incremental_refresh(spark, root, database=database))
    return root, database, fact


def test_update_equals_a_full_refresh_and_can_be_repeated(spark, updated):
    root, database, fact = updated
    full = f"{database}_full"
    jobs.star_refresh(spark, merged_folder(spark, root), database=full)
    want, got = warehouse.star_tables(spark, full), warehouse.star_tables(spark, database)
    assert fact == rows(updates.with_names(want))
    for name in ("dim_time", "dim_movie", "dim_person"):
        assert rows(getattr(got, name)) == rows(getattr(want, name))
    assert rows(got.dim_genre.select("genre_name")) == rows(want.dim_genre.select("genre_name"))
    assert rows(got.dim_location.select("country")) == rows(want.dim_location.select("country"))

    before = {name: rows(table) for name, table in got.items()}
    jobs.star_update(spark, root, database)
    assert {name: rows(table) for name, table in warehouse.star_tables(spark, database).items()} == before
    assert {name: rows(spark.table(f"{database}.{name}")) for name in STAR_ORDER} == before


def test_known_members_keep_their_ids(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    jobs.star_refresh(spark, root, database="kept_ids")
    first = warehouse.star_tables(spark, "kept_ids")
    before = {r.genre_name: r.genre_id for r in first.dim_genre.collect()}, {r.country: r.location_id for r in first.dim_location.collect()}
    jobs.star_update(spark, root, "kept_ids")
    later = warehouse.star_tables(spark, "kept_ids")
    after = {r.genre_name: r.genre_id for r in later.dim_genre.collect()}, {r.country: r.location_id for r in later.dim_location.collect()}
    for old, new in zip(before, after):
        assert all(new[value] == old[value] for value in old.keys() & new.keys())
        assert len(set(new.values())) == len(new)
        assert all(new[value] > max(old.values()) for value in new.keys() - old.keys())


def test_only_touched_films_are_built_again(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    jobs.star_refresh(spark, root, database="touched_only")
    built = []
    build = updates.star_plan.fact_movies

    def watched(film, *others):
        built.append({r.id for r in film.select("id").distinct().collect()})
        return build(film, *others)

    monkeypatch.setattr(updates.star_plan, "fact_movies", watched)
    jobs.star_update(spark, root, "touched_only")
    delivery = read_inputs(spark, root, suffix="_update")
    named = {r.movie_id for r in updates.touched_films(delivery).collect()}
    assert built and built[0] <= named and len(built[0]) < delivery.film.count() + read_inputs(spark, root).film.count() / 2


def renamed_genres(spark, root):
    """The delivery with a genre under a made-up name that sorts before all others, so that generated ids move."""
    folder = fresh_folder(spark, "renamed")
    for name, table in read_inputs(spark, root).items():
        if name == "film_genre":
            table = table.withColumn("genre", F.when(F.col("genre") == "Crime", "AAA").otherwise(F.col("genre")))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_refresh_may_stop_anywhere_in_its_change_over(spark, data_dir, monkeypatch):
    root, database = f"{data_dir}/sf0.001", "stopped"
    versions, reports = [], []
    for source in (root, renamed_genres(spark, root)):
        jobs.star_refresh(spark, source, database=database)
        versions.append(warehouse.current_version(spark, database))
        reports.append(rows(jobs.top_genres(spark, None, database=database)))
    assert reports[0] != reports[1]
    change = warehouse.change_over
    for steps in range(7):
        warehouse.publish(spark, database, versions[0])
        changed = []

        def stop_after(*args):
            if len(changed) == steps:
                raise RuntimeError("stopped")
            changed.append(args)
            change(*args)

        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(warehouse, "change_over", stop_after)
            warehouse.publish(spark, database, versions[1])
        # The first step is the only one that counts.
        assert rows(jobs.top_genres(spark, None, database=database)) == reports[steps > 0]


def test_nothing_to_update(spark, data_dir, scratch):
    warehouse.create_namespace(spark, "never_written", scratch)
    with pytest.raises(ValueError):
        jobs.star_update(spark, f"{data_dir}/sf0.001", "never_written")


def shuffled(df, tasks):
    """In place of ``lookup_or_tasks``: what it gives for more ids than are broadcast."""
    return df, tasks


def test_an_update_of_many_films_takes_more_tasks(spark, monkeypatch):
    x = as_inputs(spark, random_catalogue(12))
    genres = x.film_genre.select(F.hash("genre").alias("genre_id"), F.col("genre").alias("genre_name")).distinct()
    locations = x.film.select(F.hash("country").alias("location_id"), "country").dropna().distinct()
    before = star_plan.fact_movies(x.film, x.film_director, x.film_role, x.film_genre, x.film_rating, genres, locations)
    films = x.film.where(F.hash("id") % 2 == 0).select(F.col("id").alias("movie_id")).distinct()
    monkeypatch.setattr(updates, "lookup_or_tasks", shuffled)
    fact = updates.update_fact(before, films, x, genres, locations, 23)
    assert 23 in dealt_to(fact) and rows(fact) == rows(before)


def test_people_of_a_large_written_star_take_more_tasks(spark, monkeypatch):
    warehouse.create_namespace(spark, "many_people", fresh_folder(spark, "many-people"))
    warehouse.declare_tables(spark, "many_people", STAR_ORDER)
    monkeypatch.setattr(jobs, "tasks_for", lambda n: 23)
    assert 23 in dealt_to(jobs.WrittenStar(spark, "many_people").rows_of_people)


def test_null_ids_of_a_delivery_replace_those_of_null(spark, monkeypatch):
    before = spark.createDataFrame([(None, "a"), ("x", "b"), ("y", "c")], "id string, value string")
    delivery = spark.createDataFrame([(None, "d"), ("y", "e")], "id string, value string")
    expected = rows(spark.createDataFrame([(None, "d"), ("x", "b"), ("y", "e")], before.schema))
    assert rows(updates.replace_ids(before, delivery, "id")) == expected
    monkeypatch.setattr(updates, "lookup_or_tasks", shuffled)
    many = updates.replace_ids(before, delivery, "id", 23)
    assert 23 in dealt_to(many) and rows(many) == expected
