"""Star tables as files, reruns compared row by row, deliveries without a column, and people who work together."""

from __future__ import annotations

import pytest

from reelstar import jobs
from reelstar.plans import reports, warehouse
from reelstar.schemas import DIM_MOVIE, STAR
from reelstar.sources import loading
from reelstar.sources.landing import new_null_token, read_landing, write_landing
from reelstar.sources.tables import read_inputs

EXCHANGE_ROOTS = ("sf0.001", "odd")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", EXCHANGE_ROOTS)
def test_exported_star_reads_back_unchanged(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exported = jobs.export_star_csv(spark, root)
    changes = warehouse.row_changes(jobs.star_rows(spark, root), exported).first()
    assert changes.first_rows == changes.second_rows > 0
    assert (changes.rows_lost, changes.rows_gained) == (0, 0)


def test_export_keeps_line_breaks_and_null_markers(spark, scratch):
    texts = ["a\rb", "a\r\nb", "a\nb", "\r", " x\t", "", None, "\\N", 'say "x", y\\', "\\", '"', "Zoë", "#x", "null"]
    values = [(f"m{i}", text, None, text, None) for i, text in enumerate(texts)]
    df = spark.createDataFrame(values, ", ".join(f"{c.name} {c.type}" for c in DIM_MOVIE.columns))
    token = new_null_token()
    write_landing(df, f"{scratch}/movies", token)
    back = loading.load_strict(read_landing(spark, f"{scratch}/movies", DIM_MOVIE, null_token=token), DIM_MOVIE)
    assert rows(back) == rows(df)


def test_second_refresh_changes_no_row(spark, data_dir):
    changes = jobs.star_rerun_check(spark, f"{data_dir}/sf0.001").collect()
    assert {r.table_name for r in changes} == set(STAR)
    assert all(r.first_rows == r.second_rows > 0 and r.rows_lost == r.rows_gained == 0 for r in changes)


def test_row_changes_count_copies_and_nulls(spark):
    before = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "k int, v string")
    after = spark.createDataFrame([(1, None), (1, None), (2, "y"), (3, "z")], "k int, v string")
    assert tuple(warehouse.row_changes(before, after).first()) == (4, 4, 2, 2)
    assert tuple(warehouse.row_changes(before.limit(0), before.limit(0)).first()) == (0, 0, 0, 0)


def test_a_column_that_a_delivery_lacks_takes_its_default(spark, data_dir):
    people = read_inputs(spark, f"{data_dir}/sf0.001").person
    loaded = jobs.load_delivery(spark, "person", people.drop("height"))
    expected = loading.load_tolerant(people.drop("height"), warehouse.INPUTS["person"].only(people.drop("height").columns))
    assert loaded.columns == people.columns
    assert {r.height for r in loaded.select("height").distinct().collect()} == {0}
    assert rows(loaded.drop("height")) == rows(expected)
    assert loaded.count() > jobs.load_person(spark, f"{data_dir}/sf0.001").count()


@pytest.mark.parametrize("hot_rows", [1, 100])
def test_director_cast_pairs(spark, hot_rows):
    film = spark.createDataFrame([("f1",), ("f1",), ("f2",), ("f3",)], "id string")
    director = spark.createDataFrame([("f1", "d"), ("f1", "d"), ("f1", "e"), ("f2", "d"), ("f3", None), ("gone", "d")], "movie_id string, name_id string")
    role = spark.createDataFrame(
        [("f1", "a", "actor"), ("f1", "a", "actress"), ("f1", "d", "actor"), ("f2", "a", None), ("f3", "a", "actor"), ("gone", "z", "actor"), ("f1", None, "actor")],
        "movie_id string, name_id string, category string",
    )
    rating = spark.createDataFrame([("f1", "8.0"), ("f1", "8.0"), ("f1", "5.0"), ("f2", None)], "movie_id string, avg_rating string")
    rating = rating.withColumn("avg_rating", rating.avg_rating.cast("decimal(3,1)"))
    got = reports.director_cast_pairs(film, director, role, rating, hot_rows)
    assert rows(got) == [("d", "a", 2, 6.5), ("e", "a", 1, 6.5), ("e", "d", 1, 6.5)]
