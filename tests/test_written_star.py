"""The written star and its loads: nothing is lost on failure, and reports read it without a rebuild."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reelstar import jobs
from reelstar.functions import parse_money, text_to_type
from reelstar.plans import audits, warehouse
from reelstar.schemas import DIM_PERSON, FILM, INPUTS, PERSON, STAR
from reelstar.sources import loading
from reelstar.sources.landing import new_null_token, read_landing, write_landing
from reelstar.sources.loading import LoadError
from reelstar.sources.tables import read_inputs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

LONG_TITLE = "x" * 201


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def bad_root(spark, root, tmp_path_factory):
    """The inputs with one made-up film whose title is too long."""
    folder = tmp_path_factory.mktemp("bad")
    for name, rows in read_inputs(spark, root).items():
        if name == "film":
            rows = rows.unionByName(rows.limit(1).withColumn("title", F.lit(LONG_TITLE)))
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def star(spark, root):
    jobs.star_refresh(spark, root, database="written_star")
    return "written_star"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job", ["dim_movie", "fact_movies", "top_movies", "gross_parse"])
def test_a_value_that_fails_its_load_fails_every_job(spark, bad_root, job):
    with pytest.raises(LoadError):
        getattr(jobs, job)(spark, bad_root).collect()


def test_failed_load_keeps_the_earlier_rows(spark, root, bad_root, scratch):
    warehouse.create_namespace(spark, "kept_load", scratch)
    warehouse.declare_tables(spark, "kept_load", ("film_staging",))
    before = rows(warehouse.load_input(spark, "kept_load", "film", read_inputs(spark, root).film))
    with pytest.raises(PySparkException):
        warehouse.load_input(spark, "kept_load", "film", read_inputs(spark, bad_root).film)
    assert before and rows(spark.table("kept_load.film_staging")) == before


@pytest.mark.parametrize("report", ["top_movies", "top_genres", "country_markets", "releases_by_month", "director_genre_films", "decade_ratings"])
def test_reports_read_the_written_star(spark, root, star, report):
    assert not any(t.name.endswith("_staging") for t in spark.catalog.listTables(star))
    job = getattr(jobs, report)
    assert rows(job(spark, None, database=star)) == rows(job(spark, root))


def test_dashboard_holds_every_figure_of_its_reports(spark, root, star):
    got = rows(jobs.dashboard_refresh(spark, root).where("report = 'prolific_people'"))
    people = jobs.prolific_people(spark, None, database=star).collect()
    want = [("prolific_people", [p.name, p.role_category], m, None if p[m] is None else float(p[m])) for p in people for m in ("number_of_movies", "average_movie_rating")]
    assert got == sorted(want, key=str)


def test_star_from_csv_files_equals_the_one_from_tables(spark, root, star, scratch):
    for name, table in read_inputs(spark, root).items():
        write_landing(table, f"{scratch}/{name}.csv")
    jobs.star_refresh(spark, scratch, database="csv_star", fmt="csv")
    for name in STAR:
        assert rows(spark.table(f"csv_star.{name}")) == rows(spark.table(f"{star}.{name}"))


def test_declared_tables_have_their_columns_and_defaults(spark, scratch):
    warehouse.create_namespace(spark, "declared", scratch)
    warehouse.declare_tables(spark, "declared")
    for name, spec in INPUTS.items():
        assert spark.table(f"declared.{name}_staging").dtypes == [(f.name, f.dataType.simpleString()) for f in spec.schema]
    assert "DEFAULT 0" in spark.sql("SHOW CREATE TABLE declared.person_staging").first()[0]


def test_declared_texts_keep_their_lengths(spark, scratch):
    warehouse.create_namespace(spark, "lengths", scratch)
    warehouse.declare_tables(spark, "lengths")
    declared = {f"{name}_staging": spec for name, spec in INPUTS.items()} | STAR
    for name, spec in declared.items():
        kinds = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE lengths.{name}").collect()}
        assert {c: kinds[c] for c in spec.column_names} == {c.name: f"varchar({c.length})" if c.length else c.spark_type.simpleString() for c in spec.columns}


def test_changed_files_are_checked_again(spark, root, scratch):
    for name, table in read_inputs(spark, root).items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    jobs.gross_parse(spark, scratch).count()
    longer = spark.read.parquet(f"{root}/film.parquet").limit(1).withColumn("title", F.lit(LONG_TITLE))
    longer.write.mode("append").parquet(f"{scratch}/film.parquet")
    with pytest.raises(LoadError):
        jobs.gross_parse(spark, scratch)


def test_names_that_differ_in_case_accents_or_trailing_spaces_collide(spark):
    genres = spark.createDataFrame(enumerate(["Drama", "drama ", "DRÁMA", "Sci-Fi", "Sci Fi", " Drama", None]), "genre_id long, genre_name string")
    places = spark.createDataFrame(enumerate(["Perú", "PERU", "Peru, USA", "Chile"]), "location_id long, country string")
    found = [tuple(r) for r in audits.dimension_name_audit(genres, places).collect()]
    assert len(found) == 2
    values = {frozenset(next(v for v in row if isinstance(v, list))) for row in found}
    assert values == {frozenset({"Drama", "drama ", "DRÁMA"}), frozenset({"Perú", "PERU"})}


def test_texts_like_null_markers_survive_an_export(spark, scratch):
    texts = ["\\N", "", None, " NULL ", "a\nb", 'q"', ",", "\\", "é"]
    people = spark.createDataFrame([(str(i), t, 0, None, t) for i, t in enumerate(texts)], DIM_PERSON.schema)
    token = new_null_token()
    write_landing(people, f"{scratch}/out", token)
    back = loading.load_strict(read_landing(spark, f"{scratch}/out", DIM_PERSON, null_token=token), DIM_PERSON)
    assert rows(back) == rows(people)


def test_line_breaks_do_not_pass_for_digits(spark):
    text = spark.createDataFrame([("180\n", "1975-01-02\n", "\t$ 12")], "height string, born string, gross string")
    parsed = text.select(
        text_to_type(F.col("height"), PERSON.column("height")),
        text_to_type(F.col("born"), PERSON.column("date_of_birth")),
        parse_money(F.col("gross")),
    )
    assert tuple(parsed.first()) == (None, None, Decimal("12.00"))
    person = spark.createDataFrame([("nm1", "A", "180\n", None, None)], PERSON.text_schema)
    assert [r.reason for r in loading.rejects(person, PERSON).collect()] == ["height"]


def test_revenue_counts_a_film_once_in_each_market(spark):
    films = [
        ("t1", "A", 2000, dt.date(2000, 5, 1), 90, None, "$ 100", "English, French", None),
        ("t1", "A", 2000, dt.date(2000, 5, 1), 90, None, "$ 100", "English, French", None),
        ("t2", "B", 2000, dt.date(2001, 6, 1), 90, None, "$ 50", " English,,English", None),
        ("t3", "C", 2000, None, 90, None, "$ 9", "English", None),
        ("t4", "D", 2000, dt.date(2001, 6, 1), 90, None, "INR 9", "English", None),
    ]
    got = jobs.reports.market_revenue(spark.createDataFrame(films, FILM.schema)).collect()
    assert {(r.language, r.month): (r.films, r.total_revenue, r.average_revenue) for r in got} == {
        ("English", 5): (1, 100, 100.0),
        ("French", 5): (1, 100, 100.0),
        ("English", 6): (1, 50, 50.0),
        ("English", None): (2, 150, 75.0),
        ("French", None): (1, 100, 100.0),
        (None, 5): (1, 100, 100.0),
        (None, 6): (1, 50, 50.0),
        (None, None): (2, 150, 75.0),
    }


def test_career_of_people_who_direct_and_act(spark):
    day = dt.date
    film = spark.createDataFrame([("t1", day(2000, 1, 1)), ("t1", day(2001, 1, 1)), ("t2", None)], "id string, date_published date")
    director = spark.createDataFrame([("t1", "p"), ("t1", "p"), ("t9", "p"), ("t2", None)], "movie_id string, name_id string")
    role = spark.createDataFrame([("t1", "p", "actor"), ("t2", "p", None), ("t2", "q", "x")], "movie_id string, name_id string, category string")
    rating = spark.createDataFrame([("t1", 8.0), ("t1", 8.0), ("t1", 6.0), ("t2", None)], "movie_id string, avg_rating double")
    got = rows(jobs.reports.career_profiles(film, director, role, rating))
    assert got == [("p", 1, 2, 2, day(2000, 1, 1), day(2001, 1, 1), 7.0), ("q", 0, 1, 1, None, None, None)]
