"""Runnable jobs: each takes a Spark session and the folder holding the six inputs.

Every job reads the delivered inputs (``<name>.parquet`` under ``root``),
applies the load policies, builds the star tables it needs and returns the
result as a DataFrame.  Jobs that write (loads, the star refresh, the CSV
export) write under a fresh folder below the session's shared folder, or
under ``out`` when given, and return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.operators import spread, tasks_for
from reelstar.plans import approx, audits, diagnostics, history, network, reports, summaries, updates, warehouse
from reelstar.plans import star as star_plan
from reelstar.schemas import DIM_PERSON, LOAD_POLICY, STAR, TOLERANT, staging_name
from reelstar.session import fresh_folder
from reelstar.sources import loading
from reelstar.sources.landing import NULL_TOKEN, new_null_token, read_landing, write_landing
from reelstar.sources.tables import PARQUET, Inputs, LoadedInputs, read_inputs, staged


# How the tables of a second delivery are named, after those of the first.
UPDATE = "_update"


class Catalogue:
    """Delivered and loaded inputs of one folder, with star tables built on first use."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = PARQUET):
        self.spark = spark
        self.delivered: Inputs = read_inputs(spark, root, fmt)
        self.loaded: LoadedInputs = staged(self.delivered)

    @cached_property
    def dim_time(self) -> DataFrame:
        return star_plan.dim_time(self.loaded.film)

    @cached_property
    def dim_movie(self) -> DataFrame:
        return star_plan.dim_movie(self.loaded.film)

    @cached_property
    def dim_person(self) -> DataFrame:
        return star_plan.dim_person(self.loaded.person)

    @cached_property
    def dim_genre(self) -> DataFrame:
        return star_plan.dim_genre(self.loaded.film_genre)

    @cached_property
    def dim_location(self) -> DataFrame:
        return star_plan.dim_location(self.loaded.film)

    @cached_property
    def tasks(self) -> int | None:
        """How many tasks share a join of all credits."""
        return star_plan.fact_tasks(self.loaded.film_director, self.loaded.film_role)

    @cached_property
    def fact_movies(self) -> DataFrame:
        x = self.loaded
        return star_plan.fact_movies(
            x.film, x.film_director, x.film_role, x.film_genre, x.film_rating, self.dim_genre, self.dim_location,
            tasks=self.tasks,
        )

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The fact's rows with genre names and countries in place of their ids.

        They are the fact's rows one for one, without numbering the genre and
        location dimensions, so reports that never use those ids read these.
        """
        x = self.loaded
        return star_plan.fact_rows(x.film, x.film_director, x.film_role, x.film_genre, x.film_rating, tasks=self.tasks)

    @property
    def rows_of_people(self) -> DataFrame:
        """The fact's rows for reports on people; they come with each film's rows in one task."""
        return self.fact_rows

    @cached_property
    def written_fact(self) -> DataFrame:
        """The fact, written once and read back, for jobs that use it more than once."""
        folder = fresh_folder(self.spark, "fact")
        self.fact_movies.write.parquet(folder)
        return self.spark.read.parquet(folder)

    @property
    def star(self) -> star_plan.Star:
        return star_plan.Star(
            self.dim_time, self.dim_movie, self.dim_person, self.dim_genre, self.dim_location, self.written_fact
        )


class WrittenStar:
    """The star tables that a refresh has written, for reports without a rebuild."""

    def __init__(self, spark: SparkSession, database: str):
        for name, table in warehouse.star_tables(spark, database).items():
            setattr(self, name, table)
        self.fact_rows = self.fact_movies
        self.tasks = tasks_for(self.fact_rows.count())

    @property
    def rows_of_people(self) -> DataFrame:
        """The fact's rows for reports on people, with each person's rows in one task."""
        return spread(self.fact_rows, self.tasks, "person_id")


def _star(spark: SparkSession, root: str | None, database: str | None) -> Catalogue | WrittenStar:
    """The written star of ``database`` if one is named, else one built from the inputs."""
    return WrittenStar(spark, database) if database else Catalogue(spark, root)


def _database() -> str:
    return f"reelstar_{uuid.uuid4().hex[:12]}"


def _write_star_table(spark: SparkSession, name: str, rows: DataFrame, out: str | None) -> DataFrame:
    database = _database()
    warehouse.create_namespace(spark, database, out or fresh_folder(spark, name))
    warehouse.declare_tables(spark, database, (name,))
    warehouse.write_table(rows, database, name)
    return spark.table(f"{database}.{name}")


# Star tables: each job writes its table and returns it read back.

def dim_time(spark, root, out=None):
    return _write_star_table(spark, "dim_time", Catalogue(spark, root).dim_time, out)


def dim_movie(spark, root, out=None):
    return _write_star_table(spark, "dim_movie", Catalogue(spark, root).dim_movie, out)


def dim_person(spark, root, out=None):
    return _write_star_table(spark, "dim_person", Catalogue(spark, root).dim_person, out)


def dim_genre(spark, root, out=None):
    return _write_star_table(spark, "dim_genre", Catalogue(spark, root).dim_genre, out)


def dim_location(spark, root, out=None):
    return _write_star_table(spark, "dim_location", Catalogue(spark, root).dim_location, out)


def fact_movies(spark, root, out=None):
    return _write_star_table(spark, "fact_movies", Catalogue(spark, root).fact_movies, out)


# Reports.  With the database of a written star they read its tables and need no inputs.

def top_movies(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.top_movies(c.fact_rows, c.dim_movie)


def top_movies_nulls_first(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.top_movies(c.fact_rows, c.dim_movie, nulls="first")


def prolific_people(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.prolific_people(c.rows_of_people, c.dim_person, tasks=c.tasks)


def people_film_counts(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.people_film_counts(c.rows_of_people, c.dim_person, c.tasks)


def top_genres(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.top_genres(c.fact_rows, c.dim_genre)


def top_genres_nulls_first(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.top_genres(c.fact_rows, c.dim_genre, nulls="first")


def rating_distribution(spark, root, database=None):
    return reports.rating_distribution(_star(spark, root, database).fact_rows)


def duration_distribution(spark, root, database=None):
    return reports.duration_distribution(_star(spark, root, database).dim_movie)


def company_performance(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.company_performance(c.fact_rows, c.dim_movie)


def company_performance_nulls_first(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.company_performance(c.fact_rows, c.dim_movie, nulls="first")


def company_performance_all(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.company_performance_all(c.fact_rows, c.dim_movie)


def releases_by_month(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.releases_by_month(c.fact_rows, c.dim_time)


def releases_by_year_month(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.releases_by_year_month(c.fact_rows, c.dim_time)


def language_markets(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.language_markets(c.fact_rows, c.dim_movie)


def country_markets(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.country_markets(c.fact_movies, c.dim_location)


def director_genre_films(spark, root, database=None):
    c = _star(spark, root, database)
    return reports.director_genre_films(c.fact_rows, c.dim_genre)


# Approximate reports.

def approx_releases_by_month(spark, root, database=None):
    c = _star(spark, root, database)
    return approx.approx_releases_by_month(c.fact_rows, c.dim_time)


def approx_language_markets(spark, root, database=None):
    c = _star(spark, root, database)
    return approx.approx_language_markets(c.fact_rows, c.dim_movie)


def approx_top_genres(spark, root, database=None):
    c = _star(spark, root, database)
    return approx.approx_top_genres(c.fact_rows, c.dim_genre)


def approx_prolific_people(spark, root, database=None):
    c = _star(spark, root, database)
    return approx.approx_prolific_people(c.fact_rows, c.dim_person)


# Diagnostics.

def gross_parse(spark, root):
    return diagnostics.gross_parse(Catalogue(spark, root).loaded.film)


def film_coverage(spark, root):
    c = Catalogue(spark, root)
    x = c.loaded
    return diagnostics.film_coverage(x.film, x.film_director, x.film_role, x.film_genre, x.film_rating)


def fact_fanout(spark, root):
    c = Catalogue(spark, root)
    return diagnostics.fact_fanout(c.fact_movies, c.tasks)


def year_mismatch_audit(spark, root):
    return diagnostics.year_mismatch_audit(Catalogue(spark, root).loaded.film)


def title_collisions(spark, root):
    return diagnostics.title_collisions(Catalogue(spark, root).loaded.film)


def namesakes(spark, root):
    return diagnostics.namesakes(Catalogue(spark, root).dim_person)


def name_typos(spark, root):
    return diagnostics.name_typos(Catalogue(spark, root).dim_person)


# Audits.

def film_key_audit(spark, root):
    return audits.film_key_audit(Catalogue(spark, root).loaded.film)


def person_key_audit(spark, root):
    return audits.person_key_audit(Catalogue(spark, root).loaded.person)


def director_key_audit(spark, root):
    return audits.director_key_audit(Catalogue(spark, root).loaded.film_director)


def role_key_audit(spark, root):
    return audits.role_key_audit(Catalogue(spark, root).loaded.film_role)


def genre_key_audit(spark, root):
    return audits.genre_key_audit(Catalogue(spark, root).loaded.film_genre)


def rating_key_audit(spark, root):
    return audits.rating_key_audit(Catalogue(spark, root).loaded.film_rating)


def fact_key_audit(spark, root):
    c = Catalogue(spark, root)
    return audits.fact_key_audit(c.fact_movies, c.tasks)


def orphan_audit(spark, root):
    c = Catalogue(spark, root)
    return audits.orphan_audit(c.loaded, c.star)


def orphan_fact_rows(spark, root):
    c = Catalogue(spark, root)
    return audits.orphan_fact_rows(c.written_fact, c.dim_person)


def dimension_name_audit(spark, root):
    c = Catalogue(spark, root)
    return audits.dimension_name_audit(c.dim_genre, c.dim_location)


def key_discovery(spark, root):
    c = Catalogue(spark, root)
    return audits.key_discovery(dict(c.loaded.items()) | {"fact_movies": c.fact_movies})


def null_audit(spark, root):
    return audits.null_audit(Catalogue(spark, root).star)


def type_audit(spark, root):
    return audits.type_audit(read_inputs(spark, root))


# Loads and the batch job: these write tables and return them read back.

def _load_one(spark: SparkSession, root: str, name: str, out: str | None, table: str | None = None):
    return load_delivery(spark, name, getattr(read_inputs(spark, root), name), out, table)


def load_delivery(spark: SparkSession, name: str, delivered: DataFrame, out: str | None = None, table: str | None = None):
    """Load rows delivered for the input ``name``; columns they lack take their declared defaults."""
    database = _database()
    warehouse.create_namespace(spark, database, out or fresh_folder(spark, f"load-{name}"))
    quarantine = (warehouse.QUARANTINE,) if LOAD_POLICY[name] == TOLERANT else ()
    warehouse.declare_tables(spark, database, (staging_name(name), *quarantine))
    loaded = warehouse.load_input(spark, database, name, delivered)
    return spark.table(f"{database}.{table}") if table else loaded


def load_film(spark, root, out=None):
    return _load_one(spark, root, "film", out)


def load_person(spark, root, out=None):
    return _load_one(spark, root, "person", out)


def person_rejects(spark, root, out=None):
    return _load_one(spark, root, "person", out, table=warehouse.QUARANTINE)


def load_film_director(spark, root, out=None):
    return _load_one(spark, root, "film_director", out)


def load_film_role(spark, root, out=None):
    return _load_one(spark, root, "film_role", out)


def load_film_genre(spark, root, out=None):
    return _load_one(spark, root, "film_genre", out)


def load_film_rating(spark, root, out=None):
    return _load_one(spark, root, "film_rating", out)


def star_refresh(spark, root, out=None, database=None, fmt=PARQUET, null_token=NULL_TOKEN):
    """Load the inputs, Parquet or CSV by ``fmt``, and write the star; returns its row counts."""
    return warehouse.star_refresh(
        spark, read_inputs(spark, root, fmt, null_token=null_token), database or _database(), out or fresh_folder(spark, "star")
    )


def star_update(spark, root, database, fmt=PARQUET, null_token=NULL_TOKEN, suffix=UPDATE):
    """Bring a written star up to date with the later delivery under ``root``; returns its row counts."""
    return warehouse.update_star(spark, read_inputs(spark, root, fmt, null_token=null_token, suffix=suffix), database)


def star_incremental_refresh(spark, root, out=None, database=None):
    """Write the star from the first delivery, update it with the second and return the fact with names for ids."""
    database = database or _database()
    star_refresh(spark, root, out=out, database=database)
    star_update(spark, root, database)
    return updates.with_names(warehouse.star_tables(spark, database))


def star_rows(spark, root, fmt=PARQUET, null_token=NULL_TOKEN):
    """Write the star and return every row of its six tables, each value as text."""
    database = _database()
    star_refresh(spark, root, database=database, fmt=fmt, null_token=null_token)
    return warehouse.as_fields(dict(warehouse.star_tables(spark, database).items()))


def export_star_csv(spark, root, out=None):
    """Write the star, export its tables to landing-area CSV and return the rows a strict load reads back."""
    database = _database()
    star_refresh(spark, root, database=database)
    folder = out or fresh_folder(spark, "export-star")
    token = new_null_token()
    back = {}
    for name, table in warehouse.star_tables(spark, database).items():
        write_landing(table, f"{folder}/{name}.csv", token)
        back[name] = loading.load_strict(read_landing(spark, f"{folder}/{name}.csv", STAR[name], null_token=token), STAR[name])
    return warehouse.as_fields(back)


def star_rerun_check(spark, root):
    """Write the star twice into one namespace and count the rows that the second run changed."""
    database = _database()
    versions = []
    for _ in range(2):
        star_refresh(spark, root, database=database)
        versions.append(dict(warehouse.star_tables(spark, database).items()))
    first, second = versions
    changes = [warehouse.row_changes(first[name], second[name]).select(F.lit(name).alias("table_name"), "*") for name in first]
    return reduce(DataFrame.unionByName, changes)


def _dashboard(spark, database):
    """Every figure of the eight reports over a written star, one row each."""
    keys = {
        top_movies: ["title"],
        prolific_people: ["name", "role_category"],
        top_genres: ["genre_name"],
        rating_distribution: ["rating_bucket"],
        duration_distribution: ["duration_bucket"],
        company_performance: ["production_company"],
        releases_by_month: ["month"],
        language_markets: ["languages"],
    }
    figures = []
    for report, key in keys.items():
        rows = report(spark, None, database=database)
        group = F.array(*(F.col(c).cast("string") for c in key)).alias("group_values")
        measures = [c for c in rows.columns if c not in key]
        wide = rows.select(group, *(F.col(c).cast("double").alias(c) for c in measures))
        figures.append(wide.unpivot("group_values", measures, "measure", "value").select(F.lit(report.__name__).alias("report"), "*"))
    return reduce(DataFrame.unionByName, figures)


def dashboard_refresh(spark, root):
    """Write the star once and answer the eight reports from its tables, one row a figure."""
    database = _database()
    star_refresh(spark, root, database=database)
    return _dashboard(spark, database)


def dashboard_changes(spark, root):
    """Every report figure that is new, gone or different once the second delivery has updated the star."""
    database = _database()
    star_refresh(spark, root, database=database)
    before = _dashboard(spark, database)  # keeps reading the version that is current now
    star_update(spark, root, database)
    return reports.figure_changes(before, _dashboard(spark, database))


def decade_ratings(spark, root, database=None):
    star = _star(spark, root, database)
    return reports.decade_ratings(star.fact_rows, star.dim_time)


def market_revenue(spark, root):
    return reports.market_revenue(Catalogue(spark, root).loaded.film)


def career_profiles(spark, root):
    c = Catalogue(spark, root)
    x = c.loaded
    return reports.career_profiles(x.film, x.film_director, x.film_role, x.film_rating, c.tasks)


def director_cast_pairs(spark, root):
    c = Catalogue(spark, root)
    x = c.loaded
    return reports.director_cast_pairs(x.film, x.film_director, x.film_role, x.film_rating, tasks=c.tasks)


def busiest_year(spark, root):
    return reports.busiest_periods(Catalogue(spark, root).loaded.film)


def rating_quantiles(spark, root, out=None):
    """Write the monthly summaries of ratings and votes, and answer every year from them."""
    x = Catalogue(spark, root).loaded
    folder = out or fresh_folder(spark, "rating-summaries")
    summaries.monthly_summaries(x.film, x.film_genre, x.film_rating).write.parquet(folder)
    return summaries.rating_quantiles(spark.read.parquet(folder))


def people_rank(spark, root):
    x = Catalogue(spark, root).loaded
    tasks = network.rank_tasks(x.film_director, x.film_role)
    return network.people_rank(network.film_credits(x.film, x.film_director, x.film_role), tasks=tasks)


def degrees_of_separation(spark, root):
    x = Catalogue(spark, root).loaded
    return network.degrees_of_separation(network.film_credits(x.film, x.film_director, x.film_role))


def person_history(spark, root, out=None):
    """Write the history of people over both deliveries."""
    deliveries = [staged(read_inputs(spark, root, suffix=suffix)).person for suffix in ("", UPDATE)]
    return history.write_history(spark, deliveries, out or fresh_folder(spark, "person-history"))


def export_dim_person_csv(spark, root, out=None):
    """Write dim_person to landing-area CSV and return the rows a strict load reads back."""
    path = out or fresh_folder(spark, "export-dim-person")
    token = new_null_token()
    write_landing(Catalogue(spark, root).dim_person, path, token)
    return loading.load_strict(read_landing(spark, path, DIM_PERSON, null_token=token), DIM_PERSON)
