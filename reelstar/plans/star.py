"""The star schema: five dimensions and one fact table, built from loaded inputs.

The fact holds one row per distinct combination of a film's director, genre
and cast category, with the film's date key, location, rating and gross.  Its
person is the director; only a director row without a person falls back to
the cast member.  A film lacking a director, a cast row or a genre has no fact
rows, and a film's figures repeat on each of its rows.

Plan shape: every input is first made distinct, so repeated rows collapse in
the partial aggregate before any shuffle; the cast bridge, the largest input,
shrinks to its distinct ``(film, category)`` pairs that way.  People are then
joined by film and split: a film has one split for each ``HOT_FILM_ROWS`` of
its credits, so nearly every film has one, and no film lands in a single task
however large it is.  The joins and the final ``distinct`` share that
partitioning.  Over many credits it has a task for each ``ROWS_PER_TASK`` of them,
so that a task's memory does not grow with the inputs.  Cast identities are kept
only for films that have a director row without a person.  The genre and location
lookups are broadcast when their size check allows.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, functions as F

from reelstar.functions import date_key
from reelstar.operators import lookup, spread, surrogate_key, tasks_for
from reelstar.schemas import FACT_MOVIES
from reelstar.sources.tables import Inputs


@dataclass(frozen=True)
class Star:
    dim_time: DataFrame
    dim_movie: DataFrame
    dim_person: DataFrame
    dim_genre: DataFrame
    dim_location: DataFrame
    fact_movies: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def dim_time(film: DataFrame) -> DataFrame:
    """One row per distinct release date, keyed by the date as yyyymmdd."""
    dates = film.where(F.col("date_published").isNotNull()).select("date_published").distinct()
    d = F.col("date_published")
    return dates.select(
        date_key(d).alias("time_id"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
    )


def dim_movie(film: DataFrame) -> DataFrame:
    """Descriptive columns of every film row; no filter, no deduplication."""
    return film.select(
        F.col("id").alias("movie_id"), "title", "duration", "languages", "production_company"
    )


def dim_person(person: DataFrame) -> DataFrame:
    """Every loaded person row, with an unknown height set to 0."""
    return person.select(
        F.col("id").alias("person_id"),
        "name",
        F.coalesce(F.col("height"), F.lit(0)).alias("height"),
        "date_of_birth",
        "known_for_movies",
    )


def dim_genre(film_genre: DataFrame) -> DataFrame:
    """Distinct genre values, exactly as spelled (NULL included), numbered by code point order."""
    return surrogate_key(film_genre.select(F.col("genre").alias("genre_name")), "genre_name", "genre_id")


def dim_location(film: DataFrame) -> DataFrame:
    """Distinct non-NULL country strings, unsplit, numbered by code point order."""
    countries = film.where(F.col("country").isNotNull()).select("country")
    return surrogate_key(countries, "country", "location_id")


# The fact's rows with the natural genre and location values in place of the
# generated ids.  Names and ids correspond one to one, so these rows are the
# fact's rows; reports that never look at the ids can skip numbering them.
NATURAL_FACT_COLUMNS = [
    "movie_id", "person_id", "genre_name", "time_id", "country", "role_category",
    "avg_rating", "total_votes", "median_rating", "worldwide_gross_income",
]


# Credits of one film that a single join task takes.
HOT_FILM_ROWS = 100_000
SALT = "_salt"


def hot_films(credits: DataFrame, hot_rows: int = HOT_FILM_ROWS) -> DataFrame:
    """``(movie_id, _splits)`` for each film with more than ``hot_rows`` credits."""
    per_film = credits.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_rows"))
    return F.broadcast(per_film.where(F.col("_rows") > hot_rows).select(
        "movie_id", F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias("_splits")
    ))


def _splits() -> Column:
    return F.coalesce(F.col("_splits"), F.lit(1))


def dealt(people: DataFrame, hot: DataFrame, person: str = "person_id") -> DataFrame:
    """People of films with the split that their own id gives them."""
    split = F.pmod(F.xxhash64(person), _splits()).cast("int")
    return people.join(hot, "movie_id", "left").select(*people.columns, split.alias(SALT))


def repeated(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """A film's few other rows, once for each of its splits."""
    every = F.explode(F.sequence(F.lit(0), _splits() - 1))
    return rows.join(hot, "movie_id", "left").select(*rows.columns, every.alias(SALT))


def fact_tasks(film_director: DataFrame, film_role: DataFrame) -> int | None:
    """The ``tasks`` of a fact over all these credits, so that each holds a bounded part of them."""
    return tasks_for(film_director.count() + film_role.count())


def _fact(film, film_director, film_role, film_genre, film_rating, genres, locations, columns, hot_rows, tasks):
    # Every input is made distinct before it meets the others.  The partial
    # aggregate runs before the shuffle, so a film delivered with many copies
    # of the same row sends one row per task instead of all of its copies.
    films = film.select(
        F.col("id").alias("movie_id"),
        date_key(F.col("date_published")).alias("time_id"),
        F.col("country"),
        F.col("worlwide_gross_income").alias("worldwide_gross_income"),
    ).distinct()
    if locations is not None:
        films = films.join(lookup(locations), "country", "left").drop("country")

    genre_rows = film_genre.where(F.col("genre").isNotNull()).select("movie_id", "genre").distinct()
    if genres is not None:
        genre_rows = genre_rows.join(lookup(genres), F.col("genre") == F.col("genre_name"))
        genre_rows = genre_rows.select("movie_id", "genre_id")
    else:
        genre_rows = genre_rows.select("movie_id", F.col("genre").alias("genre_name"))
    ratings = film_rating.select("movie_id", "avg_rating", "total_votes", "median_rating").distinct()

    # Everything a film contributes besides its people: genres x ratings.
    profile = spread(films, tasks, "movie_id").join(genre_rows, "movie_id").join(ratings, "movie_id", "left")

    # Films with many credits are few: at most one for each hot_rows credits.
    credits = film_director.select("movie_id").unionAll(film_role.select("movie_id"))
    hot = hot_films(credits, hot_rows)

    # Each film's (person, category) pairs: its named directors with every
    # cast category, or its cast members where a director row lacks a person.
    # Both branches are joined to the profile together, so it is built once.
    categories = film_role.select("movie_id", F.col("category").alias("role_category")).distinct()
    named = film_director.where(F.col("name_id").isNotNull()).select(
        "movie_id", F.col("name_id").alias("person_id")
    ).distinct()
    by_director = spread(dealt(named, hot), tasks, "movie_id", SALT).join(repeated(categories, hot), ["movie_id", SALT])

    unnamed_films = film_director.where(F.col("name_id").isNull()).select("movie_id").distinct()
    by_cast = film_role.where(F.col("name_id").isNotNull()).join(
        lookup(unnamed_films), "movie_id", "left_semi"
    ).select("movie_id", F.col("name_id").alias("person_id"), F.col("category").alias("role_category")).distinct()

    people = spread(by_director.unionByName(dealt(by_cast, hot)), tasks, "movie_id", SALT)
    return people.join(repeated(profile, hot), ["movie_id", SALT]).select(*columns, SALT).distinct().drop(SALT)


def fact_movies(
    film: DataFrame,
    film_director: DataFrame,
    film_role: DataFrame,
    film_genre: DataFrame,
    film_rating: DataFrame,
    genres: DataFrame,
    locations: DataFrame,
    hot_rows: int = HOT_FILM_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """The fact table from loaded inputs and the genre and location dimensions."""
    return _fact(
        film, film_director, film_role, film_genre, film_rating, genres, locations, FACT_MOVIES.column_names,
        hot_rows, tasks,
    )


def fact_rows(
    film: DataFrame,
    film_director: DataFrame,
    film_role: DataFrame,
    film_genre: DataFrame,
    film_rating: DataFrame,
    hot_rows: int = HOT_FILM_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """The fact's rows keyed by genre name and country instead of generated ids."""
    return _fact(
        film, film_director, film_role, film_genre, film_rating, None, None, NATURAL_FACT_COLUMNS, hot_rows, tasks
    )


def with_dimension_keys(rows: DataFrame, genres: DataFrame, locations: DataFrame) -> DataFrame:
    """Replace genre names and countries of natural-key fact rows by the dimensions' ids."""
    keyed = rows.join(lookup(genres), "genre_name").join(lookup(locations), "country", "left")
    return keyed.select(*FACT_MOVIES.column_names)


def build_star(inputs: Inputs) -> Star:
    """All six star tables from loaded inputs (lazy, apart from the key numbering)."""
    genres = dim_genre(inputs.film_genre)
    locations = dim_location(inputs.film)
    fact = fact_movies(
        inputs.film,
        inputs.film_director,
        inputs.film_role,
        inputs.film_genre,
        inputs.film_rating,
        genres,
        locations,
        tasks=fact_tasks(inputs.film_director, inputs.film_role),
    )
    return Star(
        dim_time=dim_time(inputs.film),
        dim_movie=dim_movie(inputs.film),
        dim_person=dim_person(inputs.person),
        dim_genre=genres,
        dim_location=locations,
        fact_movies=fact,
    )
