"""Bringing a star up to date with a later delivery, without building it again.

An id in the first column of a later delivery comes with all its rows, so they
replace the id's earlier ones; all other ids stay.  Deliveries are kept as
layers and merged when they are read, so an update never rewrites the earlier
inputs.  Of the fact, only films that the delivery names in any of its tables
are built again; the other rows are copied in one pass, without a shuffle as
long as the delivered ids are few enough to be broadcast.  Beyond that, joins have
as many tasks as the credits need, so that a task's memory does not grow with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from reelstar.operators import lookup, lookup_or_tasks, spread, surrogate_key
from reelstar.plans import star as star_plan
from reelstar.schemas import INPUTS
from reelstar.sources.tables import Inputs


def replace_ids(before: DataFrame, delivery: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """Rows of both, where an id of the later delivery has only its rows there; NULL is an id like any other."""
    ident = [F.coalesce(key, F.lit("")).alias("_id"), F.col(key).isNull().alias("_unknown")]
    ids, tasks = lookup_or_tasks(delivery.select(*ident).distinct(), tasks)
    kept = spread(before.select("*", *ident), tasks, "_id", "_unknown").join(ids, ["_id", "_unknown"], "left_anti")
    return kept.select(*before.columns).unionByName(delivery)


def merge_layers(name: str, layers: list[DataFrame], tasks: int | None = None) -> DataFrame:
    """An input's rows after all its deliveries, the earliest first."""
    key = INPUTS[name].column_names[0]
    return reduce(lambda before, delivery: replace_ids(before, delivery, key, tasks), layers)


def touched_films(delivery: Inputs) -> DataFrame:
    """``movie_id`` of every film that a delivery names in any of its five film tables."""
    named = [
        rows.select(F.col(INPUTS[name].column_names[0]).alias("movie_id"))
        for name, rows in delivery.items()
        if name != "person"
    ]
    return reduce(DataFrame.unionByName, named).distinct()


def extend_dimension(existing: DataFrame, values: DataFrame, column: str, key: str) -> DataFrame:
    """A dimension of exactly the distinct ``values``: known ones keep their ids, new ones get ids above all others.

    NULL is a value like any other.
    """
    now = values.select(F.col(column).alias("_value")).distinct()
    known = existing.join(now, F.col(column).eqNullSafe(F.col("_value")), "left_semi").select(key, column)
    new = now.join(existing, F.col("_value").eqNullSafe(F.col(column)), "left_anti").select(F.col("_value").alias(column))
    highest = existing.agg(F.max(key)).first()[0] or 0
    added = surrogate_key(new, column, key).select((F.col(key) + highest).cast("int").alias(key), column)
    return known.unionByName(added)


def update_dimensions(
    before: star_plan.Star, delivery: Inputs, merged: Inputs, tasks: int | None = None
) -> dict[str, DataFrame]:
    """The five dimensions after a delivery."""
    countries = merged.film.where(F.col("country").isNotNull())
    return {
        "dim_time": star_plan.dim_time(merged.film),
        "dim_movie": replace_ids(before.dim_movie, star_plan.dim_movie(delivery.film), "movie_id", tasks),
        "dim_person": replace_ids(before.dim_person, star_plan.dim_person(delivery.person), "person_id", tasks),
        "dim_genre": extend_dimension(
            before.dim_genre, merged.film_genre.select(F.col("genre").alias("genre_name")), "genre_name", "genre_id"
        ),
        "dim_location": extend_dimension(before.dim_location, countries, "country", "location_id"),
    }


def update_fact(
    before: DataFrame,
    touched: DataFrame,
    merged: Inputs,
    genres: DataFrame,
    locations: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """The fact after a delivery: touched films built anew from all their rows, the others copied."""
    films, tasks = lookup_or_tasks(touched, tasks)
    of_touched = {}
    for name, rows in merged.items():
        key = INPUTS[name].column_names[0]
        if name != "person":
            rows = spread(rows, tasks, key).join(films.withColumnRenamed("movie_id", key), key, "left_semi")
        of_touched[name] = rows
    now = Inputs(**of_touched)
    rebuilt = star_plan.fact_movies(
        now.film, now.film_director, now.film_role, now.film_genre, now.film_rating, genres, locations,
        star_plan.HOT_FILM_ROWS, tasks,
    )
    return spread(before, tasks, "movie_id").join(films, "movie_id", "left_anti").select(*before.columns).unionByName(rebuilt)


def with_names(star: star_plan.Star) -> DataFrame:
    """The fact with genre names and countries in place of their generated ids."""
    rows = star.fact_movies.join(lookup(star.dim_genre), "genre_id").join(lookup(star.dim_location), "location_id", "left")
    return rows.select(*star_plan.NATURAL_FACT_COLUMNS)
