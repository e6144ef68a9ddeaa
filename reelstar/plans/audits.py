"""Data-quality audits of the inputs and the star: the declared constraints as reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from reelstar.operators import (
    bad_value_counts,
    key_violations,
    lookup,
    name_collisions,
    null_counts,
    orphan_rows,
    smallest_keys,
    spread,
)
from reelstar.plans.star import Star
from reelstar.schemas import INPUTS, STAR
from reelstar.sources.tables import Inputs


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def film_key_audit(film: DataFrame) -> DataFrame:
    return key_violations(film, ["id"])


def person_key_audit(person: DataFrame) -> DataFrame:
    return key_violations(person, ["id"])


def director_key_audit(film_director: DataFrame) -> DataFrame:
    return key_violations(film_director, ["movie_id", "name_id"])


def role_key_audit(film_role: DataFrame) -> DataFrame:
    return key_violations(film_role, ["movie_id", "name_id"])


def genre_key_audit(film_genre: DataFrame) -> DataFrame:
    return key_violations(film_genre, ["movie_id", "genre"])


def rating_key_audit(film_rating: DataFrame) -> DataFrame:
    return key_violations(film_rating, ["movie_id"])


def fact_key_audit(fact: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repeated fact keys; every film whose cast has two categories shows up here."""
    key = ["movie_id", "person_id", "genre_id"]
    return key_violations(spread(fact, tasks, *key), key)


def orphan_audit(loaded: Inputs, star: Star) -> DataFrame:
    """One row per declared reference: child rows whose non-NULL value has no parent."""
    tables = dict(loaded.items()) | dict(star.items())
    specs = INPUTS | STAR
    rows = []
    for name, spec in specs.items():
        for ref in spec.references:
            counted = orphan_rows(tables[name], ref.column, tables[ref.parent], ref.parent_column)
            rows.append(
                counted.select(
                    F.lit(f"{name}.{ref.column}").alias("child"),
                    F.lit(f"{ref.parent}.{ref.parent_column}").alias("parent"),
                    "orphan_rows",
                )
            )
    return _union(rows)


def orphan_fact_rows(fact: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Fact rows whose person has no row in the person dimension.

    The distinct fact people are matched against the dimension first; only the
    missing ones (broadcast when their size check allows) select fact rows, so
    the fact is not shuffled by person.
    """
    people = fact.select("person_id").distinct()
    known = dim_person.select("person_id").distinct()
    missing = people.join(known, "person_id", "left_anti")
    return fact.join(lookup(missing), "person_id", "left_semi").select(*fact.columns)


def dimension_name_audit(dim_genre: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Genre names and countries that collide ignoring trailing spaces, case and accents."""
    return name_collisions(dim_genre, "genre_name", "dim_genre").unionByName(
        name_collisions(dim_location, "country", "dim_location")
    )


def null_audit(star: Star) -> DataFrame:
    """NULL counts of the star columns declared NOT NULL, one pass per table."""
    frames = []
    for name, df in star.items():
        required = [c.name for c in STAR[name].columns if c.not_null]
        frames.append(null_counts(df, name, required))
    return _union(frames)


def type_audit(delivered: Inputs) -> DataFrame:
    """Per input column: non-NULL delivered values that break the declared type or length."""
    return _union([bad_value_counts(df, INPUTS[name]) for name, df in delivered.items()])


def key_discovery(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name`` and ``key_columns`` of every smallest column set that really identifies a table's rows."""
    keys = [(name, list(key)) for name, table in tables.items() for key in smallest_keys(table)]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(keys, "table_name string, key_columns array<string>")
