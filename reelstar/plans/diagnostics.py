"""Diagnostics that explain the star's grain and the reports' groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelstar.functions import parse_money
from reelstar.operators import one_edit_apart, spread


def gross_parse(film: DataFrame) -> DataFrame:
    """Each film row's gross text with the dollar amount the company report uses."""
    return film.select(
        "id",
        "worlwide_gross_income",
        parse_money(F.col("worlwide_gross_income")).alias("gross"),
    )


def film_coverage(
    film: DataFrame,
    film_director: DataFrame,
    film_role: DataFrame,
    film_genre: DataFrame,
    film_rating: DataFrame,
) -> DataFrame:
    """Per distinct film id: which bridge rows exist and whether it reaches the fact.

    Each source contributes its distinct film ids (a partial aggregate), and
    all the left joins share the partitioning on the film id.
    """

    def present(df: DataFrame, flag: str) -> DataFrame:
        return df.select(F.col("movie_id").alias("id")).distinct().withColumn(flag, F.lit(True))

    flags = {
        "has_director": film_director,
        "has_cast": film_role,
        "has_genre": film_genre.where(F.col("genre").isNotNull()),
        "has_rating": film_rating,
        "_named_director": film_director.where(F.col("name_id").isNotNull()),
        "_open_director": film_director.where(F.col("name_id").isNull()),
        "_named_cast": film_role.where(F.col("name_id").isNotNull()),
    }
    out = film.select("id").distinct()
    for flag, df in flags.items():
        out = out.join(present(df, flag), "id", "left")
    out = out.select("id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags])
    person = F.col("_named_director") | (F.col("_open_director") & F.col("_named_cast"))
    return out.select("id", "has_director", "has_cast", "has_genre", "has_rating", (F.col("has_cast") & F.col("has_genre") & person).alias("in_fact"))


def fact_fanout(fact: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per film: fact rows and distinct people, genres and cast categories.

    Rows are first summed up for each person of a film.  People of one film have
    the same few genres and categories, so the film keeps few sets of these.
    """
    sets = {"genres": "genre_id", "categories": "role_category"}
    people = spread(fact, tasks, "movie_id", "person_id").groupBy("movie_id", "person_id").agg(
        F.count(F.lit(1)).alias("rows"), *(F.sort_array(F.collect_set(c)).alias(name) for name, c in sets.items())
    )
    return people.groupBy("movie_id").agg(
        F.sum("rows").alias("fact_rows"),
        F.count("person_id").alias("people"),
        *(F.size(F.array_distinct(F.flatten(F.collect_set(name)))).cast("bigint").alias(name) for name in sets),
    )


def year_mismatch_audit(film: DataFrame) -> DataFrame:
    """Film rows whose production year differs from the year of the release date."""
    release_year = F.year("date_published")
    return film.where(
        F.col("year").isNotNull()
        & F.col("date_published").isNotNull()
        & (F.col("year") != release_year)
    ).select(
        "id",
        "year",
        release_year.cast("int").alias("release_year"),
        (release_year - F.col("year")).cast("int").alias("year_gap"),
    )


def title_collisions(film: DataFrame) -> DataFrame:
    """Titles held by at least two distinct film ids."""
    return (
        film.groupBy("title")
        .agg(F.count_distinct("id").cast("bigint").alias("film_count"))
        .where(F.col("film_count") >= 2)
    )


def namesakes(dim_person: DataFrame) -> DataFrame:
    """Non-NULL names held by at least two distinct person ids."""
    return (
        dim_person.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_distinct("person_id").cast("bigint").alias("person_count"))
        .where(F.col("person_count") >= 2)
    )


def name_typos(dim_person: DataFrame) -> DataFrame:
    """Pairs of people's names that are one edit apart, with the people who have each."""
    names = dim_person.where(F.col("name").isNotNull()).groupBy("name").agg(F.count_distinct("person_id").alias("people"))
    return one_edit_apart(names, "name", "people")
