"""Reports with estimated distinct film counts, for very large inputs.

An exact distinct count per group needs a second aggregation over every
``(group, film)`` pair; a HyperLogLog++ sketch per group needs one pass and
a fixed amount of memory per group.  The group sets stay exact; only the
counts are estimates.  ``rsd`` is the sketch's relative standard deviation:
0.01 keeps every count well inside 5% of the exact one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelstar.functions import mean
from reelstar.operators import NULLS_LAST, ascending, descending, lookup, top_k
from reelstar.plans.reports import genre_key, with_genre_names

PRECISE_RSD = 0.01
WIDE_RSD = 0.05


def _estimate(col: str, rsd: float) -> F.Column:
    return F.approx_count_distinct(col, rsd).cast("bigint")


def approx_releases_by_month(fact: DataFrame, dim_time: DataFrame, rsd: float = PRECISE_RSD) -> DataFrame:
    dated = fact.where(F.col("time_id").isNotNull()).select("time_id", "movie_id")
    return (
        dated.join(lookup(dim_time.select("time_id", "month")), "time_id")
        .groupBy("month")
        .agg(_estimate("movie_id", rsd).alias("releases"))
    )


def approx_language_markets(fact: DataFrame, dim_movie: DataFrame, rsd: float = PRECISE_RSD) -> DataFrame:
    languages = dim_movie.where(F.col("languages").isNotNull()).select("movie_id", "languages")
    return (
        languages.join(fact.select("movie_id"), "movie_id", "left_semi")
        .groupBy("languages")
        .agg(_estimate("movie_id", rsd).alias("movie_count"))
    )


def approx_top_genres(
    fact: DataFrame, dim_genre: DataFrame, k: int = 10, nulls: str = NULLS_LAST, rsd: float = PRECISE_RSD
) -> DataFrame:
    """Top genres by exact mean rating, with estimated distinct film counts."""
    figures = (
        with_genre_names(fact.select(genre_key(fact), "movie_id", "avg_rating", "total_votes"), dim_genre)
        .groupBy("genre_name")
        .agg(
            _estimate("movie_id", rsd).alias("number_of_movies"),
            mean(F.col("avg_rating")).alias("average_rating"),
            F.sum("total_votes").cast("bigint").alias("total_votes"),
        )
    )
    return top_k(figures, [descending("average_rating", nulls), ascending("genre_name")], k)


def approx_prolific_people(fact: DataFrame, dim_person: DataFrame, k: int = 10, rsd: float = WIDE_RSD) -> DataFrame:
    """Top (name, cast category) groups by estimated distinct films, with exact mean rating.

    There can be a group per person, so the sketch uses the smaller 5% size.
    """
    people = dim_person.select("person_id", "name")
    groups = (
        fact.select("person_id", "role_category", "movie_id", "avg_rating").join(people, "person_id")
        .groupBy("name", "role_category")
        .agg(
            _estimate("movie_id", rsd).alias("number_of_movies"),
            mean(F.col("avg_rating")).alias("average_movie_rating"),
        )
    )
    order = [descending("number_of_movies"), ascending("name"), ascending("role_category")]
    return top_k(groups, order, k)
