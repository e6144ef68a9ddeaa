"""How ratings and votes spread within each genre, from small stored summaries.

One quantile sketch for each genre, release month and measure is written.
Sketches can be merged, so any period of whole months is answered from them,
without reading a film again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Size of a sketch: with it, ranks are off by less than half a hundredth, and up to so many values are kept as they are.
SKETCH_SIZE = 800
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def monthly_summaries(film: DataFrame, film_genre: DataFrame, film_rating: DataFrame) -> DataFrame:
    """``genre``, ``month`` (its first day), ``measure``, ``items`` and their ``sketch``.

    An item is a distinct genre, month, film and value, none of them NULL.
    """
    months = film.select(F.col("id").alias("movie_id"), F.trunc("date_published", "month").alias("month")).dropna().distinct()
    values = film_rating.select(
        "movie_id", F.col("avg_rating").cast("double").alias("rating"), F.col("total_votes").cast("double").alias("votes")
    ).unpivot("movie_id", ["rating", "votes"], "measure", "value").dropna().distinct()
    genres = film_genre.select("movie_id", "genre").dropna().distinct()
    return (
        months.join(values, "movie_id")
        .join(genres, "movie_id")
        .groupBy("genre", "month", "measure")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.call_function("kll_sketch_agg_double", F.col("value"), F.lit(SKETCH_SIZE)).alias("sketch"),
        )
    )


def spread(summaries: DataFrame, *by: str) -> DataFrame:
    """Items and quantiles of each group of ``by``, from the summaries of its months alone."""
    merged = summaries.groupBy(*by).agg(
        F.sum("items").alias("items"), F.call_function("kll_merge_agg_double", F.col("sketch"), F.lit(SKETCH_SIZE)).alias("sketch")
    )
    quantiles = [F.call_function("kll_sketch_get_quantile_double", F.col("sketch"), F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select(*by, "items", *quantiles)


def rating_quantiles(summaries: DataFrame) -> DataFrame:
    """The spread in each genre by release year, and over all years with a NULL year."""
    yearly = spread(summaries.withColumn("year", F.year("month")), "genre", "year", "measure")
    always = spread(summaries, "genre", "measure").withColumn("year", F.lit(None).cast("int"))
    return yearly.unionByName(always)
