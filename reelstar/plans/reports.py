"""The dashboard reports over the star schema.

Each report takes star tables and returns a lazy DataFrame.  Averages are the
exact sum divided by the count, as doubles; counts and sums are bigint.  A
film's figures repeat on each of its fact rows, so sums and means weigh a film
by its number of fact rows (and twice more when its id is delivered twice),
exactly as a join of the fact to its dimension does.

Plan shape: the fact comes partitioned by film id.  Each report first reduces
it per film (or per film and group attribute), which needs no shuffle, and
only then joins the dimension, so the shuffles carry one row per film rather
than one per fact row.  Distinct film counts per group are planned as
partial aggregates over ``(group, film)``; a hot group is merged map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reelstar.functions import bucket, mean_of_sums, parse_money, trimmed
from reelstar.operators import NULLS_LAST, ascending, descending, lookup, spread, top_k
from reelstar.plans.star import HOT_FILM_ROWS, SALT, dealt, hot_films, repeated


def film_figures(fact: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` (which include the film id): partial sums and counts of the film figures."""
    gross = parse_money(F.col("worldwide_gross_income"))
    return fact.groupBy(*keys).agg(
        F.sum("avg_rating").alias("rating_sum"),
        F.count("avg_rating").alias("rating_n"),
        F.sum("total_votes").alias("votes_sum"),
        F.count("total_votes").alias("votes_n"),
        F.sum(gross).alias("gross_sum"),
        F.count(gross).alias("gross_n"),
    )


def top_movies_all(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Mean rating and summed votes per title, over fact rows paired with film rows."""
    per_film = film_figures(fact, "movie_id")
    titles = dim_movie.select("movie_id", "title")
    return (
        per_film.join(titles, "movie_id")
        .groupBy("title")
        .agg(
            mean_of_sums(F.col("rating_sum"), F.col("rating_n")).alias("average_rating"),
            F.sum("votes_sum").cast("bigint").alias("total_votes"),
        )
    )


def top_movies(fact: DataFrame, dim_movie: DataFrame, k: int = 10, nulls: str = NULLS_LAST) -> DataFrame:
    """Top ``k`` titles by mean rating, then summed votes; ties by title."""
    order = [descending("average_rating", nulls), descending("total_votes", nulls), ascending("title")]
    return top_k(top_movies_all(fact, dim_movie), order, k)


def people_film_counts(fact: DataFrame, dim_person: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct films and mean rating per (name, cast category); namesakes merge."""
    per_film = film_figures(fact, "person_id", "role_category", "movie_id")
    people = spread(dim_person.select("person_id", "name"), tasks, "person_id")
    return (
        per_film.join(people, "person_id")
        .groupBy("name", "role_category")
        .agg(
            F.count_distinct("movie_id").cast("bigint").alias("number_of_movies"),
            mean_of_sums(F.col("rating_sum"), F.col("rating_n")).alias("average_movie_rating"),
        )
    )


def prolific_people(fact: DataFrame, dim_person: DataFrame, k: int = 10, tasks: int | None = None) -> DataFrame:
    """Top ``k`` (name, cast category) groups by distinct films."""
    order = [descending("number_of_movies"), ascending("name"), ascending("role_category")]
    return top_k(people_film_counts(fact, dim_person, tasks), order, k)


def genre_key(fact: DataFrame) -> str:
    """The fact's genre column: the name itself on natural-key rows, else the id."""
    return "genre_name" if "genre_name" in fact.columns else "genre_id"


def with_genre_names(rows: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """``rows`` with ``genre_name``: as carried, or looked up by ``genre_id``."""
    if "genre_name" in rows.columns:
        return rows
    return rows.join(lookup(dim_genre), "genre_id")


def genre_figures(fact: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Distinct films, mean rating and summed votes per genre name."""
    per_film = film_figures(fact, genre_key(fact), "movie_id")
    return (
        with_genre_names(per_film, dim_genre)
        .groupBy("genre_name")
        .agg(
            F.count_distinct("movie_id").cast("bigint").alias("number_of_movies"),
            mean_of_sums(F.col("rating_sum"), F.col("rating_n")).alias("average_rating"),
            F.sum("votes_sum").cast("bigint").alias("total_votes"),
        )
    )


def rank_genres(figures: DataFrame, k: int = 10, nulls: str = NULLS_LAST) -> DataFrame:
    """Top ``k`` genres by mean rating; ties by genre name."""
    return top_k(figures, [descending("average_rating", nulls), ascending("genre_name")], k)


def top_genres(fact: DataFrame, dim_genre: DataFrame, k: int = 10, nulls: str = NULLS_LAST) -> DataFrame:
    return rank_genres(genre_figures(fact, dim_genre), k, nulls)


def rating_distribution(fact: DataFrame) -> DataFrame:
    """Rated fact rows (not films) per whole rating point, ascending."""
    return (
        fact.where(F.col("avg_rating").isNotNull())
        .groupBy(F.floor("avg_rating").cast("int").alias("rating_bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("number_of_movies"))
        .orderBy("rating_bucket")
    )


def duration_distribution(dim_movie: DataFrame, width: int = 30) -> DataFrame:
    """Film rows with a running time per ``width``-minute bucket, ascending."""
    return (
        dim_movie.where(F.col("duration").isNotNull())
        .groupBy(bucket(F.col("duration"), width).alias("duration_bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("number_of_movies"))
        .orderBy("duration_bucket")
    )


def company_performance_all(fact: DataFrame, dim_movie: DataFrame, min_movies: int = 3) -> DataFrame:
    """Per production company with at least ``min_movies`` films: mean gross, rating and votes."""
    per_film = film_figures(fact, "movie_id")
    companies = dim_movie.where(F.col("production_company").isNotNull()).select(
        "movie_id", "production_company"
    )
    return (
        per_film.join(companies, "movie_id")
        .groupBy("production_company")
        .agg(
            F.count_distinct("movie_id").cast("bigint").alias("movies_produced"),
            mean_of_sums(F.col("gross_sum"), F.col("gross_n")).alias("avg_revenue"),
            mean_of_sums(F.col("rating_sum"), F.col("rating_n")).alias("avg_rating"),
            mean_of_sums(F.col("votes_sum"), F.col("votes_n")).alias("avg_engagement"),
        )
        .where(F.col("movies_produced") >= min_movies)
    )


def company_performance(
    fact: DataFrame, dim_movie: DataFrame, min_movies: int = 3, k: int = 10, nulls: str = NULLS_LAST
) -> DataFrame:
    """Top ``k`` companies by mean parsed gross; ties by company name."""
    order = [descending("avg_revenue", nulls), ascending("production_company")]
    return top_k(company_performance_all(fact, dim_movie, min_movies), order, k)


def _dated_films(fact: DataFrame, dim_time: DataFrame, *parts: str) -> DataFrame:
    films = fact.where(F.col("time_id").isNotNull()).select("time_id", "movie_id").distinct()
    calendar = dim_time.select("time_id", *parts)
    return films.join(lookup(calendar), "time_id")


def releases_by_month(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Distinct dated films per calendar month, all years pooled."""
    return (
        _dated_films(fact, dim_time, "month")
        .groupBy("month")
        .agg(F.count_distinct("movie_id").cast("bigint").alias("releases"))
    )


def releases_by_year_month(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Distinct dated films per calendar year and month."""
    return (
        _dated_films(fact, dim_time, "year", "month")
        .groupBy("year", "month")
        .agg(F.count_distinct("movie_id").cast("bigint").alias("releases"))
    )


def language_markets(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Distinct films per whole, unsplit language string."""
    films = fact.select("movie_id").distinct()
    languages = dim_movie.where(F.col("languages").isNotNull()).select("movie_id", "languages")
    return (
        films.join(languages, "movie_id")
        .groupBy("languages")
        .agg(F.count_distinct("movie_id").cast("bigint").alias("movie_count"))
    )


def country_markets(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Distinct films per whole, unsplit country string, through the location dimension."""
    films = fact.where(F.col("location_id").isNotNull()).select("location_id", "movie_id").distinct()
    return (
        films.join(lookup(dim_location), "location_id")
        .groupBy("country")
        .agg(F.count_distinct("movie_id").cast("bigint").alias("movie_count"))
    )


def director_genre_films(fact: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Distinct films per (fact person, genre name)."""
    pairs = fact.select("person_id", genre_key(fact), "movie_id").distinct()
    return (
        with_genre_names(pairs, dim_genre)
        .groupBy("person_id", "genre_name")
        .agg(F.count_distinct("movie_id").cast("bigint").alias("films"))
    )


def decade_ratings(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Distinct films, mean rating and summed votes per release decade; undated rows drop out."""
    figures = film_figures(fact.where(F.col("time_id").isNotNull()), "time_id", "movie_id")
    return (
        figures.join(lookup(dim_time.select("time_id", "year")), "time_id")
        .groupBy(bucket(F.col("year"), 10).alias("decade"))
        .agg(
            F.count_distinct("movie_id").cast("bigint").alias("number_of_movies"),
            mean_of_sums(F.col("rating_sum"), F.col("rating_n")).alias("average_rating"),
            F.sum("votes_sum").cast("bigint").alias("total_votes"),
        )
    )


def market_revenue(film: DataFrame) -> DataFrame:
    """Revenue by single language and release month, with totals where either is NULL.

    A film counts once in each row with each of its amounts, whatever number of
    its languages and repeated rows the row covers.
    """
    sold = film.select(
        "id",
        F.month("date_published").alias("month"),
        parse_money(F.col("worlwide_gross_income")).alias("amount"),
        F.array_distinct(F.transform(F.split("languages", ","), trimmed)).alias("names"),
    ).where("month is not null and amount is not null")
    spoken = sold.select("id", "month", "amount", F.explode("names").alias("language")).where("language <> ''")
    both = F.array(*(F.struct(a.alias("language"), b.alias("month")) for a in (F.col("language"), F.lit(None).cast("string")) for b in (F.col("month"), F.lit(None).cast("int"))))
    once = spoken.select("id", "amount", F.explode(both).alias("market")).select("market.*", "id", "amount").distinct()
    films = once.groupBy("language", "month", "id").agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("amounts"))
    return films.groupBy("language", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        (F.sum("revenue").cast("double") / F.sum("amounts")).alias("average_revenue"),
    )


def career_profiles(
    film: DataFrame, film_director: DataFrame, film_role: DataFrame, film_rating: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Every credited person's films directed and acted in, their dates and mean rating.

    A film's dates and ratings are gathered once before its people join them.
    """

    def credited(rows: DataFrame, flag: str) -> DataFrame:
        people = rows.where(F.col("name_id").isNotNull()).select("movie_id", F.col("name_id").alias("person_id"))
        return people.select("*", F.lit(int(flag == "director")).alias("directed"), F.lit(int(flag == "cast")).alias("acted"))

    credits = credited(film_director, "director").unionByName(credited(film_role, "cast"))
    credits = spread(credits, tasks, "movie_id", "person_id").groupBy("movie_id", "person_id").agg(F.max("directed").alias("directed"), F.max("acted").alias("acted"))
    films = spread(film.select(F.col("id").alias("movie_id"), "date_published"), tasks, "movie_id")
    dates = films.groupBy("movie_id").agg(F.min("date_published").alias("first"), F.max("date_published").alias("last"))
    ratings = film_rating.where(F.col("avg_rating").isNotNull()).select("movie_id", "avg_rating").distinct()
    ratings = ratings.groupBy("movie_id").agg(F.sum("avg_rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_n"))
    return (
        credits.join(dates.join(ratings, "movie_id", "left"), "movie_id")
        .groupBy("person_id")
        .agg(
            F.sum("directed").cast("bigint").alias("films_directed"),
            F.sum("acted").cast("bigint").alias("films_acted"),
            F.count(F.lit(1)).cast("bigint").alias("films"),
            F.min("first").alias("first_release"),
            F.max("last").alias("last_release"),
            mean_of_sums(F.col("rating_sum"), F.col("rating_n")).alias("average_rating"),
        )
    )


def director_cast_pairs(
    film: DataFrame, film_director: DataFrame, film_role: DataFrame, film_rating: DataFrame, hot_rows: int = HOT_FILM_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Every director and cast member who share films, with the films' number and mean rating.

    A film's ratings are summed before its people meet.  The cast of a film with
    many credits is dealt over splits, each of which its directors join.
    """

    def credited(rows: DataFrame, role: str) -> DataFrame:
        people = rows.where("name_id is not null").select("movie_id", F.col("name_id").alias(role))
        return spread(people, tasks, "movie_id", role).distinct()

    ratings = film_rating.where("avg_rating is not null").select("movie_id", "avg_rating").distinct()
    ratings = ratings.groupBy("movie_id").agg(F.sum("avg_rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_n"))
    directors = credited(film_director, "director_id")
    films = spread(film.select(F.col("id").alias("movie_id")), tasks, "movie_id")
    directors = directors.join(films, "movie_id", "left_semi").join(ratings, "movie_id", "left")
    hot = hot_films(film_role.select("movie_id"), hot_rows)
    cast = spread(dealt(credited(film_role, "cast_id"), hot, "cast_id"), tasks, "movie_id", SALT)
    pairs = cast.join(repeated(directors, hot), ["movie_id", SALT]).where("director_id <> cast_id")
    return (
        spread(pairs, tasks, "director_id", "cast_id")
        .groupBy("director_id", "cast_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("films"),
            mean_of_sums(F.col("rating_sum"), F.col("rating_n")).alias("average_rating"),
        )
    )


PERIOD_DAYS = 365


def busiest_periods(film: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Per company, the most distinct films released within ``days`` days, and when that period began first.

    Of a film's release dates in a period, the first one counts.  So a release on
    day d counts for the periods that begin after the film's release before it, and
    at most ``days - 1`` days before d.  Adding up where these ranges begin and end
    gives the films of every period.  They are summed by company and day before the
    window, so a company has one row a calendar day at most, however many films.
    """
    releases = film.where(F.col("production_company").isNotNull() & F.col("date_published").isNotNull()).select(
        "production_company", "id", F.unix_date("date_published").alias("day")
    ).distinct()
    before = F.lag("day").over(Window.partitionBy("production_company", "id").orderBy("day"))
    begins = F.greatest(F.col("day") - days + 1, F.coalesce(before + 1, F.col("day") - days + 1))
    none = F.lit(None).cast("int")
    events = F.array(
        F.struct(F.col("begins").alias("day"), F.lit(1).alias("change"), none.alias("release")),
        F.struct(F.col("day").alias("day"), F.lit(0).alias("change"), F.col("day").alias("release")),
        F.struct((F.col("day") + 1).alias("day"), F.lit(-1).alias("change"), none.alias("release")),
    )
    by_day = (
        releases.withColumn("begins", begins)
        .select("production_company", F.explode(events).alias("e"))
        .groupBy("production_company", "e.day")
        .agg(F.sum("e.change").alias("change"), F.max("e.release").alias("release"))
    )
    in_order = Window.partitionBy("production_company").orderBy("day")
    periods = by_day.select(
        "production_company",
        "release",
        F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("films"),
        F.max("release").over(in_order.rangeBetween(0, days - 1)).alias("last"),
    )
    best = periods.where("release is not null").groupBy("production_company").agg(
        F.max(F.struct("films", (-F.col("release")).alias("first"), "last")).alias("best")
    )
    return best.select(
        "production_company",
        F.col("best.films").cast("bigint").alias("films"),
        F.date_from_unix_date(-F.col("best.first")).alias("first_release"),
        F.date_from_unix_date("best.last").alias("last_release"),
    )


def figure_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report figures that are added, removed or changed from one dashboard to the next.

    Sums of the same numbers may differ in their last digits with the order of
    adding, so means within one part in 10**12 are equal.  NULL is a value of its own.
    """
    sides = before.withColumn("side", F.lit("old")).unionByName(after.withColumn("side", F.lit("new")))
    held = {side: F.bool_or(F.col("side") == side).alias(f"has_{side}") for side in ("old", "new")}
    values = {side: F.max(F.when(F.col("side") == side, F.col("value"))).alias(f"{side}_value") for side in ("old", "new")}
    both = sides.groupBy("report", "group_values", "measure").agg(*held.values(), *values.values())
    old, new = F.col("old_value"), F.col("new_value")
    near = F.col("measure").rlike("^(average|avg)_") & (F.abs(old - new) <= 1e-12 * F.greatest(F.abs(old), F.abs(new)))
    change = (
        F.when(~F.col("has_old"), "added").when(~F.col("has_new"), "removed").when(~(old.eqNullSafe(new) | F.coalesce(near, F.lit(False))), "changed")
    )
    rows = both.withColumn("change", change).where("change is not null")
    return rows.select("report", "group_values", "measure", "change", "old_value", "new_value")
