"""Physical plan shape of the queries: no per-row Python, no all-pairs joins, pruned scans."""

from __future__ import annotations

import re

import pytest

from reelstar import jobs
from reelstar.schemas import STAR

READ_ONLY_QUERIES = [
    "film_key_audit", "person_key_audit", "director_key_audit", "role_key_audit", "genre_key_audit",
    "rating_key_audit", "fact_key_audit", "orphan_audit", "orphan_fact_rows", "dimension_name_audit",
    "null_audit", "type_audit", "gross_parse", "film_coverage", "fact_fanout", "year_mismatch_audit",
    "title_collisions", "namesakes", "dim_time", "dim_movie", "dim_person", "dim_genre", "dim_location",
    "fact_movies", "top_movies", "top_movies_nulls_first", "prolific_people", "people_film_counts",
    "top_genres", "top_genres_nulls_first", "rating_distribution", "duration_distribution",
    "company_performance", "company_performance_nulls_first", "company_performance_all",
    "releases_by_month", "releases_by_year_month", "language_markets", "country_markets",
    "director_genre_films", "approx_releases_by_month", "approx_language_markets", "approx_top_genres",
    "approx_prolific_people",
]

TOP_K = ["top_movies", "top_genres", "prolific_people", "company_performance", "approx_top_genres"]

# Only the name-folding audit runs Python (an Arrow-batched pandas UDF).
PYTHON_ALLOWED = {"dimension_name_audit"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    star = jobs.Catalogue(spark, root)  # the star's own jobs return written tables
    return {name: plan(getattr(star, name) if name in STAR else getattr(jobs, name)(spark, root)) for name in READ_ONLY_QUERIES}


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cartesian_or_row_python(plans, name):
    p = plans[name]
    assert "CartesianProduct" not in p
    assert "BroadcastNestedLoopJoin" not in p
    assert "BatchEvalPython" not in p
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in p


@pytest.mark.parametrize("name", TOP_K)
def test_top_k_is_not_a_full_sort(plans, name):
    assert "TakeOrderedAndProject" in plans[name]


def test_duration_distribution_reads_one_column_with_pushed_filter(plans):
    p = plans["duration_distribution"]
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", p) == ["struct<duration:int>"]
    assert "IsNotNull(duration)" in p


def test_fact_scans_are_pruned(plans):
    reads = re.findall(r"ReadSchema: (struct<[^>]*>)", plans["fact_movies"])
    assert reads
    for schema in reads:
        assert "title" not in schema
        assert "production_company" not in schema
        assert "languages" not in schema


def test_release_reports_push_the_date_filter(plans):
    assert "IsNotNull(date_published)" in plans["releases_by_month"]
