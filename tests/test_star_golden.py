"""The star and its reports over the eight-film catalogue, against hand-derived rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from golden import catalogue
from reelstar.plans import audits, reports
from reelstar.plans import star as star_plan
from reelstar.sources.tables import staged


def build(spark, folder, **changes):
    loaded = staged(catalogue(spark, folder, **changes))
    return loaded, star_plan.build_star(loaded)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return build(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def close(got, want):
    """Rows equal, doubles compared to 1e-9 relative."""
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9), (g, w)
            else:
                assert a == b, (g, w)


def test_dim_time_keys(golden):
    _, star = golden
    got = sorted(rows(star.dim_time))
    assert [r[0] for r in got] == [20170115, 20180601, 20180602, 20181231, 20190120, 20191201]
    assert got[3] == (20181231, dt.date(2018, 12, 31), 2018, 12, 31)


def test_dim_movie_keeps_every_film(golden):
    _, star = golden
    assert star.dim_movie.count() == 8
    gamma = star.dim_movie.where("movie_id = 'm4'").first()
    assert tuple(gamma) == ("m4", "Gamma", None, None, None)


def test_dim_person_defaults_unknown_height_to_zero(golden):
    _, star = golden
    heights = dict(rows(star.dim_person.select("person_id", "height")))
    assert heights == {"d1": 170, "d2": 0, "d3": 180, "a1": 175, "a2": 0, "a3": 0}


def test_dim_genre_numbered_by_name(golden):
    _, star = golden
    assert sorted(rows(star.dim_genre)) == [
        (1, "Action"), (2, "Comedy"), (3, "Drama"), (4, "Horror"), (5, "Western")
    ]


def test_dim_location_keeps_country_lists_whole(golden):
    _, star = golden
    assert sorted(rows(star.dim_location)) == [(1, "India"), (2, "UK"), (3, "USA"), (4, "USA, UK")]


def test_fact_rows(golden):
    _, star = golden
    fact = star.fact_movies
    per_film = dict(rows(fact.groupBy("movie_id").count()))
    assert per_film == {"m1": 8, "m2": 1, "m3": 1, "m4": 1, "m8": 1}
    people = {r[0] for r in rows(fact.select("person_id").distinct())}
    assert people == {"d1", "d2", "d3"}
    m4 = fact.where("movie_id = 'm4'").first()
    assert tuple(m4) == ("m4", "d2", 4, None, None, "actress", None, None, None, None)
    m2 = fact.where("movie_id = 'm2'").first()
    assert tuple(m2) == ("m2", "d1", 3, 20181231, 4, "actor", Decimal("6.5"), 50, 7, "$ 4000")


def test_fact_key_audit_flags_cast_categories(golden):
    _, star = golden
    got = rows(audits.fact_key_audit(star.fact_movies))
    assert len(got) == 4
    assert {r[0] for r in got} == {"m1"}
    assert {r[3] for r in got} == {2}


def test_top_movies(golden):
    _, star = golden
    got = rows(reports.top_movies(star.fact_movies, star.dim_movie))
    close(got, [("Alpha", 7.7, 810), ("Golf", 6.5, 60), ("Beta", 6.5, 50), ("Gamma", None, None)])


def test_prolific_people(golden):
    _, star = golden
    got = rows(reports.prolific_people(star.fact_movies, star.dim_person))
    close(got, [("Ann", "actor", 3, 6.95), ("Bo", "actor", 2, 7.5), ("Bo", "actress", 2, 8.0), ("Ann", "actress", 1, 8.0)])


def test_top_genres(golden):
    _, star = golden
    got = rows(reports.top_genres(star.fact_movies, star.dim_genre))
    close(got, [("Comedy", 2, 7.7, 460), ("Drama", 2, 7.7, 450), ("Action", 1, 5.3, 10), ("Horror", 1, None, None)])


def test_rating_distribution(golden):
    _, star = golden
    assert rows(reports.rating_distribution(star.fact_movies)) == [(5, 1), (6, 2), (8, 8)]


def test_duration_distribution(golden):
    _, star = golden
    assert rows(reports.duration_distribution(star.dim_movie)) == [(0, 1), (60, 2), (90, 3), (120, 1)]


def test_company_performance(golden):
    _, star = golden
    got = rows(reports.company_performance(star.fact_movies, star.dim_movie))
    close(got, [("Acme", 3, 12000 / 9, 7.58, 86.0)])


def test_releases_by_month(golden):
    _, star = golden
    assert sorted(rows(reports.releases_by_month(star.fact_movies, star.dim_time))) == [(1, 2), (12, 2)]


def test_releases_by_year_month(golden):
    _, star = golden
    got = sorted(rows(reports.releases_by_year_month(star.fact_movies, star.dim_time)))
    assert got == [(2017, 1, 1), (2018, 12, 1), (2019, 1, 1), (2019, 12, 1)]


def test_language_markets(golden):
    _, star = golden
    got = sorted(rows(reports.language_markets(star.fact_movies, star.dim_movie)))
    assert got == [("English", 2), ("English, French", 1), ("Hindi", 1)]


def test_country_markets(golden):
    _, star = golden
    got = sorted(rows(reports.country_markets(star.fact_movies, star.dim_location)))
    assert got == [("India", 1), ("UK", 1), ("USA", 1), ("USA, UK", 1)]


def test_director_genre_films(golden):
    _, star = golden
    got = sorted(rows(reports.director_genre_films(star.fact_movies, star.dim_genre)))
    assert got == [
        ("d1", "Comedy", 1), ("d1", "Drama", 2), ("d2", "Comedy", 2), ("d2", "Drama", 1),
        ("d2", "Horror", 1), ("d3", "Action", 1),
    ]


def test_orphans_none_in_golden(golden):
    loaded, star = golden
    got = dict((r[0], r[2]) for r in rows(audits.orphan_audit(loaded, star)))
    assert got["fact_movies.person_id"] == 0
    assert got["film_role.movie_id"] == 0
    assert audits.orphan_fact_rows(star.fact_movies, star.dim_person).count() == 0


def test_bad_height_skips_person_and_orphans_fact_row(spark, tmp_path):
    bad = "id,name,height,date_of_birth,known_for_movies\n" + "\n".join(
        [
            'd1,Ann,170,1970-03-01,"m1,m2"',
            "d2,Bo,,,",
            "d3,Ann,tall,1980-07-09,m3",
            "a1,Cy,175,,",
            "a2,Di,,1990-01-01,",
            "a3,Ed,,,",
        ]
    ) + "\n"
    loaded, star = build(spark, str(tmp_path), person=bad)
    assert {r[0] for r in rows(star.dim_person.select("person_id"))} == {"d1", "d2", "a1", "a2", "a3"}
    orphans = rows(audits.orphan_fact_rows(star.fact_movies, star.dim_person).select("movie_id", "person_id"))
    assert orphans == [("m3", "d3")]
    got = rows(reports.prolific_people(star.fact_movies, star.dim_person))
    assert got[0][:3] == ("Ann", "actor", 2)
    assert got[0][3] == pytest.approx(7.5)


def test_director_without_person_falls_back_to_cast(spark, tmp_path):
    _, star = build(spark, str(tmp_path), film_director="m5,\n")
    fact = star.fact_movies
    assert fact.count() == 13
    assert rows(fact.where("movie_id = 'm5'").select("person_id", "role_category")) == [("a1", "actor")]


def test_null_genre_joins_dimension_not_fact(spark, tmp_path):
    _, star = build(spark, str(tmp_path), film_genre="m7,\n")
    assert sorted(rows(star.dim_genre), key=lambda r: r[0])[-1] == (6, None)
    assert star.fact_movies.count() == 12


@pytest.mark.parametrize(
    "name, line, audit",
    [
        ("film_director", "m1,d1\n", audits.director_key_audit),
        ("film_role", "m1,a1,actor\n", audits.role_key_audit),
        ("film_genre", "m1,Drama\n", audits.genre_key_audit),
    ],
)
def test_repeated_bridge_row_leaves_fact_alone(spark, tmp_path, golden, name, line, audit):
    loaded, star = build(spark, str(tmp_path), **{name: line})
    _, base = golden
    assert sorted(rows(star.fact_movies)) == sorted(rows(base.fact_movies))
    flagged = rows(audit(getattr(loaded, name)))
    assert len(flagged) == 1 and flagged[0][-1] == 2
