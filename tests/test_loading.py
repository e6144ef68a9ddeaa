"""Load policies, the landing CSV dialect and the scalar conversions behind them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelstar.functions import date_key, parse_money, text_to_type
from reelstar.schemas import DIM_PERSON, FILM_RATING, PERSON, RAGGED, STRICT, TOLERANT
from reelstar.sources import loading
from reelstar.sources.landing import read_landing, write_landing

HEADER = "movie_id,avg_rating,total_votes,median_rating\n"

LOAD, ABORT, SKIP = "load", "abort", "skip"

# One ratings line per case, with the outcome under each policy.
CASES = [
    ("m1,8.0,100,8", (LOAD, LOAD, LOAD), ("m1", Decimal("8.0"), 100, 8)),
    ('"m1","8.0","100","8"', (LOAD, LOAD, LOAD), ("m1", Decimal("8.0"), 100, 8)),
    ("m1,,\\N,8", (LOAD, LOAD, LOAD), ("m1", None, None, 8)),
    ("m1,8.0", (ABORT, SKIP, LOAD), ("m1", Decimal("8.0"), None, None)),
    ("m1,8.0,100,8,extra", (ABORT, SKIP, LOAD), ("m1", Decimal("8.0"), 100, 8)),
    ("m1,high,100,8", (ABORT, SKIP, ABORT), None),
    ("m1,100.0,100,8", (ABORT, SKIP, ABORT), None),
    ("m1,8.0,NULL,8", (ABORT, SKIP, ABORT), None),
    ("m1234567890,8.0,100,8", (ABORT, SKIP, ABORT), None),
]


def _write(folder, name, text):
    path = f"{folder}/{name}.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.mark.parametrize("policy_index, policy", [(0, STRICT), (1, TOLERANT), (2, RAGGED)])
@pytest.mark.parametrize("line, outcomes, row", CASES)
def test_ratings_line(spark, scratch, policy_index, policy, line, outcomes, row):
    raw = read_landing(spark, _write(scratch, "film_rating", HEADER + line + "\n"), FILM_RATING)
    loaded = loading.load(raw, FILM_RATING, policy)
    outcome = outcomes[policy_index]
    if outcome == ABORT:
        with pytest.raises(PySparkException):
            loaded.collect()
    elif outcome == SKIP:
        assert loaded.collect() == []
        assert loading.rejects(raw, FILM_RATING).count() == 1
    else:
        assert [tuple(r) for r in loaded.collect()] == [row]


def test_header_only_file_loads_nothing(spark, scratch):
    raw = read_landing(spark, _write(scratch, "film_rating", HEADER), FILM_RATING)
    assert loading.load(raw, FILM_RATING, STRICT).count() == 0


def test_tolerant_rejects_carry_reason(spark, scratch):
    text = "id,name,height,date_of_birth,known_for_movies\nd1,Ann,tall,1970-03-01,\nd2,Bo,180,1970-02-30,\nd3,Cy,,,\n"
    raw = read_landing(spark, _write(scratch, "person", text), PERSON)
    assert [r.id for r in loading.load(raw, PERSON, TOLERANT).collect()] == ["d3"]
    reasons = {r.id: r.reason for r in loading.rejects(raw, PERSON).collect()}
    assert reasons == {"d1": "height", "d2": "date_of_birth"}


def test_csv_dialect_edge_cases(spark, scratch):
    # Made-up names exercising quoting, white space and non-ASCII text.
    text = (
        "id,name,height,date_of_birth,known_for_movies\n"
        'p1,"Doe, Jane",160,,\n'
        'p2,"Say ""hi""",,,\n'
        'p3,"two\nlines",,,\n'
        'p4,"",,,\n'
        "p5,  spaced  ,,,\n"
        "p6,Zoë Ærø 山田,,,\n"
    )
    raw = read_landing(spark, _write(scratch, "person", text), PERSON)
    got = {r.id: r.name for r in loading.load(raw, PERSON, STRICT).collect()}
    assert got == {
        "p1": "Doe, Jane",
        "p2": 'Say "hi"',
        "p3": "two\nlines",
        "p4": "",
        "p5": "  spaced  ",
        "p6": "Zoë Ærø 山田",
    }


def test_export_and_reload_round_trip(spark, scratch):
    rows = [
        ("p1", "Doe, Jane", 160, dt.date(1970, 1, 2), "m1,m2"),
        ("p2", "", 0, None, None),
        ("p3", " padded ", None, None, 'say "x"'),
        ("p4", "line\nbreak", 170, dt.date(2000, 2, 29), "Zoë"),
    ]
    df = spark.createDataFrame(rows, DIM_PERSON.schema)
    path = f"{scratch}/export"
    write_landing(df.repartition(2), path)
    back = loading.load_strict(read_landing(spark, path, DIM_PERSON), DIM_PERSON)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


@pytest.mark.parametrize(
    "text, amount",
    [
        (" 1234", Decimal("1234.00")),
        ("1.005", Decimal("1.01")),
        ("1e3", Decimal("1000.00")),
        ("-5", Decimal("-5.00")),
        ("$ 1,000", Decimal("1000.00")),
        ("$4000", Decimal("4000.00")),
        ("INR 500", None),
        ("", None),
        ("1 000", None),
        ("NULL", None),
        ("12345678901234567", None),
        (None, None),
    ],
)
def test_parse_money(spark, text, amount):
    got = spark.createDataFrame([(text,)], "t string").select(parse_money(F.col("t"))).first()[0]
    assert got == amount


@pytest.mark.parametrize(
    "text, value",
    [
        ("2019-02-03", dt.date(2019, 2, 3)),
        ("2019", None),
        ("2019-2-3", None),
        ("2019-02-30", None),
        ("0000-00-00", None),
    ],
)
def test_text_to_date(spark, text, value):
    spec = PERSON.column("date_of_birth")
    got = spark.createDataFrame([(text,)], "t string").select(text_to_type(F.col("t"), spec)).first()[0]
    assert got == value


def test_date_key(spark):
    got = spark.createDataFrame([(dt.date(2018, 12, 31),)], "d date").select(date_key(F.col("d"))).first()[0]
    assert got == 20181231
