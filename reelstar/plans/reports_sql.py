"""The reports, audits and diagnostics stated in plain SQL over the star.

DuckDB SQL, run by the tests next to the Spark plans.  Means are written as
the exact sum cast to double over the count, as in the Spark plans.
"""

from __future__ import annotations

from reelstar.plans.star_sql import PERSON_CHECKS_SQL, with_star


RATING_DISTRIBUTION_SQL = with_star("""
SELECT CAST(FLOOR(avg_rating) AS INTEGER) AS rating_bucket, CAST(COUNT(*) AS BIGINT) AS number_of_movies
FROM fact_movies WHERE avg_rating IS NOT NULL
GROUP BY 1 ORDER BY 1
""")

DURATION_DISTRIBUTION_SQL = with_star("""
SELECT CAST(FLOOR(duration / 30) * 30 AS INTEGER) AS duration_bucket, CAST(COUNT(*) AS BIGINT) AS number_of_movies
FROM dim_movie WHERE duration IS NOT NULL
GROUP BY 1 ORDER BY 1
""")

# Parsed gross: '$' and ',' removed, trimmed, then a signed decimal number.
GROSS_SQL = """
CASE WHEN regexp_full_match(trim(regexp_replace({col}, '[$,]', '', 'g')),
                            '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
     THEN try_cast(trim(regexp_replace({col}, '[$,]', '', 'g')) AS DECIMAL(18,2)) END
"""


RELEASES_BY_YEAR_MONTH_SQL = with_star("""
SELECT t.year, t.month, CAST(COUNT(DISTINCT f.movie_id) AS BIGINT) AS releases
FROM fact_movies f JOIN dim_time t ON f.time_id = t.time_id
GROUP BY t.year, t.month
""")


COUNTRY_MARKETS_SQL = with_star("""
SELECT l.country, CAST(COUNT(DISTINCT f.movie_id) AS BIGINT) AS movie_count
FROM fact_movies f JOIN dim_location l ON f.location_id = l.location_id
GROUP BY l.country
""")

DIRECTOR_GENRE_FILMS_SQL = with_star("""
SELECT f.person_id, g.genre_name, CAST(COUNT(DISTINCT f.movie_id) AS BIGINT) AS films
FROM fact_movies f JOIN dim_genre g ON f.genre_id = g.genre_id
GROUP BY f.person_id, g.genre_name
""")

FACT_FANOUT_SQL = with_star("""
SELECT movie_id,
       CAST(COUNT(*) AS BIGINT) AS fact_rows,
       CAST(COUNT(DISTINCT person_id) AS BIGINT) AS people,
       CAST(COUNT(DISTINCT genre_id) AS BIGINT) AS genres,
       CAST(COUNT(DISTINCT role_category) AS BIGINT) AS categories
FROM fact_movies GROUP BY movie_id
""")

FILM_COVERAGE_SQL = with_star("""
SELECT f.id,
       f.id IN (SELECT movie_id FROM film_director) AS has_director,
       f.id IN (SELECT movie_id FROM film_role) AS has_cast,
       f.id IN (SELECT movie_id FROM film_genre WHERE genre IS NOT NULL) AS has_genre,
       f.id IN (SELECT movie_id FROM film_rating) AS has_rating,
       f.id IN (SELECT movie_id FROM fact_movies) AS in_fact
FROM (SELECT DISTINCT id FROM film) f
""")

GROSS_PARSE_SQL = f"""
SELECT id, worlwide_gross_income, {GROSS_SQL.format(col="worlwide_gross_income")} AS gross FROM film
"""

YEAR_MISMATCH_AUDIT_SQL = """
SELECT id, year, CAST(year(date_published) AS INTEGER) AS release_year,
       CAST(year(date_published) - year AS INTEGER) AS year_gap
FROM film
WHERE year IS NOT NULL AND date_published IS NOT NULL AND year <> year(date_published)
"""

TITLE_COLLISIONS_SQL = """
SELECT title, CAST(COUNT(DISTINCT id) AS BIGINT) AS film_count
FROM film GROUP BY title HAVING COUNT(DISTINCT id) >= 2
"""

NAMESAKES_SQL = with_star("""
SELECT name, CAST(COUNT(DISTINCT person_id) AS BIGINT) AS person_count
FROM dim_person WHERE name IS NOT NULL
GROUP BY name HAVING COUNT(DISTINCT person_id) >= 2
""")


def _key_audit(table: str, key: list[str]) -> str:
    cols = ", ".join(key)
    nulls = " OR ".join(f"{c} IS NULL" for c in key)
    return f"""
SELECT {cols}, CAST(COUNT(*) AS BIGINT) AS row_count
FROM {table} GROUP BY {cols} HAVING COUNT(*) > 1 OR {nulls}
"""


FILM_KEY_AUDIT_SQL = _key_audit("film", ["id"])
PERSON_KEY_AUDIT_SQL = with_star(_key_audit("person_loaded", ["id"]))
DIRECTOR_KEY_AUDIT_SQL = _key_audit("film_director", ["movie_id", "name_id"])
ROLE_KEY_AUDIT_SQL = _key_audit("film_role", ["movie_id", "name_id"])
GENRE_KEY_AUDIT_SQL = _key_audit("film_genre", ["movie_id", "genre"])
RATING_KEY_AUDIT_SQL = _key_audit("film_rating", ["movie_id"])
FACT_KEY_AUDIT_SQL = with_star(_key_audit("fact_movies", ["movie_id", "person_id", "genre_id"]))

ORPHAN_FACT_ROWS_SQL = with_star("""
SELECT * FROM fact_movies f
WHERE NOT EXISTS (SELECT 1 FROM dim_person p WHERE p.person_id = f.person_id)
""")

_REFERENCES = [
    ("film_director", "movie_id", "film", "id"),
    ("film_director", "name_id", "person_loaded", "id"),
    ("film_role", "movie_id", "film", "id"),
    ("film_role", "name_id", "person_loaded", "id"),
    ("film_rating", "movie_id", "film", "id"),
    ("film_genre", "movie_id", "film", "id"),
    ("fact_movies", "movie_id", "dim_movie", "movie_id"),
    ("fact_movies", "person_id", "dim_person", "person_id"),
    ("fact_movies", "genre_id", "dim_genre", "genre_id"),
    ("fact_movies", "time_id", "dim_time", "time_id"),
    ("fact_movies", "location_id", "dim_location", "location_id"),
]


def _orphans(child: str, col: str, parent: str, key: str) -> str:
    shown = "person" if parent == "person_loaded" else parent
    return f"""
SELECT '{child}.{col}' AS child, '{shown}.{key}' AS parent, CAST(COUNT(*) AS BIGINT) AS orphan_rows
FROM {child} c
WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})
"""


ORPHAN_AUDIT_SQL = with_star(" UNION ALL ".join(_orphans(*r) for r in _REFERENCES))

_NOT_NULL = [
    ("dim_genre", "genre_id"),
    ("dim_location", "location_id"),
    ("dim_movie", "movie_id"),
    ("dim_person", "person_id"),
    ("dim_time", "time_id"),
    ("fact_movies", "movie_id"),
    ("fact_movies", "person_id"),
    ("fact_movies", "genre_id"),
]

NULL_AUDIT_SQL = with_star(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
        for t, c in _NOT_NULL
    )
)

# Declared limits of the input columns: (table, column, length, type rule).
_TYPE_RULES = {
    "int": "NOT (regexp_full_match({c}, '-?[0-9]+') AND try_cast({c} AS INTEGER) IS NOT NULL)",
    "date": "NOT (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "AND substr({c}, 1, 4) <> '0000' AND try_cast({c} AS DATE) IS NOT NULL)",
}


def _bad_values(table: str, column: str, length: int | None, text_type: str | None) -> str:
    checks = []
    if length is not None:
        checks.append(f"length({column}) > {length}")
    if text_type is not None:
        checks.append(_TYPE_RULES[text_type].format(c=column))
    cond = " OR ".join(checks) if checks else "FALSE"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"CAST(COUNT(*) FILTER (WHERE {column} IS NOT NULL AND ({cond})) AS BIGINT) AS bad_values FROM {table}"
    )


# Typed columns of the delivered Parquet inputs break only their length; the
# person columns arrive as text and are checked against their type too.
_AUDITED_COLUMNS = [
    ("film", "id", 10, None), ("film", "title", 200, None), ("film", "year", None, None),
    ("film", "date_published", None, None), ("film", "duration", None, None),
    ("film", "country", 250, None), ("film", "worlwide_gross_income", 30, None),
    ("film", "languages", 200, None), ("film", "production_company", 200, None),
    ("person", "id", 10, None), ("person", "name", 100, None), ("person", "height", None, "int"),
    ("person", "date_of_birth", None, "date"), ("person", "known_for_movies", 100, None),
    ("film_director", "movie_id", 10, None), ("film_director", "name_id", 10, None),
    ("film_role", "movie_id", 10, None), ("film_role", "name_id", 10, None),
    ("film_role", "category", 10, None),
    ("film_genre", "movie_id", 10, None), ("film_genre", "genre", 20, None),
    ("film_rating", "movie_id", 10, None), ("film_rating", "avg_rating", None, None),
    ("film_rating", "total_votes", None, None), ("film_rating", "median_rating", None, None),
]

TYPE_AUDIT_SQL = " UNION ALL ".join(_bad_values(*c) for c in _AUDITED_COLUMNS)

LOAD_PERSON_SQL = with_star("SELECT * FROM person_loaded")

PERSON_REJECTS_SQL = f"""
SELECT id, name, height, date_of_birth, known_for_movies,
       CASE WHEN length(id) > 10 THEN 'id'
            WHEN length(name) > 100 THEN 'name'
            WHEN height IS NOT NULL AND NOT (regexp_full_match(height, '-?[0-9]+')
                 AND try_cast(height AS INTEGER) IS NOT NULL) THEN 'height'
            WHEN date_of_birth IS NOT NULL AND NOT (regexp_full_match(date_of_birth, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND substr(date_of_birth, 1, 4) <> '0000'
                 AND try_cast(date_of_birth AS DATE) IS NOT NULL) THEN 'date_of_birth'
            ELSE 'known_for_movies' END AS reason
FROM person
WHERE NOT ({PERSON_CHECKS_SQL})
"""

LOAD_FILM_SQL = "SELECT * FROM film"
LOAD_FILM_DIRECTOR_SQL = "SELECT * FROM film_director"
LOAD_FILM_ROLE_SQL = "SELECT * FROM film_role"
LOAD_FILM_GENRE_SQL = "SELECT * FROM film_genre"
LOAD_FILM_RATING_SQL = "SELECT * FROM film_rating"
EXPORT_DIM_PERSON_CSV_SQL = with_star("SELECT * FROM dim_person")

STAR_REFRESH_SQL = with_star(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
        for t in ("dim_time", "dim_movie", "dim_person", "dim_genre", "dim_location", "fact_movies")
    )
)

DIRECTOR_CAST_PAIRS_SQL = """
WITH shared AS (
    SELECT DISTINCT d.movie_id, d.name_id AS director_id, r.name_id AS cast_id
    FROM film_director d JOIN film_role r USING (movie_id)
    WHERE d.name_id <> r.name_id AND d.movie_id IN (SELECT id FROM film)
), ratings AS (
    SELECT DISTINCT movie_id, avg_rating FROM film_rating WHERE avg_rating IS NOT NULL
)
SELECT director_id, cast_id, count(DISTINCT movie_id) AS films, avg(avg_rating) AS average_rating
FROM shared LEFT JOIN ratings USING (movie_id)
GROUP BY director_id, cast_id
"""
