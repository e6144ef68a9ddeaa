"""Declared tables of the film warehouse.

Each table is described once, here, and the description drives loading,
validation, DDL and the audits.  String columns keep their declared length
(``varchar(n)``) even though Spark stores them as plain strings: the loaders
and the type audit enforce it.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    """One declared column: SQL type, optional length limit and default."""

    name: str
    type: str
    length: int | None = None
    default: object = None
    not_null: bool = False

    @property
    def spark_type(self) -> T.DataType:
        return T._parse_datatype_string(self.type)

    @property
    def ddl_type(self) -> str:
        if self.length is not None:
            return f"varchar({self.length})"
        return self.type


@dataclass(frozen=True)
class Reference:
    """A declared foreign key: ``column`` refers to ``parent``.``parent_column``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    references: tuple[Reference, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def only(self, names: list[str]) -> TableSpec:
        """The table as a delivery with just these of its columns fills it."""
        return replace(self, columns=tuple(c for c in self.columns if c.name in names))

    @property
    def schema(self) -> T.StructType:
        """Typed schema; every field nullable, as Parquet tables ignore NOT NULL."""
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    @property
    def text_schema(self) -> T.StructType:
        """All-string schema used to read raw fields before validation."""
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])

    def ddl(self) -> str:
        parts = []
        for c in self.columns:
            text = f"{c.name} {c.ddl_type}"
            if c.default is not None:
                text += f" DEFAULT {c.default}"
            parts.append(text)
        return ", ".join(parts)


def _col(name, type_, length=None, default=None, not_null=False):
    return Column(name, type_, length, default, not_null)


# Inputs: one per landing file, loaded into a staging table of the same shape.

FILM = TableSpec(
    "film",
    (
        _col("id", "string", 10, not_null=True),
        _col("title", "string", 200),
        _col("year", "int"),
        _col("date_published", "date"),
        _col("duration", "int"),
        _col("country", "string", 250),
        _col("worlwide_gross_income", "string", 30),
        _col("languages", "string", 200),
        _col("production_company", "string", 200),
    ),
    key=("id",),
)

PERSON = TableSpec(
    "person",
    (
        _col("id", "string", 10, not_null=True),
        _col("name", "string", 100),
        _col("height", "int", default=0),
        _col("date_of_birth", "date"),
        _col("known_for_movies", "string", 100),
    ),
    key=("id",),
)

FILM_DIRECTOR = TableSpec(
    "film_director",
    (_col("movie_id", "string", 10, not_null=True), _col("name_id", "string", 10, not_null=True)),
    key=("movie_id", "name_id"),
    references=(Reference("movie_id", "film", "id"), Reference("name_id", "person", "id")),
)

FILM_ROLE = TableSpec(
    "film_role",
    (
        _col("movie_id", "string", 10, not_null=True),
        _col("name_id", "string", 10, not_null=True),
        _col("category", "string", 10),
    ),
    key=("movie_id", "name_id"),
    references=(Reference("movie_id", "film", "id"), Reference("name_id", "person", "id")),
)

FILM_RATING = TableSpec(
    "film_rating",
    (
        _col("movie_id", "string", 10, not_null=True),
        _col("avg_rating", "decimal(3,1)"),
        _col("total_votes", "int"),
        _col("median_rating", "int"),
    ),
    key=("movie_id",),
    references=(Reference("movie_id", "film", "id"),),
)

FILM_GENRE = TableSpec(
    "film_genre",
    (_col("movie_id", "string", 10, not_null=True), _col("genre", "string", 20, not_null=True)),
    key=("movie_id", "genre"),
    references=(Reference("movie_id", "film", "id"),),
)

# Load policy of each input: strict fails the whole load on a bad value,
# tolerant skips bad rows, ragged accepts short and long rows.
STRICT, TOLERANT, RAGGED = "strict", "tolerant", "ragged"

INPUTS: dict[str, TableSpec] = {
    t.name: t for t in (FILM, PERSON, FILM_DIRECTOR, FILM_ROLE, FILM_RATING, FILM_GENRE)
}

LOAD_POLICY = {
    "film": STRICT,
    "person": TOLERANT,
    "film_director": STRICT,
    "film_role": STRICT,
    "film_rating": RAGGED,
    "film_genre": STRICT,
}


def staging_name(input_name: str) -> str:
    return f"{input_name}_staging"


# Star schema: five dimensions and one fact table.

DIM_TIME = TableSpec(
    "dim_time",
    (
        _col("time_id", "int", not_null=True),
        _col("full_date", "date"),
        _col("year", "int"),
        _col("month", "int"),
        _col("day", "int"),
    ),
    key=("time_id",),
)

DIM_MOVIE = TableSpec(
    "dim_movie",
    (
        _col("movie_id", "string", 10, not_null=True),
        _col("title", "string", 200),
        _col("duration", "int"),
        _col("languages", "string", 200),
        _col("production_company", "string", 200),
    ),
    key=("movie_id",),
)

DIM_PERSON = TableSpec(
    "dim_person",
    (
        _col("person_id", "string", 10, not_null=True),
        _col("name", "string", 100),
        _col("height", "int"),
        _col("date_of_birth", "date"),
        _col("known_for_movies", "string", 100),
    ),
    key=("person_id",),
)

DIM_GENRE = TableSpec(
    "dim_genre",
    (_col("genre_id", "int", not_null=True), _col("genre_name", "string", 20)),
    key=("genre_id",),
    unique=("genre_name",),
)

DIM_LOCATION = TableSpec(
    "dim_location",
    (_col("location_id", "int", not_null=True), _col("country", "string", 250)),
    key=("location_id",),
    unique=("country",),
)

FACT_MOVIES = TableSpec(
    "fact_movies",
    (
        _col("movie_id", "string", 10, not_null=True),
        _col("person_id", "string", 10, not_null=True),
        _col("genre_id", "int", not_null=True),
        _col("time_id", "int"),
        _col("location_id", "int"),
        _col("role_category", "string", 10),
        _col("avg_rating", "decimal(3,1)"),
        _col("total_votes", "int"),
        _col("median_rating", "int"),
        _col("worldwide_gross_income", "string", 30),
    ),
    key=("movie_id", "person_id", "genre_id"),
    references=(
        Reference("movie_id", "dim_movie", "movie_id"),
        Reference("person_id", "dim_person", "person_id"),
        Reference("genre_id", "dim_genre", "genre_id"),
        Reference("time_id", "dim_time", "time_id"),
        Reference("location_id", "dim_location", "location_id"),
    ),
)

STAR: dict[str, TableSpec] = {
    t.name: t for t in (DIM_TIME, DIM_MOVIE, DIM_PERSON, DIM_GENRE, DIM_LOCATION, FACT_MOVIES)
}

# The order in which the star is written: the fact needs the genre and
# location ids, so those dimensions come first.
STAR_ORDER = ("dim_time", "dim_movie", "dim_person", "dim_genre", "dim_location", "fact_movies")
