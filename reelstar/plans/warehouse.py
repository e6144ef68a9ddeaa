"""The batch job: namespace, table declarations, loads, star build and staging cleanup.

Tables are Parquet tables under the namespace folder.  New rows go to a new
folder beside a table's old one, and the table changes over only when they are
complete: a load that fails leaves the earlier rows as they were, and no rerun
leaves rows twice.  The star is written in dependency order and the fact reads
the written genre and location dimensions, so its ids always agree with theirs.

One table, ``star_version``, lists the folders of all six star tables.  Changing
it over is a single step, so readers of :func:`star_tables` see either the whole
old star or the whole new one, wherever a refresh stops.  The tables' own names
follow it one by one, for use in SQL; the next refresh mends them if a stop left
some behind.  The version also lists the loaded inputs, which :func:`update_star`
merges with later deliveries.  Folders of earlier versions stay on disk for
readers that still use them; nothing here removes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelstar.plans import star as star_plan, updates
from reelstar.schemas import INPUTS, LOAD_POLICY, STAR, STAR_ORDER, TOLERANT, staging_name
from reelstar.sources import loading
from reelstar.sources.tables import Inputs

QUARANTINE = "person_rejects"
VERSION = "star_version"


def create_namespace(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def location(spark: SparkSession, database: str) -> str:
    """The folder that holds a namespace's tables."""
    info = spark.sql(f"DESCRIBE DATABASE {database}").collect()
    return {r[0]: r[1] for r in info}["Location"].rstrip("/")


def declare(spark: SparkSession, database: str, name: str, ddl: str) -> None:
    """Create an empty table unless there is one of its name."""
    where = f"{location(spark, database)}/{name}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet LOCATION '{where}'")


def quarantine_ddl() -> str:
    person = INPUTS["person"]
    cols = ", ".join(f"{c} string" for c in person.column_names)
    return cols + ", reason string"


def declare_tables(spark: SparkSession, database: str, only: tuple[str, ...] | None = None) -> list[str]:
    """Declare the six staging tables, the quarantine and the six star tables, empty, or ``only`` some."""
    tables = {staging_name(name): spec.ddl() for name, spec in INPUTS.items()}
    tables |= {QUARANTINE: quarantine_ddl()} | {name: STAR[name].ddl() for name in STAR_ORDER}
    names = list(only or tables)
    for name in names:
        declare(spark, database, name, tables[name])
    return names


def write_version(df: DataFrame, database: str, name: str) -> str:
    """Write rows for a declared table to a new folder; the table does not change yet."""
    spark = df.sparkSession
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spark.table(f"{database}.{name}").schema]
    folder = f"{location(spark, database)}/{name}-{uuid.uuid4().hex}"
    df.select(*columns).write.parquet(folder)
    return folder


def change_over(spark: SparkSession, database: str, name: str, folder: str) -> None:
    """Make a written folder the table's rows."""
    spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{folder}'")


def write_table(df: DataFrame, database: str, name: str) -> str:
    """Replace a declared table's rows with ``df``'s once they are written; returns their folder."""
    folder = write_version(df, database, name)
    change_over(df.sparkSession, database, name, folder)
    return folder


def insert_columns(df: DataFrame, database: str, name: str, ddl: str) -> str:
    """Replace a table's rows with ``df``'s, whose missing columns take their declared defaults."""
    spark = df.sparkSession
    version = f"{name}_{uuid.uuid4().hex}"
    folder = f"{location(spark, database)}/{version}"
    declare(spark, database, version, ddl)
    spark.sql(f"INSERT INTO {database}.{version} ({', '.join(df.columns)}) SELECT * FROM {{rows}}", rows=df)
    spark.sql(f"DROP TABLE {database}.{version}")
    change_over(spark, database, name, folder)
    return folder


def load_input(
    spark: SparkSession, database: str, name: str, delivered: DataFrame
) -> DataFrame:
    """Load one delivered input into its staging table under its policy; returns the table.

    A delivery may lack columns that declare a default, which they then take.
    """
    spec = INPUTS[name]
    omitted = [c.name for c in spec.columns if c.default is not None and c.name not in delivered.columns]
    given = spec.only([c for c in spec.column_names if c not in omitted])
    if LOAD_POLICY[name] == TOLERANT:
        rejected = loading.rejects(delivered, given).withColumns({c: F.lit(None) for c in omitted})
        write_table(rejected, database, QUARANTINE)
    rows = loading.load(delivered, given)
    if omitted:
        insert_columns(rows, database, staging_name(name), spec.ddl())
    else:
        write_table(rows, database, staging_name(name))
    return spark.table(f"{database}.{staging_name(name)}")


def drop_staging(spark: SparkSession, database: str) -> None:
    """Drop the staging tables; absent tables are not an error."""
    for name in INPUTS:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{staging_name(name)}")


def current_version(spark: SparkSession, database: str) -> dict[str, list[str]]:
    """The folders of each star table and loaded input that make up the current star, or nothing before the first."""
    folders: dict[str, list[str]] = {}
    if spark.catalog.tableExists(f"{database}.{VERSION}"):
        for row in spark.table(f"{database}.{VERSION}").orderBy("name", "layer").collect():  # one for each folder
            folders.setdefault(row.name, []).append(row.folder)
    return folders


def publish(spark: SparkSession, database: str, folders: dict[str, list[str]]) -> None:
    """Make written folders the current star, in one step; then let the tables' names follow."""
    ddl = "name string, layer int, folder string"
    declare(spark, database, VERSION, ddl)
    rows = [(name, layer, folder) for name, layers in folders.items() for layer, folder in enumerate(layers)]
    write_table(spark.createDataFrame(rows, ddl).coalesce(1), database, VERSION)
    for name in STAR_ORDER:
        change_over(spark, database, name, folders[name][0])


def star_tables(spark: SparkSession, database: str) -> star_plan.Star:
    """The six tables of the current version, or the declared ones if none has been written."""
    version = current_version(spark, database)
    if not version:
        return star_plan.Star(**{name: spark.table(f"{database}.{name}") for name in STAR_ORDER})
    return star_plan.Star(**{name: spark.read.schema(STAR[name].schema).parquet(*version[name]) for name in STAR_ORDER})


def _load_all(spark: SparkSession, database: str, delivered: Inputs) -> tuple[Inputs, dict[str, str]]:
    """Load a delivery into the staging tables; returns them and their folders."""
    declare_tables(spark, database)
    loaded = Inputs(**{name: load_input(spark, database, name, df) for name, df in delivered.items()})
    folders = {}
    for name in INPUTS:
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{staging_name(name)}").collect()
        folders[name] = {r.col_name: r.data_type for r in details}["Location"]
    return loaded, folders


def star_refresh(spark: SparkSession, delivered: Inputs, database: str, location: str) -> DataFrame:
    """The whole batch job; returns ``(table_name, row_count)`` for the six star tables."""
    create_namespace(spark, database, location)
    loaded, inputs = _load_all(spark, database, delivered)

    dimensions = {
        "dim_time": star_plan.dim_time(loaded.film),
        "dim_movie": star_plan.dim_movie(loaded.film),
        "dim_person": star_plan.dim_person(loaded.person),
        "dim_genre": star_plan.dim_genre(loaded.film_genre),
        "dim_location": star_plan.dim_location(loaded.film),
    }
    written = {name: write_version(df, database, name) for name, df in dimensions.items()}
    fact = star_plan.fact_movies(
        loaded.film,
        loaded.film_director,
        loaded.film_role,
        loaded.film_genre,
        loaded.film_rating,
        spark.read.parquet(written["dim_genre"]),
        spark.read.parquet(written["dim_location"]),
        tasks=star_plan.fact_tasks(loaded.film_director, loaded.film_role),
    )
    written["fact_movies"] = write_version(fact, database, "fact_movies")
    publish(spark, database, {name: [folder] for name, folder in (written | inputs).items()})
    drop_staging(spark, database)
    return row_counts(spark, database)


def update_star(spark: SparkSession, delivered: Inputs, database: str) -> DataFrame:
    """Bring the written star up to date with a later delivery; returns its row counts.

    The delivery is loaded under the same policies as the first one.  The star
    ends with the rows of a full refresh over the merged inputs, but genres and
    countries keep the ids that they have.  Applying a delivery again changes nothing.
    """
    version = current_version(spark, database)
    if not version:
        raise ValueError(f"{database} has no written star to update")
    before = star_tables(spark, database)
    delivery, added = _load_all(spark, database, delivered)
    layers = {name: [*version[name], added[name]] for name in INPUTS}
    rows = {name: [spark.read.schema(INPUTS[name].schema).parquet(f) for f in folders] for name, folders in layers.items()}
    tasks = star_plan.fact_tasks(*(reduce(DataFrame.unionByName, rows[name]) for name in ("film_director", "film_role")))
    merged = Inputs(**{name: updates.merge_layers(name, deliveries, tasks) for name, deliveries in rows.items()})
    dimensions = updates.update_dimensions(before, delivery, merged, tasks)
    written = {name: write_version(df, database, name) for name, df in dimensions.items()}
    fact = updates.update_fact(
        before.fact_movies,
        updates.touched_films(delivery),
        merged,
        spark.read.parquet(written["dim_genre"]),
        spark.read.parquet(written["dim_location"]),
        tasks,
    )
    written["fact_movies"] = write_version(fact, database, "fact_movies")
    publish(spark, database, {name: [folder] for name, folder in written.items()} | layers)
    drop_staging(spark, database)
    return row_counts(spark, database)


def row_counts(spark: SparkSession, database: str) -> DataFrame:
    """``(table_name, row_count)`` of the written star, computed by Spark."""
    frames = [
        table.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, table in star_tables(spark, database).items()
    ]
    return reduce(DataFrame.unionByName, frames)


def as_fields(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of several tables as ``(table_name, fields)``, each value as text."""
    frames = [
        df.select(F.lit(name).alias("table_name"), F.array(*(F.col(c).cast("string") for c in df.columns)).alias("fields"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts of two versions of a table, and how many rows one has that the other lacks.

    Copies count: a row held three times and then twice is one row lost.
    """
    sides = before.select("*", F.lit(1).alias("_first"), F.lit(0).alias("_second")).unionByName(
        after.select("*", F.lit(0).alias("_first"), F.lit(1).alias("_second"))
    )
    held = sides.groupBy(*before.columns).agg(F.sum("_first").alias("_first"), F.sum("_second").alias("_second"))
    figures = {
        "first_rows": F.col("_first"),
        "second_rows": F.col("_second"),
        "rows_lost": F.greatest(F.col("_first") - F.col("_second"), F.lit(0)),
        "rows_gained": F.greatest(F.col("_second") - F.col("_first"), F.lit(0)),
    }
    return held.agg(*(F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(name) for name, x in figures.items()))
