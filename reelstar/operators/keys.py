"""Surrogate keys for dimensions: 1, 2, 3, ... in the order of a natural key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelstar.session import ensure_checkpoint_dir, fresh_folder, shuffle_partitions

# Rows on which column sets are tried first.  Two that agree there rule sets out for the whole table.
TRIAL_ROWS = 100_000


def surrogate_key(values: DataFrame, column: str, key: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``column`` from 1 without gaps, ascending, NULL last.

    Strings compare by Unicode code point.  The numbering is distributed: the
    distinct values are range-partitioned and checkpointed so that every later
    read sees the same split, each range is numbered on its own, and each range
    adds the sizes of the ranges before it.  Only the table of range sizes (one
    row per range) is ordered in a single task, and it is broadcast by that
    bound.  Returns ``(key int, column)``.
    """
    ensure_checkpoint_dir(values.sparkSession)
    n = partitions or shuffle_partitions(values.sparkSession)
    order = F.col(column).asc_nulls_last()
    ranged = (
        values.select(column)
        .distinct()
        .repartitionByRange(n, order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_offset"),
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return ranged.join(F.broadcast(offsets), "_range").select(
        (F.col("_offset") + within).cast("int").alias(key), F.col(column)
    )


def _still_open(keys: list[frozenset[str]], shared: frozenset[str], columns: list[str]) -> list[frozenset[str]]:
    """The smallest sets that go on telling rows apart once two rows agree in the columns ``shared``."""
    good = [key for key in keys if not key <= shared]
    wider = {key | {column} for key in keys if key <= shared for column in columns if column not in shared}
    return good + [key for key in wider if not any(other <= key for other in good) and not any(other < key for other in wider)]


def _agreements(rows: DataFrame, sets: list[frozenset[str]]) -> set[frozenset[str]]:
    """For those of ``sets`` in which different ``rows`` agree: all columns in which such rows do.

    One narrow pass over hashes finds which sets have repeats.  Only these are
    grouped again, now with two rows of each group to compare by the hashes of all
    their columns.  Those are other hashes, so a chance repeat in the first pass
    rules nothing out.
    """
    columns = rows.columns
    other = {c: f"_other_{i}" for i, c in enumerate(columns)}
    hashed = rows.select(*(F.xxhash64(c).alias(c) for c in columns), *(F.xxhash64(F.lit(1), c).alias(other[c]) for c in columns))

    def entries(numbers: Iterable[int], row: Column) -> DataFrame:
        of_set = [F.struct(F.lit(i).alias("set"), F.xxhash64(*(c for c in columns if c in sets[i])).alias("values")) for i in numbers]
        return hashed.select(F.explode(F.array(*of_set)).alias("entry"), row.alias("row")).select("entry.*", "row")

    groups = entries(range(len(sets)), F.lit(1)).groupBy("set", "values").agg(F.count(F.lit(1)).alias("rows"))
    repeated = [r.set for r in groups.where("rows > 1").select("set").distinct().collect()]  # one for each set at most
    if not repeated:
        return set()
    row = F.struct(*(F.col(other[c]).alias(c) for c in columns))
    ends = entries(repeated, row).groupBy("set", "values").agg(F.min("row").alias("a"), F.max("row").alias("b"))
    same = F.array(*(F.col("a")[c] == F.col("b")[c] for c in columns)).alias("same")
    kinds = ends.where("a <> b").select(same).distinct().collect()  # ways to agree, not rows
    return {frozenset(c for c, agree in zip(columns, kind.same) if agree) for kind in kinds}


def smallest_keys(df: DataFrame) -> list[tuple[str, ...]]:
    """All column sets that tell the distinct rows apart and of which no smaller part does; NULL equals NULL.

    Two rows that agree in some columns rule out every set of those columns at
    once.  What such pairs leave open are a few smallest sets, and only these are
    tried.  Pairs come from a part of the rows first, so that few sets are left to
    try on all of them; there, rounds go on until no set has repeats.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, "distinct-rows")
    df.distinct().write.parquet(folder)
    rows = spark.read.schema(df.schema).parquet(folder)
    if rows.isEmpty():
        return []
    keys = [frozenset([c]) for c in df.columns]
    rows.limit(TRIAL_ROWS).repartition(shuffle_partitions(spark)).write.parquet(f"{folder}-trial")
    for some in (spark.read.schema(df.schema).parquet(f"{folder}-trial"), rows):
        unique: set[frozenset[str]] = set()
        while tried := [key for key in keys if key not in unique]:
            for shared in _agreements(some, tried):
                keys = _still_open(keys, shared, df.columns)
            unique.update(key for key in tried if key in keys)
    ordered = [tuple(c for c in df.columns if c in key) for key in keys]
    return sorted(ordered, key=lambda key: (len(key), [df.columns.index(c) for c in key]))
