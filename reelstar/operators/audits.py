"""Declared constraints checked as distributed audits that return their violations.

Parquet tables do not enforce keys, so each declared key, reference, unique
name, NOT NULL column and column type becomes a query.  None of them blocks a
build; they report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from reelstar.functions import fits_declared, fold_name
from reelstar.schemas import TableSpec
from reelstar.sources.loading import typed_value


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row or with a NULL part, with their row count.

    NULLs group together, so a NULL key held once is reported with count 1.
    Counting is a partial aggregate, so a key held by many rows collapses
    before the shuffle.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | has_null)
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Number of child rows whose non-NULL ``column`` matches no parent value (one row).

    Child values are counted first, so each distinct value crosses the
    shuffle once however many rows hold it.
    """
    per_value = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("_value")).distinct()
    missing = per_value.join(parents, "_value", "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``(table_name, column_name, null_count)``, one row per column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot(counts, table, columns, "null_count")


def bad_value_counts(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """``(table_name, column_name, bad_values)``: non-NULL values breaking type or length.

    A column delivered already typed can only break its length.
    """
    exprs = []
    for name in spec.column_names:
        value, typed = typed_value(raw, name, spec)
        exprs.append(F.count_if(~fits_declared(value, typed, spec.column(name))).alias(name))
    return _unpivot(raw.agg(*exprs), spec.name, spec.column_names, "bad_values")


def name_collisions(df: DataFrame, column: str, dimension: str) -> DataFrame:
    """Groups of at least two members whose names are equal ignoring trailing spaces, case and accents.

    Returns ``(dimension, members, member_count)``; members are sorted by code point.
    """
    keyed = df.where(F.col(column).isNotNull()).select(
        F.col(column).alias("_name"), fold_name(F.col(column)).alias("_key")
    )
    groups = keyed.groupBy("_key").agg(F.array_sort(F.collect_set("_name")).alias("members"))
    return groups.select(
        F.lit(dimension).alias("dimension"),
        "members",
        F.size("members").cast("bigint").alias("member_count"),
    ).where(F.col("member_count") >= 2)


def _unpivot(one_row: DataFrame, table: str, columns: list[str], value: str) -> DataFrame:
    return one_row.unpivot([], columns, "column_name", value).select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col(value).cast("bigint").alias(value),
    )


def one_edit_apart(names: DataFrame, column: str, *carried: str) -> DataFrame:
    """Pairs of the distinct values of ``column`` that one inserted, deleted or replaced code point turns into each other.

    Each name is indexed under what is left when one of its code points goes.
    Two names of one length with the same rest at the same place differ there
    only, and a name that is another one's rest lacks one code point of it.  So
    every match is a pair, and no others are compared.  The index has a row for each
    code point of each name, far more than the names' size suggests, so both joins are
    merge joins and never send it to every task.  Returns ``column`` and the
    ``carried`` columns with the suffixes ``_a`` and ``_b``; ``_a`` comes first in
    code point order.
    """
    kept = (column, *carried)
    name = F.col(column)
    places = F.sequence(F.lit(1), F.char_length(name))
    rests = F.transform(places, lambda i: F.struct(i.alias("place"), F.concat(F.left(name, i - 1), F.substr(name, i + 1)).alias("rest")))
    index = names.where(F.char_length(name) > 0).select(*kept, F.explode(rests).alias("r")).select(*kept, "r.place", "r.rest")

    def side(rows: DataFrame, letter: str) -> DataFrame:
        return rows.withColumnsRenamed({c: f"{c}_{letter}" for c in kept})

    first, second = f"{column}_a", f"{column}_b"
    replaced = side(index, "a").join(side(index, "b").hint("merge"), ["place", "rest"]).where(F.col(first) < F.col(second))
    shorter = side(names.withColumn("rest", name), "a")
    lacking = shorter.join(side(index.drop("place").distinct(), "b").hint("merge"), "rest")
    swapped = {f"{c}_{x}": F.when(F.col(first) < F.col(second), F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}")) for c in kept for x, y in ("ab", "ba")}
    columns = [f"{c}_{x}" for c in kept for x in "ab"]
    return replaced.select(*columns).unionByName(lacking.select(*(swapped[c].alias(c) for c in columns)))
