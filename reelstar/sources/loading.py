"""The three load policies, applied to delivered rows.

Input may be raw text (from :func:`reelstar.sources.landing.read_landing`) or
an already typed table such as Parquet.  A text field is converted to its
declared type; a value delivered already typed is checked for length only.

* ``strict``: any value that breaks its declared type or length fails the
  whole load.  The check is a filter that raises, so it runs inside the same
  scan that writes the rows, and a failed job commits no output.
* ``tolerant``: bad rows are skipped and returned separately, with the first
  failing column as the reason.
* ``ragged``: like strict, except rows with too few or too many fields are
  accepted (missing trailing fields are NULL, extra ones dropped).

Keys and foreign keys are never enforced here; the audits report them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F, types as T

from reelstar.functions import fits_declared, text_to_type
from reelstar.schemas import LOAD_POLICY, RAGGED, STRICT, TOLERANT, TableSpec
from reelstar.sources.landing import FIELD_COUNT_COLUMN

FIELD_COUNT_REASON = "field_count"


class LoadError(RuntimeError):
    """A strict load found a value that does not fit its declared column."""


@dataclass(frozen=True)
class Checked:
    """Delivered rows with their typed values and the first problem of each row."""

    typed: list[Column]
    problem: Column


def typed_value(df: DataFrame, name: str, spec: TableSpec) -> tuple[Column, Column]:
    col_spec = spec.column(name)
    delivered = df.schema[name].dataType
    value = F.col(name)
    if isinstance(delivered, T.StringType):
        typed = text_to_type(value, col_spec)
    elif delivered == col_spec.spark_type:
        typed = value
    else:
        typed = value.try_cast(col_spec.spark_type)
    return value, typed


def check(df: DataFrame, spec: TableSpec, count_fields: bool) -> Checked:
    """Typed columns and, per row, the name of the first check it fails (or NULL)."""
    typed_cols = []
    problems = []
    if count_fields and FIELD_COUNT_COLUMN in df.columns:
        problems.append(F.when(F.col(FIELD_COUNT_COLUMN).isNotNull(), F.lit(FIELD_COUNT_REASON)))
    for name in spec.column_names:
        value, typed = typed_value(df, name, spec)
        typed_cols.append(typed.alias(name))
        problems.append(F.when(~fits_declared(value, typed, spec.column(name)), F.lit(name)))
    return Checked(typed_cols, F.coalesce(*problems))


def load_strict(df: DataFrame, spec: TableSpec, count_fields: bool = True) -> DataFrame:
    """Typed rows; evaluating them raises if any value breaks its declared type or length."""
    checked = check(df, spec, count_fields)
    guard = F.when(
        checked.problem.isNotNull(),
        F.raise_error(
            F.concat(F.lit(f"strict load of {spec.name}: bad value in column "), checked.problem)
        ),
    ).otherwise(F.lit(True))
    return df.where(guard).select(*checked.typed)


def load_ragged(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Strict on values, but short and long rows are accepted."""
    return load_strict(df, spec, count_fields=False)


def load_tolerant(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed good rows; rows failing any check are skipped."""
    checked = check(df, spec, count_fields=True)
    return df.where(checked.problem.isNull()).select(*checked.typed)


def rejects(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows the tolerant load skips: raw fields as text plus the first failing check."""
    checked = check(df, spec, count_fields=True)
    raw = [F.col(n).cast("string").alias(n) for n in spec.column_names]
    return df.where(checked.problem.isNotNull()).select(*raw, checked.problem.alias("reason"))


def load(df: DataFrame, spec: TableSpec, policy: str | None = None) -> DataFrame:
    """Apply the input's load policy (or ``policy``) and return the typed rows."""
    policy = policy or LOAD_POLICY[spec.name]
    if policy == STRICT:
        return load_strict(df, spec)
    if policy == RAGGED:
        return load_ragged(df, spec)
    if policy == TOLERANT:
        return load_tolerant(df, spec)
    raise ValueError(f"unknown load policy {policy}")


# Deliveries that passed their check, by their files with sizes and times.
_passed: set[tuple] = set()
MOST_FILES = 1000


def _files(df: DataFrame) -> tuple | None:
    """The files that ``df`` reads, as they are now; ``None`` without files, or where listing them takes longer than a check."""
    names = sorted(df.inputFiles())
    if not 0 < len(names) <= MOST_FILES:
        return None
    spark = df.sparkSession
    settings, path = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs.Path
    found = [(name, path(name)) for name in names]
    states = [(name, where.getFileSystem(settings).getFileStatus(where)) for name, where in found]
    return tuple((name, state.getLen(), state.getModificationTime()) for name, state in states)


def accepted(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows as the input's load leaves them, for queries that write no staging table.

    A strict or ragged input is checked in one pass over all its columns, and a
    bad value raises :class:`LoadError`.  Files that have passed are not checked
    again until they change.  The rows returned are only typed, so a query still
    reads just the columns that it needs.
    """
    policy = LOAD_POLICY[spec.name]
    if policy == TOLERANT:
        return load_tolerant(df, spec)
    files = _files(df)
    delivery = (spec, tuple(df.dtypes), files)
    if delivery not in _passed:
        problem = check(df, spec, count_fields=policy == STRICT).problem
        bad = df.agg(F.max(problem)).first()[0]
        if bad:
            raise LoadError(f"strict load of {spec.name}: bad value in column {bad}")
        if files:
            _passed.add(delivery)
    cols = []
    for name in spec.column_names:
        _, value = typed_value(df, name, spec)
        cols.append(value.alias(name))
    return df.select(*cols)
