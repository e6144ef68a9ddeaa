"""Joins to small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelstar.session import shuffle_partitions

# Largest lookup table that is broadcast to every task.  Dimension members are
# short strings and integers, so this stays well under the broadcast limits.
MAX_BROADCAST_ROWS = 200_000

# Rows of a large join's largest side that one task takes, whatever the size of the inputs.
ROWS_PER_TASK = 250_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, stopping after the bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast if it is small enough, else unchanged.

    Beyond the bound the join stays a shuffle join, which adaptive execution
    can still split when a key is skewed.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup_or_tasks(df: DataFrame, tasks: int | None) -> tuple[DataFrame, int | None]:
    """``lookup(df)``, and the ``tasks`` to :func:`spread` over before a join with it: None where it is broadcast."""
    return (F.broadcast(df), None) if fits_broadcast(df) else (df, tasks)


def tasks_for(rows: int) -> int | None:
    """How many tasks share a join of so many rows; None leaves it to Spark, for joins that few tasks hold."""
    return -(-rows // ROWS_PER_TASK) if rows > 4 * ROWS_PER_TASK else None


def spread(df: DataFrame, tasks: int | None, *columns: str) -> DataFrame:
    """``df`` dealt by ``columns`` to at least ``tasks`` tasks; the other side of a join on them follows."""
    return df.repartition(max(tasks, shuffle_partitions(df.sparkSession)), *columns) if tasks else df
