"""Reusable DataFrame operators: keys, lookups, ranking and constraint audits."""

from reelstar.operators.audits import (
    bad_value_counts,
    key_violations,
    name_collisions,
    null_counts,
    one_edit_apart,
    orphan_rows,
)
from reelstar.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast, lookup, lookup_or_tasks, spread, tasks_for
from reelstar.operators.keys import smallest_keys, surrogate_key

__all__ = [
    "MAX_BROADCAST_ROWS",
    "bad_value_counts",
    "fits_broadcast",
    "key_violations",
    "lookup",
    "lookup_or_tasks",
    "name_collisions",
    "null_counts",
    "one_edit_apart",
    "orphan_rows",
    "smallest_keys",
    "spread",
    "surrogate_key",
    "tasks_for",
]
