"""Column expressions shared by the loaders, the star build and the reports.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; only :func:`fold_name` runs Python, as a
vectorised pandas UDF over dimension members.
"""

from reelstar.functions.scalars import (
    bucket,
    date_key,
    fits_declared,
    fold_name,
    mean,
    mean_of_sums,
    parse_money,
    text_to_type,
    trimmed,
)

__all__ = [
    "bucket",
    "date_key",
    "fits_declared",
    "fold_name",
    "mean",
    "mean_of_sums",
    "parse_money",
    "text_to_type",
    "trimmed",
]
