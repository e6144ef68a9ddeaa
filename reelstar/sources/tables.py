"""Reading the six delivered inputs of the film catalogue."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from reelstar.schemas import INPUTS, TableSpec
from reelstar.sources import loading
from reelstar.sources.landing import NULL_TOKEN, read_landing

PARQUET, CSV = "parquet", "csv"


@dataclass(frozen=True)
class Inputs:
    """One DataFrame per input table, as delivered or as loaded."""

    film: DataFrame
    person: DataFrame
    film_director: DataFrame
    film_role: DataFrame
    film_genre: DataFrame
    film_rating: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


class LoadedInputs:
    """The inputs as their loads leave them, each checked when it is first used."""

    def __init__(self, delivered: Inputs):
        self._delivered = delivered

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUTS:
            raise AttributeError(name)
        loaded = loading.accepted(getattr(self._delivered, name), INPUTS[name])
        setattr(self, name, loaded)
        return loaded

    def items(self):
        return [(name, getattr(self, name)) for name, _ in self._delivered.items()]


def _declared(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns of a delivery; one that lacks any is refused."""
    missing = [c for c in spec.column_names if c not in df.columns]
    if missing:
        raise loading.LoadError(f"{spec.name} lacks the columns {', '.join(missing)}")
    return df.select(*spec.column_names)


def read_inputs(
    spark: SparkSession,
    root: str,
    fmt: str = PARQUET,
    multi_line: bool = True,
    null_token: str = NULL_TOKEN,
    suffix: str = "",
) -> Inputs:
    """The delivered inputs under ``root``: ``<name>.parquet`` or ``<name>.csv`` each.

    A later delivery in the same folder has names with a ``suffix``.

    A CSV input may be a single file or a directory of part files.
    """
    frames = {}
    for name, spec in INPUTS.items():
        if fmt == PARQUET:
            frames[name] = _declared(spark.read.parquet(f"{root}/{name}{suffix}.parquet"), spec)
        elif fmt == CSV:
            frames[name] = read_landing(spark, f"{root}/{name}{suffix}.csv", spec, multi_line, null_token)
        else:
            raise ValueError(f"unknown input format {fmt}")
    return Inputs(**frames)


def staged(delivered: Inputs) -> LoadedInputs:
    """The inputs as their loads leave them: a value that fails its load fails here too."""
    return LoadedInputs(delivered)
