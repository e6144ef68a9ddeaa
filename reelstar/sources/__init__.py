"""Where rows come from: landing-area CSV, Parquet inputs and the load policies."""

from reelstar.sources.landing import read_landing, write_landing
from reelstar.sources.loading import (
    LoadError,
    accepted,
    load,
    load_ragged,
    load_strict,
    load_tolerant,
    rejects,
)
from reelstar.sources.tables import CSV, PARQUET, Inputs, read_inputs, staged

__all__ = [
    "CSV",
    "PARQUET",
    "Inputs",
    "LoadError",
    "accepted",
    "load",
    "load_ragged",
    "load_strict",
    "load_tolerant",
    "read_inputs",
    "read_landing",
    "rejects",
    "staged",
    "write_landing",
]
