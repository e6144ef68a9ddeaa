"""Exact deduplication: only texts that may be repeated are shuffled.

A first pass over the texts' hashes fills a filter of fixed size with those
that may occur more than once.  A second pass tests every row against it: a
row that passes is certainly the only one with its text and goes straight to
the result; the others are grouped by their SHA-256.

Null counts as the empty text.  Texts are equal when they are byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.llm.repeat_filter import repeat_filter
from reelstar.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast
from reelstar.session import fresh_folder

#: A text with this many copies is hot: its rows must not meet in one task.
HOT_COPIES = 1_000_000


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _text_sha256(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)


def _repeat_test(hashes: DataFrame):
    """A function of a hash column: may this hash occur twice among ``hashes``?"""
    filled = repeat_filter(hashes, _hashes)

    @F.pandas_udf("boolean")
    def repeated(values: pd.Series) -> pd.Series:
        return pd.Series(filled.may_repeat(values.to_numpy().view(np.uint64)))

    return repeated


def _with_group(rows: DataFrame, groups: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, hot: int = HOT_COPIES) -> DataFrame:
    """``rows`` with the columns of their group, without bringing the rows of a hot one together.

    Few groups are sent to the rows.  Of many groups the hot ones are, which are
    at most one for each ``hot`` rows, and the others are joined by a shuffle.
    """
    if fits_broadcast(groups, max_rows):
        return rows.join(F.broadcast(groups), "sha")
    large = groups.where(F.col("group_size") >= hot)
    large = F.broadcast(large) if fits_broadcast(large, max_rows) else large
    return rows.join(large, "sha").unionByName(rows.join(large, "sha", "left_anti").join(groups, "sha"))


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its text's hash, group size and the row that stays.

    Of equal texts the row with the largest key stays.  Rows that repeat a key
    and a text each count towards the group, and each is marked as kept.  A
    null key sorts below all others.  Columns: the key, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "text-hashes")
    docs.select(
        F.col(key).alias("key"), _text_hash(text).alias("hash"), F.unhex(_text_sha256(text)).alias("sha")
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    repeated = _repeat_test(rows.select("hash"))
    rows = rows.select("key", "sha", repeated("hash").alias("repeated"))
    single = rows.where(~F.col("repeated")).select(
        "key", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha"
    )
    again = rows.where("repeated")
    groups = again.groupBy("sha").agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups.write.parquet(f"{folder}/groups")
    resolved = _with_group(again, spark.read.parquet(f"{folder}/groups")).select("key", "keep_id", "group_size", "sha")
    return single.unionByName(resolved).select(
        F.col("key").alias(key),
        "keep_id",
        "group_size",
        F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with all their columns, one for each distinct text.

    Of equal texts the row with the largest key stays; of rows that also
    repeat the key, one does.  Rows whose text occurs once are not shuffled.
    """
    repeated = _repeat_test(docs.select(_text_hash(text)))
    names = [f"c{i}" for i in range(len(docs.columns))]
    of = dict(zip(docs.columns, names))
    rows = docs.toDF(*names)
    test = repeated(_text_hash(of[text]))
    again = (
        rows.where(test)
        .groupBy(_text_sha256(of[text]).alias("sha"))
        .agg(F.max_by(F.struct(*names), F.struct(of[key])).alias("row"))
        .select("row.*")
    )
    return rows.where(~test).unionByName(again).toDF(*docs.columns)
