"""From raw documents to packed training sequences, one written stage at a time.

Each stage takes the session, the documents that the stage before kept and the
folder of the corpus tables.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm import exact_dedup, language_id, ngram_join, packing, substring_dedup
from reelstar.session import fresh_folder

WORD_TOKENIZER = "word_bpe_49k.json"


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters, and those unlike any language that labels a document."""
    return language_id.drop_unidentified(docs, language_id.fit_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return ngram_join.drop_similar(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing else go."""
    cleaned = substring_dedup.remove_repeats(docs)
    left = cleaned.where("repeat_removed = 0 or repeat_removed < repeat_words")
    cut = F.col("repeat_removed") > 0
    return left.withColumn("n_chars", F.when(cut, F.char_length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, cut into pieces and placed in sequences."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the documents; each reads what the one before has written."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"pipeline-{name}")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
