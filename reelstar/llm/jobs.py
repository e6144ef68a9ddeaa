"""Corpus jobs: each applies one operator to the whole table that it is meant for.

Every job takes the session and the folder that holds the corpus tables
(``documents``, ``labels``, ``pages``), and returns a digest of the operator's
result, one row for each document, page or piece.  Tokenizer files are read
from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.llm import (
    byte_bpe,
    exact_dedup,
    filter_audit,
    html_extraction,
    language_id,
    ngram_join,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_files,
)
from reelstar.session import fresh_folder

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text decoded from them."""
    encoded = byte_bpe.encode_texts(_documents(spark, root), _tokenizer(BYTE_RANKS), decoded=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@F.pandas_udf(T.LongType())
def _wide_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of two-byte ids written with four bytes each."""
    return ids.map(lambda x: zlib.crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes()))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_documents(spark, root), _tokenizer(WORD_TOKENIZER))
    pieces = pieces.select("doc_id", "start", "length", _wide_crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts and whether it stays."""
    return exact_dedup.copy_groups(_documents(spark, root))


def write_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files and describe the records read back."""
    folder = fresh_folder(spark, "tokens")
    files = token_files.write_token_files(_documents(spark, root), folder, _tokenizer(WORD_TOKENIZER))
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _remainder(divisor: int) -> Column:
    """Which of ``divisor`` folds a document belongs to, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds in five."""
    docs = _documents(spark, root).select("doc_id", "text", (_remainder(5) == 0).alias("held_out"))
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    model = quality_classifier.fit(docs.where("not held_out").join(labels, "doc_id"))
    scored = quality_classifier.score(docs, model)
    return scored.select(
        "doc_id",
        (_remainder(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    statistics = quality_rules.text_statistics(_documents(spark, root), by=("lang", "source"))
    judged = quality_rules.judge(statistics)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three folds in four."""
    docs = _documents(spark, root)
    profiles = language_id.fit_profiles(docs.where(_remainder(4) != 2))
    found = language_id.identify(docs, profiles)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "margin")


def cut_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    cleaned = substring_dedup.remove_repeats(_documents(spark, root).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select(
        "doc_id",
        F.col("repeat_words").alias("n_words"),
        F.col("repeat_removed").alias("n_removed"),
        F.sha2(words, 256).alias("kept_sha256"),
    )


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = html_extraction.extract_text(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def group_similar(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that share 85% of their four-word shingles."""
    groups = ngram_join.similar_groups(_documents(spark, root), size=4, percent=85)
    return groups.withColumnRenamed("n_ngrams", "n_shingles")


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each language, step by step, in all 120 orders."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    counts = filter_audit.count_failures(_documents(spark, root), labels)
    return filter_audit.audit_orders(counts, filter_audit.TEXT_FILTERS + filter_audit.REPEATED)


def find_private(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: how often each main kind occurs, and where."""
    found = personal_data.find_personal_data(_documents(spark, root))
    main = ("email", "ip", "card", "phone")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in main),
        F.sha2(personal_data.span_list(of_kind(*main)), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )
