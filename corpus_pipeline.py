"""Clean a document corpus and pack it into training sequences.

Each stage takes ``(spark, docs, base)``, where ``docs`` is what the stage
before kept and ``base`` the folder with ``labels.parquet``. All but the last
return the columns of ``documents``. ``run`` writes every stage's result and
reads it back for the next one, so that a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.ngram_join import near_duplicate_groups
from tidemark.llm.packing import pack_sequences
from tidemark.llm.quality import score_quality
from tidemark.llm.secrets import redact_secrets
from tidemark.llm.staging import stage

LEAST_QUALITY = 0.3


def _with_lengths(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that labelled neighbours don't vote out."""
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    scored = score_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return scored.where(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the lines that 10 or more different texts share."""
    return _with_lengths(drop_repeated_lines(docs, min_docs=10, copies_count=False), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document of smallest id from each group of near copies, and all others."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with credentials replaced by a mask."""
    return _with_lengths(redact_secrets(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Training sequences of three permitted lengths, one row for each piece of text."""
    return pack_sequences(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``base``; returns the packed sequences."""
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, base), name.replace(" ", "-"))
    return docs
