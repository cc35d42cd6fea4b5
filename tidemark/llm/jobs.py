"""Corpus jobs over whole tables, each a function of ``(spark, base)``.

``base`` is the folder that holds ``documents``, ``labels``, ``pages`` and
``embeddings`` as ``<name>.parquet``. Every job applies one operator with its
production settings and returns ids with digests or scores, so that runs can be
compared without moving texts. The operators themselves return the texts, spans
and vectors.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import decode_ids, encode_texts
from tidemark.llm.html import extract_main_text
from tidemark.llm.language import identify_language
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.lsh import near_vectors
from tidemark.llm.mtree import top_products
from tidemark.llm.ngram_join import near_duplicate_groups
from tidemark.llm.packing import pack_sequences
from tidemark.llm.quality import score_quality
from tidemark.llm.secrets import find_secrets
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.vectors import usable_vectors


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """Which of ``parts`` folds a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def nearest_products(spark: SparkSession, base: str) -> DataFrame:
    """The 5 rows of highest inner product for every 50th vector, components as whole 256ths."""
    whole = F.transform("vector", lambda x: F.floor(x * 256).cast("double"))
    rows = usable_vectors(_table(spark, base, "embeddings"), "vec_id", "embedding").withColumn("vector", whole)
    found = top_products(rows, rows.where("id % 50 = 0"), 5)
    return found.withColumn("score", F.col("score").cast("long"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group by links of 90 % Jaccard similarity of three-word shingles."""
    return near_duplicate_groups(_table(spark, base, "documents"), width=3, percent=90)


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the lines that 10 or more documents share."""
    kept = drop_repeated_lines(_table(spark, base, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    docs, held_out = _table(spark, base, "documents").select("doc_id", "text"), _fold(5) == 0
    labels = _table(spark, base, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, labels).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """The credentials in every document, counted by kind and as a digest and list of spans.

    ``ownership`` has for each of the spans how many owners and repositories
    have its value, and whether that makes it an example or live.
    """
    found = find_secrets(_table(spark, base, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    ownership = F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", s["owners"], s["repositories"], F.when(s["example"], "example").otherwise("live"))), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"), ownership.alias("ownership"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 10 nearest rows found for every 100th vector, by Euclidean distance."""
    rows = usable_vectors(_table(spark, base, "embeddings"), "vec_id", "embedding")
    return near_vectors(rows, rows.where("id % 100 = 0"), 10)


def document_language(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs, held_out = _table(spark, base, "documents"), _fold(4) == 2
    found = identify_language(docs, docs.where(~held_out), _tokenizer("piece_bpe_32k.model"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as training sequences of 2,048, 8,192 or 32,768 tokens."""
    return pack_sequences(_table(spark, base, "documents"), ranks=_tokenizer("byte_bpe_50k.tiktoken"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(_table(spark, base, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token ids and the text decoded from them, as digests."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(_table(spark, base, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 4,096 tokens."""
    counted = count_tokens(_table(spark, base, "documents"), _tokenizer("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)
