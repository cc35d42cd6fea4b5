"""Drop lines that many documents share.

Lines are normalised, hashed and counted by distinct documents; a document
then loses every line whose hash reached the threshold, and the others are put
together again in their order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import unused_names

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _key_hash(line: Column) -> Column:
    """MD5 of the line, stripped and with A-Z lower-cased; NULL for a blank line."""
    key = F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(key != "", F.unhex(F.md5(key)))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, copies_count: bool = True) -> DataFrame:
    """``docs`` with ``text`` cleaned, and the line counts ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n``. A line found in at least ``min_docs`` documents, by
    distinct ``doc_id``, is dropped wherever it stands; blank lines always
    stay. Without ``copies_count``, documents of equal text count once, so that a
    text copied whole many times keeps its lines. A NULL text is one empty line and comes back empty. Rows with a NULL
    id count as one document together. All other columns are kept; an earlier
    ``n_lines`` or ``n_dropped`` is replaced.
    """
    doc, shared, rest = unused_names(docs, "_doc", "_common", "_kept")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    counted = F.col("doc_id") if copies_count else F.xxhash64(F.coalesce("text", F.lit("")))
    hashes = docs.select("doc_id", F.struct(counted).alias("counted"), F.explode(F.array_distinct(F.transform(lines, _key_hash))).alias("line"))
    hashes = hashes.where("line is not null")
    # A struct is never NULL, so that a NULL id counts.
    common = hashes.groupBy("line").agg(F.countDistinct("counted").alias("docs")).where(F.col("docs") >= min_docs)
    found = (
        hashes.join(common, "line", "left_semi")
        .groupBy(F.col("doc_id").alias(doc)).agg(F.collect_set("line").alias(shared))
    )
    kept = F.when(F.col(shared).isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.coalesce(F.array_contains(shared, _key_hash(x)), F.lit(False))))
    return (
        docs.join(found, docs.doc_id.eqNullSafe(found[doc]), "left")
        .withColumns({rest: kept, "n_lines": F.size(lines).cast("long")})
        .withColumns({"n_dropped": F.col("n_lines") - F.size(rest), "text": F.array_join(rest, "\n")})
        .drop(doc, shared, rest)
    )
