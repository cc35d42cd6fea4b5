"""Credentials in texts, told apart by who else has them.

Three patterns find credentials by their form. Long opaque strings are only
candidates. Many independent owners have the value of a documentation example, a
live one is seen with few. So the values of both are hashed and counted over the
whole corpus by distinct owners and repositories. Every finding carries its
counts, and opaque strings that are examples are left out. Copies of one text are one witness: a live credential stays one however
often its text is copied. Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage, unused_names

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A shorter run can't hold a longer match, so these lengths can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
OPAQUE = r"[A-Za-z0-9_]{24,}"
SPAN = "array<struct<start:int,stop:int,value:string>>"
MASK = "[REDACTED]"


def _matches(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans of all matches, from the lengths of the matches and of what lies between."""
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.split(text, pattern).alias("before"),
    )
    spans = F.aggregate(
        F.filter(found, lambda m: m["whole"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
        lambda acc, m: F.struct(
            (acc["at"] + F.length(m["before"]) + F.length(m["whole"])).alias("at"),
            F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(m["before"])).alias("start"),
                (acc["at"] + F.length(m["before"]) + F.length(m["whole"])).alias("stop"),
                m["value"].alias("value")))).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    spans = F.filter(spans, lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def _of_kind(kind: str, order: int, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
        s["stop"].alias("stop"), F.xxhash64(s["value"]).alias("value")))


def _copy_group(text: Column) -> Column:
    """The smallest hash of three successive words, which copies of a text mostly share.

    Short texts with a phrase in common may share it too and then count as
    copies, so that a credential in them is rather found than left out.
    """
    words = F.array(F.split(F.trim(text), r"\s+"))
    # As a lambda's variable, the words are split once and not for each of them.
    return F.transform(words, lambda w: F.array_min(F.transform(
        w, lambda word, k: F.when((k + 2 < F.size(w)) | (F.size(w) < 3), F.xxhash64(word, F.get(w, k + 1), F.get(w, k + 2))))))[0]


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = 9,
                 most_repositories: int = 9) -> DataFrame:
    """``(doc_id, text_hash, base, spans)`` for every row of ``docs``.

    ``base`` are the credentials found by form: ``assign`` (a named value of 6
    or more characters), ``access`` (access key ids) and ``hex`` (24 or more
    digits). ``spans`` adds ``opaque`` strings of 24 or more letters and digits,
    of both cases and with a digit, except examples: values that more than
    ``most_owners`` owners and more than ``most_repositories`` repositories have
    independently. Copies of one text count as one owner's. Both hold structs
    ``(start, order, kind, stop, value)`` in order of position, in code points,
    with the end exclusive and the value hashed; those of ``spans`` go on with
    ``(owners, repositories, example)``. A NULL text has none; a NULL owner
    counts as one owner.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(
        _of_kind("assign", 0, _matches(text, ASSIGN, 2, 6)),
        _of_kind("access", 1, _matches(text, ACCESS)),
        _of_kind("hex", 2, _matches(text, HEX)),
    )
    opaque = F.filter(_matches(text, OPAQUE), lambda s: (
        s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")))
    found = stage(docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), F.struct(F.col(owner)).alias("owner"),
        F.struct(F.col(repository)).alias("repository"),
        F.array_sort(base).alias("base"), _of_kind("opaque", 3, opaque).alias("opaque"), text.alias("text"),
    ).withColumn("copies", F.when(F.size("base") + F.size("opaque") > 0, _copy_group(F.col("text")))).drop("text"), "secrets")

    values = found.select("doc_id", "text_hash", "owner", "repository", "copies", F.explode(
        F.array_distinct(F.concat("base.value", "opaque.value"))).alias("value"))
    counts = (
        values.groupBy("value", "copies").agg(F.min("owner").alias("owner"), F.min("repository").alias("repository"))
        .groupBy("value").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    )
    known = (
        values.join(counts, "value").groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
        .agg(F.map_from_entries(F.collect_set(F.struct("value", F.struct("owners", "repositories")))).alias("known"))
    )
    outside = F.filter("opaque", lambda s: ~F.exists("base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])))

    def with_counts(span: Column) -> Column:
        count = F.col("known")[span["value"]]
        return F.struct(
            *(span[name].alias(name) for name in ("start", "order", "kind", "stop", "value")), count["owners"].alias("owners"),
            count["repositories"].alias("repositories"),
            ((count["owners"] > most_owners) & (count["repositories"] > most_repositories)).alias("example"))

    spans = F.filter(F.transform(F.array_sort(F.concat("base", outside)), with_counts),
                     lambda s: (s["kind"] != "opaque") | ~s["example"])
    return found.join(
        known, found.doc_id.eqNullSafe(known["_doc"]) & (found.text_hash == known["_hash"]), "left",
    ).select("doc_id", "text_hash", "base", spans.alias("spans"))


def redact_secrets(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every found credential replaced by ``[REDACTED]``; takes the options of ``find_secrets``.

    Overlapping findings are masked as one. Texts without any are returned as
    they are.
    """
    doc, text_hash, spans = unused_names(docs, "_doc", "_hash", "_spans")
    found = find_secrets(docs, **options).where(F.size("spans") > 0).select(
        F.col("doc_id").alias(doc), F.col("text_hash").alias(text_hash), F.col("spans").alias(spans)).dropDuplicates([doc, text_hash])
    masked = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["stop"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(
                acc["out"], F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]), F.lit(MASK))).alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))),
    )
    joined = docs.join(
        found,
        docs.doc_id.eqNullSafe(F.col(doc)) & (F.xxhash64(F.coalesce(docs.text, F.lit(""))) == F.col(text_hash)), "left")
    return joined.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)
