"""Landed vendor payloads: parsing, classification and file scans.

A landed payload is one vendor response: for prices, one requested symbol's
history in one run; for symbols, one run's symbol list. The tables
``price_feed`` and ``symbol_feed`` hold one row per array element
(``record_pos``, ``record`` as JSON text); a body that is not a non-empty
array is kept as a single row with a NULL position and the whole body.

Records are parsed with declared schemas. Numbers are read as decimals, so
prices are rounded from the vendor's own digits rather than from a binary
double; ``json_object_keys`` tells an absent field from a JSON null.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import (
    MAX_SYMBOL_LENGTH,
    PRICE_RECORD_FIELDS,
    SYMBOL_RECORD_FIELDS,
)

PRICE_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PRICE_RECORD_FIELDS])
SYMBOL_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in SYMBOL_RECORD_FIELDS])
MESSAGE_SCHEMA = T.StructType([T.StructField("message", T.StringType())])

# Target types of the numeric price-record fields.
NUMERIC_FIELDS = {
    "open": ("open_price", "decimal(12,4)"),
    "high": ("high_price", "decimal(12,4)"),
    "low": ("low_price", "decimal(12,4)"),
    "close": ("close_price", "decimal(12,4)"),
    "volume": ("volume", "decimal(18,4)"),
}
# Numbers are read as decimals: as text they would pass through a double.
PRICE_VALUE_SCHEMA = T.StructType([T.StructField(f, T.DecimalType(38, 18) if f in NUMERIC_FIELDS else T.StringType()) for f in PRICE_RECORD_FIELDS])
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def distinct_elements(parsed: DataFrame, together: str) -> DataFrame:
    """One row per (payload_id, record_pos), with equal values of ``together`` side by side.

    Rows that share a payload and a position are exact copies, so whole rows
    are compared: that is a hash aggregate and needs no sort. ``together`` is
    the same in all rows of a payload. As its rows share a task, later
    aggregates fold them before they are shuffled again.
    """
    return parsed.repartition(together).distinct()


def bodies(feed: DataFrame) -> DataFrame:
    """The unusable bodies: one row per payload having a NULL-position row."""
    return feed.where(F.col("record_pos").isNull()).dropDuplicates(["payload_id"])


def to_date(text: Column) -> Column:
    """A real ``yyyy-MM-dd`` calendar date, else NULL (``2026-02-30`` is NULL)."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_price_feed(price_feed: DataFrame) -> DataFrame:
    """Typed price records with position, lineage and conversion failures.

    ``bad_value`` is true when the symbol is longer than 50 characters, or when
    the date or a numeric field is present and not null but fails to convert.
    ``absent_fields`` lists, sorted, the record fields the JSON object lacks.

    An object with a value in every field is parsed once. Only others are read
    again, as text and for their keys, to tell why a value is missing.
    """
    lineage = ["payload_id", "record_pos", "run_id", "requested_symbol", "landed_at"]
    complete = F.col("record").startswith("{")
    for field in PRICE_RECORD_FIELDS:
        complete = complete & F.col(f"_n.{field}").isNotNull()
    keys = F.coalesce(F.json_object_keys(F.col("record")), F.array().cast("array<string>"))
    parsed = price_feed.where(F.col("record_pos").isNotNull()).select(
        *lineage, "record", F.from_json(F.col("record"), PRICE_VALUE_SCHEMA).alias("_n"),
    ).withColumn("_complete", complete).select(
        *lineage, "_n", "_complete",
        F.when(~F.col("_complete"), F.from_json(F.col("record"), PRICE_RECORD_SCHEMA)).alias("_r"),
        F.when(~F.col("_complete"), keys).alias("_k"),
    )

    def text(field: str) -> Column:
        return F.when(F.col("_complete"), F.col(f"_n.{field}")).otherwise(F.col(f"_r.{field}"))

    parsed = parsed.withColumns({"trading_symbol": text("trading_symbol"), "_date": text("date")}).withColumn("trading_date", to_date(F.col("_date")))
    typed = []
    bad = F.coalesce(F.length("trading_symbol") > MAX_SYMBOL_LENGTH, F.lit(False)) | (F.col("_date").isNotNull() & F.col("trading_date").isNull())
    for field, (name, target) in NUMERIC_FIELDS.items():
        # Rounded half away from zero; NULL if the text is no number or too large.
        value = F.round(F.col(f"_n.{field}"), 4).try_cast(target)
        typed.append(value.alias(name))
        bad = bad | ((F.col("_complete") | F.col(f"_r.{field}").isNotNull()) & value.isNull())
    absent = F.when(F.col("_complete"), F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_except(F.array(*[F.lit(f) for f in PRICE_RECORD_FIELDS]), F.col("_k"))))
    return distinct_elements(parsed.select(
        *lineage, "trading_symbol", "trading_date", *typed, bad.alias("bad_value"), absent.alias("absent_fields"),
    ), "requested_symbol")


def parse_symbol_feed(symbol_feed: DataFrame) -> DataFrame:
    """Symbol-list records with both name fields and the naming their payload uses.

    ``name_field`` is ``registrant_name`` if any record of the payload has that
    key (even with a null value), else ``company_name`` if any has that, else
    NULL. It is a per-payload aggregate joined back on ``payload_id``; the
    aggregate has one row per payload and is broadcast when small.
    """
    keys = F.coalesce(F.json_object_keys(F.col("record")), F.array().cast("array<string>"))
    # A select of its own, so that each record is read once and not for each field.
    read = symbol_feed.where(F.col("record_pos").isNotNull()).select(
        "payload_id", "record_pos", "run_id", "landed_at",
        F.from_json(F.col("record"), SYMBOL_RECORD_SCHEMA).alias("_r"), keys.alias("_k"))
    rows = distinct_elements(read.select(
        "payload_id", "record_pos", "run_id", "landed_at", *[F.col(f"_r.{field}") for field in ("trading_symbol", "registrant_name", "company_name")],
        F.array_contains("_k", "registrant_name").alias("_has_registrant"),
        F.array_contains("_k", "company_name").alias("_has_company"),
    ), "payload_id")
    naming = rows.groupBy("payload_id").agg(
        F.bool_or("_has_registrant").alias("_reg"), F.bool_or("_has_company").alias("_comp")
    ).select(
        "payload_id",
        F.when(F.col("_reg"), F.lit("registrant_name"))
        .when(F.col("_comp"), F.lit("company_name"))
        .alias("name_field"),
    )
    return rows.drop("_has_registrant", "_has_company").join(naming, "payload_id", "left")


def offered_name(parsed_symbols: DataFrame) -> Column:
    """The name a symbol record offers: the field its payload's naming selects."""
    return (
        F.when(F.col("name_field") == "registrant_name", F.col("registrant_name"))
        .when(F.col("name_field") == "company_name", F.col("company_name"))
    )


def _is_one_value(body: Column) -> Column:
    """Whether the text is one JSON value with nothing behind it.

    The JSON functions stop at the end of the first value. Wrapped in an array
    and in an object, any further text breaks one or the other.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), body, F.lit("}")))) == 1
    return F.coalesce(in_array & in_object, F.lit(False))


def classify_body(body: Column) -> Column:
    """'empty', 'empty_array', 'error' (a complete JSON object) or 'malformed'."""
    return (
        F.when(body.rlike(r"^\s*$"), F.lit("empty"))
        .when(~_is_one_value(body), F.lit("malformed"))
        .when(F.coalesce(F.json_array_length(body) == 0, F.lit(False)), F.lit("empty_array"))
        .when(F.json_object_keys(body).isNotNull(), F.lit("error"))
        .otherwise(F.lit("malformed"))
    )


def unusable_payloads(price_feed: DataFrame, symbol_feed: DataFrame) -> DataFrame:
    """Price and symbol payloads whose body is not a usable array, by kind."""
    def classify(df: DataFrame, feed: str, requested: Column) -> DataFrame:
        kind = classify_body(F.col("record"))
        message = F.from_json(F.col("record"), MESSAGE_SCHEMA)["message"]
        return bodies(df).select(
            F.lit(feed).alias("feed"), "payload_id", "run_id", requested.alias("requested_symbol"),
            "landed_at", kind.alias("kind"),
            F.when(kind == "error", message).alias("message"),
        )

    return classify(price_feed, "price", F.col("requested_symbol")).unionByName(
        classify(symbol_feed, "symbol", F.lit(None).cast("string"))
    )


FILE_SCHEMA = ("path string, modificationTime timestamp, length long, content binary, "
               "run_id string, requested_symbol string")


def response_files(spark: SparkSession, path: str, price: bool = True) -> DataFrame:
    """Vendor responses as they lie on disk: ``(payload_id, run_id, requested_symbol, landed_at, body)``.

    Files lie in ``<path>/run_id=<id>/[requested_symbol=<symbol>/]``, as
    ``<payload_id>.json`` or in a folder ``payload_id=<id>``. ``landed_at`` is the
    file's modification time in UTC, unless a folder ``landed_at=<microseconds since
    1970>`` gives it. Symbol lists have no ``requested_symbol``. Files are only
    opened if ``body`` is used, and filters on ``run_id`` skip whole folders.
    """
    schema = FILE_SCHEMA if price else FILE_SCHEMA.rpartition(",")[0]
    raw = spark.read.format("binaryFile").schema(schema).option("pathGlobFilter", "*.{json,txt}").load(path).select(
        "path", "run_id", *(["requested_symbol"] if price else []), "modificationTime",
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"))
    empty = _zero_byte_responses(spark, path, price)
    if empty is not None:
        raw = raw.unionByName(empty)
    landed = F.regexp_extract("path", r"/landed_at=([0-9]+)/", 1).try_cast("long")
    return raw.select(
        F.regexp_extract("path", r"(?:/payload_id=([0-9]+)/[^/]*|/([0-9]+)\.json)$", 0).alias("_id"),
        "run_id", *(["requested_symbol"] if price else []),
        F.convert_timezone(None, F.lit("UTC"), F.coalesce(F.timestamp_micros(landed), "modificationTime").cast("timestamp_ntz")).alias("landed_at"),
        "body",
    ).withColumn("payload_id", F.regexp_extract("_id", "[0-9]+", 0).cast("long")).drop("_id")


def split_responses(files: DataFrame) -> DataFrame:
    """Feed rows of response files: one for each element of a non-empty JSON array.

    Elements are read as variants, which keep every digit of a number. Any
    other body becomes one row with a NULL position and the whole body.
    """
    items = F.when(_is_one_value(F.col("body")), F.from_json("body", "array<variant>"))
    lineage = [c for c in files.columns if c != "body"]
    rows = files.withColumn("_items", F.transform(items, lambda item: F.to_json(item)))
    usable = F.coalesce(F.size("_items") > 0, F.lit(False))
    return rows.where(usable).select(*lineage, F.posexplode("_items").alias("record_pos", "record")).unionByName(
        rows.where(~usable).select(*lineage, F.lit(None).cast("int").alias("record_pos"), F.col("body").alias("record")))


def scan_landed_payloads(spark: SparkSession, path: str, price: bool = True) -> DataFrame:
    """Landed payload files as feed rows, exactly as in the landed tables."""
    return split_responses(response_files(spark, path, price))


def _zero_byte_responses(spark: SparkSession, path: str, price: bool) -> DataFrame | None:
    """Rows for zero-byte payload files, which Spark's file sources skip.

    Lists names, sizes and modification times with the Hadoop FileSystem API, as
    Spark's own file index does; no file is read.
    """
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "run_id=*", *(["requested_symbol=*"] if price else []), "*.json"))
    fs = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(status.getPath().toString(), status.getModificationTime()) for status in fs.globStatus(files) or [] if status.getLen() == 0]
    if not found:
        return None

    def folder(name: str) -> Column:
        # Folder names are escaped like the parts of an address, but for "+".
        text = F.regexp_extract("path", f"/{name}=([^/]*)/", 1)
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))).alias(name)

    return spark.createDataFrame(found, "path string, _mtime long").select(
        "path", folder("run_id"), *([folder("requested_symbol")] if price else []),
        F.timestamp_millis("_mtime").alias("modificationTime"), F.lit("").alias("body"))
