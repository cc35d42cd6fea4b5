"""Vendor numbers keep their digits, and only complete bodies are classified as JSON."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.plans.loads import EndOfDay
from tidemark.schemas import TABLE_SCHEMAS
from tidemark.sources.feeds import classify_body, parse_price_feed
from tidemark.sources.tables import Tables

LANDED = dt.datetime(2024, 5, 2)


def feed(spark, records, run="r1"):
    rows = [(k, run, "A", LANDED, 0, record) for k, record in enumerate(records)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["price_feed"])


@pytest.mark.parametrize("text, value", [
    ("12345678901234.5678", "12345678901234.5678"),
    ('"12345678901234.56785"', "12345678901234.5679"),
    ("99999999999999.9999", "99999999999999.9999"),
    ("100000000000000", None),
    ('"many"', None),
])
def test_volumes_are_exact(spark, text, value):
    row = parse_price_feed(feed(spark, [f'{{"trading_symbol":"A","date":"2024-05-01","volume":{text}}}'])).first()
    assert row.volume == (Decimal(value) if value else None)
    assert row.bad_value == (value is None)


@pytest.mark.parametrize("body, kind", [
    ('{"message":"q"}', "error"), ('{"message":"q"} trailing', "malformed"), ('{"a":1},{"a":2}', "malformed"),
    ("[]", "empty_array"), (" [ ] ", "empty_array"), ("[] x", "malformed"), ('{"a"', "malformed"), (" ", "empty"),
    ("{}] [{}", "malformed"),
])
def test_trailing_text_makes_a_body_malformed(spark, body, kind):
    assert spark.createDataFrame([(body,)], "b string").select(classify_body(F.col("b"))).first()[0] == kind


def test_a_run_that_is_not_listed_knows_stored_symbols(spark):
    t = Tables(spark, "unused")
    t._cache = {name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}
    t._cache["asset_master"] = spark.createDataFrame([("A", "A Ltd", LANDED, "r0")], TABLE_SCHEMAS["asset_master"])
    record = '{"trading_symbol":"%s","date":"2024-05-01","open":1,"high":1,"low":1,"close":1,"volume":1}'
    t._cache["price_feed"] = feed(spark, [record % "A", record % "B"], run="unlisted")
    eod = EndOfDay(t)
    assert [r.payload_id for r in eod.accepted_bars.collect()] == [0]
    assert [(r.payload_id, r.reason) for r in eod.rejected_payloads.collect()] == [(1, "unknown_symbol")]


def test_parsed_records_of_a_symbol_share_a_task(spark):
    # Made-up records: ten payloads for each of five symbols.
    feed = spark.range(500).selectExpr(
        "id div 10 payload_id", "'r' run_id", "concat('S', id div 100) requested_symbol", "timestamp_ntz'2024-05-01 00:00:00' landed_at",
        "cast(id % 10 as int) record_pos", """concat('{"close":', id, '}') record""")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parsed = parse_price_feed(feed.union(feed)).withColumn("task", F.spark_partition_id())
        tasks = parsed.groupBy("requested_symbol").agg(F.count("*").alias("rows"), F.count_distinct("task").alias("tasks"))
        assert {tuple(row) for row in tasks.collect()} == {(f"S{k}", 100, 1) for k in range(5)}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_complete_records_are_not_read_again_for_their_keys(spark):
    record = '{"trading_symbol":"AAA","date":"2026-01-05","open":1.0000499999999999,"high":2,"low":1,"close":2,"volume":%s}'
    # Made up for the test: the second record has a volume that is no number.
    rows = spark.createDataFrame([(1, "r", "AAA", None, n, record % volume) for n, volume in enumerate(("7", '"many"'))],
                                 "payload_id long, run_id string, requested_symbol string, landed_at timestamp_ntz, record_pos int, record string")
    parsed = parse_price_feed(rows)
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "THEN coalesce(static_invoke(JsonExpressionUtils.jsonObjectKeys(" in plan
    found = parsed.orderBy("record_pos").collect()
    assert [(str(r["open_price"]), r["volume"] is None, r["bad_value"], r["absent_fields"]) for r in found] == [
        ("1.0000", False, False, []), ("1.0000", True, True, [])]
