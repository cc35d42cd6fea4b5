"""Hand-built cases for the window, the flag, scoring, upserts and gap filling."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.assets import asset_master_rows
from tidemark.operators.merge import order_struct, upsert
from tidemark.plans import report
from tidemark.plans.governance import score_assessments
from tidemark.schemas import (ASSESSMENTS, ASSET_MASTER, EOD_RUNS, FALLBACK_NAMES,
                              GOVERNANCE_AUDITS, MARKET_BARS, SCORE_BASELINES, WATCH_LISTS)
from tidemark.sources.feeds import parse_symbol_feed

T0 = dt.datetime(2026, 1, 1)
D0 = dt.date(2026, 1, 5)


def bars_df(spark, closes, spacing=1, symbol="A"):
    rows = [(symbol, D0 + dt.timedelta(days=i * spacing), None, None, None,
             None if c is None else D(str(c)), None, T0, "r0") for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, MARKET_BARS)


def assets_df(spark, symbols=("A",)):
    return spark.createDataFrame([(s, f"{s} Corp", T0, "r0") for s in symbols], ASSET_MASTER)


def audits_df(spark, day, score, symbol="A"):
    s = None if score is None else D(str(score))
    return spark.createDataFrame([(symbol, day, s, s, s, s, "t", T0, "r0")], GOVERNANCE_AUDITS)


def last_row(spark, closes, score=45, spacing=1, audit_offset=0):
    bars = bars_df(spark, closes, spacing)
    last_day = D0 + dt.timedelta(days=(len(closes) - 1) * spacing)
    audits = audits_df(spark, last_day + dt.timedelta(days=audit_offset), score)
    out = report.exception_report(bars, assets_df(spark), audits)
    rows = out.orderBy("trading_date").collect()
    assert len(rows) == len(closes)
    return rows[-1]


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 5e-7


# Closes, expected stddev_30d, avg_30d, volatility and flag for the last bar (score 45).
WINDOW_CASES = [
    ([100], None, 100, None, 0),
    ([80, 100, 120], 20, 100, 20, 1),
    ([85, 100, 115], 15, 100, 15, 0),
    ([2.55, 3.00, 3.45], 0.45, 3, 15, 0),
    ([84.9999, 100, 115.0001], 15.0001, 100, 15.0001, 1),
    ([100, 100, 100], 0, 100, 0, 0),
    ([0], None, 0, 0, 0),
    ([-1, 1], 1.414214, 0, 0, 0),
    ([-80, -100, -120], 20, -100, -20, 0),
    ([80, None, 120], 28.284271, 100, 28.284271, 1),
    ([1000] + [100] * 29, 164.316767, 130, 126.397513, 1),
    ([1000] + [100] * 30, 0, 100, 0, 0),
]


@pytest.mark.parametrize("closes,sd,avg,vol,flag", WINDOW_CASES)
def test_window_and_flag(spark, closes, sd, avg, vol, flag):
    row = last_row(spark, closes)
    assert approx(row.stddev_30d, sd)
    assert approx(row.avg_30d, avg)
    assert approx(row.volatility_percentage, vol)
    assert row.is_compliance_violation == flag


@pytest.mark.parametrize("score,flag", [(49.99, 1), (50.00, 0), (None, 0)])
def test_score_threshold_is_strict(spark, score, flag):
    assert last_row(spark, [80, 100, 120], score=score).is_compliance_violation == flag


def test_audit_on_another_day_neither_flags_nor_adds_rows(spark):
    row = last_row(spark, [80, 100, 120], audit_offset=1)
    assert row.internal_score is None and row.is_compliance_violation == 0


def test_calendar_gaps_do_not_matter(spark):
    row = last_row(spark, [80, 100, 120], spacing=60)
    assert approx(row.stddev_30d, 20) and row.is_compliance_violation == 1


def test_exact_boundary_beats_doubles(spark):
    # Three-row series that sit exactly on 15%: doubles would flag some of them.
    for mid in ("3.00", "7.00", "11.00", "19.40", "123.40"):
        m = D(mid)
        closes = [m - m * D("0.15"), m, m + m * D("0.15")]
        assert last_row(spark, closes).is_compliance_violation == 0


def test_window_report_equals_full_report(spark):
    closes = [100 + (i * 37 % 23) for i in range(80)]
    bars = bars_df(spark, closes)
    audits = audits_df(spark, D0, 45)
    full = report.exception_report(bars, assets_df(spark), audits)
    start, end = D0 + dt.timedelta(days=40), D0 + dt.timedelta(days=60)
    part = report.exception_report_window(bars, assets_df(spark), audits, start, end)
    want = full.where(F.col("trading_date").between(start, end))
    assert sorted(part.collect()) == sorted(want.collect())


# base, adjustment, uplift -> score, environmental, tier
SCORING_CASES = [
    ("80", "0", "5", "80.00", "85.00", "Tier 1 - Optimal"),
    ("80", "-0.01", "0", "79.99", "79.99", "Tier 2 - Monitor"),
    ("48", "1.996", "0", "50.00", "50.00", "Tier 2 - Monitor"),
    ("48", "1.99", "0", "49.99", "49.99", "Tier 3 - Critical"),
    (None, "0", "1", "75.00", "76.00", "Tier 2 - Monitor"),
    ("99", "4", "5", "100.00", "100.00", "Tier 1 - Optimal"),
    ("2", "-4", "3", "0.00", "3.00", "Tier 3 - Critical"),
    ("80", None, "1", None, None, None),
]


@pytest.mark.parametrize("base,adj,uplift,score,env,tier", SCORING_CASES)
def test_scoring(spark, base, adj, uplift, score, env, tier):
    assessed = spark.createDataFrame(
        [("A", D0, None if adj is None else D(adj), D(uplift), D(uplift), T0)], ASSESSMENTS)
    baselines = spark.createDataFrame(
        [] if base is None else [("A", D(base))], SCORE_BASELINES)
    row = score_assessments(assessed, baselines).first()
    assert row.internal_score == (None if score is None else D(score))
    assert row.environmental_score == (None if env is None else D(env))
    assert row.governance_score == row.internal_score
    assert row.operational_risk_tier == tier


def test_latest_assessment_wins(spark):
    assessed = spark.createDataFrame([
        ("A", D0, D("1"), D("0"), D("0"), T0),
        ("A", D0, D("-3"), D("0"), D("0"), T0 + dt.timedelta(hours=1)),
    ], ASSESSMENTS)
    row = score_assessments(assessed, spark.createDataFrame([], SCORE_BASELINES)).first()
    assert row.internal_score == D("72.00")


BAR_KEYS = ("trading_symbol", "trading_date")
FROZEN = ("open_price", "high_price", "low_price", "created_at_timestamp")
UPDATED = ("close_price", "volume", "pipeline_run_id")


def bar(values, created, run):
    o, h, lo, c, v = (None if x is None else D(str(x)) for x in values)
    return ("A", D0, o, h, lo, c, v, created, run)


def merged(spark, stored, incoming):
    s = spark.createDataFrame(stored, MARKET_BARS)
    rows = [r + (i,) for i, r in enumerate(incoming)]
    inc = spark.createDataFrame(rows, T.StructType(MARKET_BARS.fields + [T.StructField("seq", T.IntegerType())]))
    out = upsert(s, inc, BAR_KEYS, FROZEN, UPDATED, order_struct("seq"))
    return [tuple(r) for r in out.select(*[f.name for f in MARKET_BARS.fields]).collect()]


T1 = dt.datetime(2026, 2, 1)


@pytest.mark.parametrize("stored,incoming,expected", [
    ([bar((10, 12, 9, 11, 100), T0, "r0")], [bar((20, 22, 19, 21, 200), T1, "r1")],
     [bar((10, 12, 9, 21, 200), T0, "r1")]),
    ([], [bar((10, 12, 9, 11, 100), T1, "r1"), bar((20, 22, 19, 21, 200), T1, "r1")],
     [bar((10, 12, 9, 21, 200), T1, "r1")]),
    ([bar((None, 12, 9, 11, 100), T0, "r0")], [bar((20, 22, 19, None, 200), T1, "r1")],
     [bar((None, 12, 9, None, 200), T0, "r1")]),
    ([bar((10, 12, 9, 11, 100), T0, "r0")], [], [bar((10, 12, 9, 11, 100), T0, "r0")]),
])
def test_upserts(spark, stored, incoming, expected):
    assert merged(spark, stored, incoming) == expected


def test_upsert_is_idempotent(spark):
    stored = [bar((10, 12, 9, 11, 100), T0, "r0")]
    incoming = [bar((20, 22, 19, 21, 200), T1, "r1")]
    once = merged(spark, stored, incoming)
    assert merged(spark, once, incoming) == once


# Symbol-list payloads below are made up for the test.
FEEDS = {
    "feed_a_x": [(0, '{"trading_symbol": "A", "company_name": "A feed"}'),
                 (1, '{"trading_symbol": "X", "company_name": "X feed"}')],
    "null_name": [(0, '{"trading_symbol": "A", "company_name": null}')],
    "x_only": [(0, '{"trading_symbol": "X", "company_name": "X feed"}')],
    "empty_array": [(None, "[]")],
    "truncated": [(None, '[{"trading_symbol": "A", "comp')],
    "error": [(None, '{"message": "quota"}')],
    "no_name_field": [(0, '{"trading_symbol": "A"}')],
    "no_file": [],
}
EXPECTED = {
    "feed_a_x": {("A", "A feed", "feed"), ("B", "B fb", "fallback")},
    "null_name": {("A", None, "feed"), ("B", "B fb", "fallback")},
    "x_only": {("A", "A fb", "fallback"), ("B", "B fb", "fallback")},
}
WHOLE = {("A", "A fb", "fallback"), ("B", "B fb", "fallback"), ("Z", "Z fb", "fallback")}


@pytest.mark.parametrize("case", sorted(FEEDS))
def test_asset_master_rows(spark, case):
    feed = spark.createDataFrame(
        [(1, "r1", T0, pos, rec) for pos, rec in FEEDS[case]],
        "payload_id long, run_id string, landed_at timestamp_ntz, record_pos int, record string")
    watch = spark.createDataFrame([("r1", i, s) for i, s in enumerate("ABC")], WATCH_LISTS)
    fallback = spark.createDataFrame([(s, f"{s} fb") for s in "ABZ"], FALLBACK_NAMES)
    runs = spark.createDataFrame([("r1", "d", D0, T0, T0)], EOD_RUNS)
    rows = asset_master_rows(parse_symbol_feed(feed), watch, fallback, runs).collect()
    got = {(r.trading_symbol, r.company_name, r.source) for r in rows}
    assert got == EXPECTED.get(case, WHOLE)


def test_capped_symbol_feed(spark):
    from tidemark.operators.assets import feed_usability
    from tidemark.plans.monitoring import capped_symbol_feeds

    # A made-up symbol list of exactly 500 records, and a shorter one.
    rows = [(1, "r1", T0, i, f'{{"trading_symbol": "S{i}", "company_name": "n"}}') for i in range(500)]
    rows += [(2, "r2", T0, i, f'{{"trading_symbol": "S{i}", "company_name": "n"}}') for i in range(499)]
    feed = parse_symbol_feed(spark.createDataFrame(
        rows, "payload_id long, run_id string, landed_at timestamp_ntz, record_pos int, record string"))
    watch = spark.createDataFrame(
        [("r1", 0, "S1"), ("r1", 1, "X"), ("r1", 2, "X"), ("r2", 0, "Y")], WATCH_LISTS)
    runs = spark.createDataFrame([("r1", "d", D0, T0, T0), ("r2", "d", D0, T0, T0)], EOD_RUNS)
    out = capped_symbol_feeds(feed, watch, feed_usability(feed, runs)).collect()
    assert [tuple(r) for r in out] == [("r1", 500, 2, 1)]
