"""Post-load outputs against brute-force versions over every key."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import compare
from tests.conftest import data_dir
from tidemark import jobs
from tidemark.plans import loads, report
from tidemark.plans.loads import EndOfDay
from tidemark.plans.post_load import AfterLoad, frame_fingerprint
from tidemark.sources.tables import Tables
from tidemark.streaming.landing import LANDED_FEED, as_landed
from tidemark.streaming.upserts import stream_violation_alerts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def after(request, spark):
    return AfterLoad(EndOfDay(Tables(spark, data_dir(request.param))))


def full_delta(after):
    """Compare every key of every symbol, with no change-start pruning."""
    everything = after.t.market_bars.select("trading_symbol").union(
        after.new_tables()[0].select("trading_symbol")).distinct().withColumn(
        "_start", F.lit("0001-01-01").cast("date"))
    pruned = after.change_starts
    after.change_starts = lambda: everything
    try:
        return after.report_delta()
    finally:
        after.change_starts = pruned


def test_report_delta_equals_full_comparison(after):
    got = after.report_delta()
    want = full_delta(after)
    assert not compare(got.collect(), want.collect(), got.columns)


def test_end_of_day_exceptions_equal_full_report_rows(after):
    got = after.end_of_day_exceptions()
    dates = after.t.eod_runs.select(F.col("run_date").alias("trading_date")).distinct()
    want = after.new_report().join(dates, "trading_date", "left_semi").select(*got.columns)
    assert not compare(got.collect(), want.collect(), got.columns)


def test_new_violations_are_the_changed_keys_in_violation(after):
    got = after.new_violations()
    want = after.compared_reports().where("new.is_compliance_violation = 1").select("new.*")
    assert not compare(got.collect(), want.collect(), got.columns)


def test_reports_merge_only_the_closes(spark):
    after = AfterLoad(EndOfDay(Tables(spark, data_dir("sf0.001"))))
    closes = after.new_tables()[0]
    assert closes.columns == ["trading_symbol", "trading_date", "close_price"]
    assert not compare(closes.collect(), after.bars.select(*closes.columns).collect(), closes.columns)


def test_alerts_parse_prices_only_as_they_land(spark, tmp_path, monkeypatch):
    tables = Tables(spark, data_dir("sf0.001"))
    as_landed(tables.price_feed, tables.symbol_feed).repartition(2, "payload_id").write.parquet(str(tmp_path / "landing"))
    stream = spark.readStream.schema(LANDED_FEED).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "landing"))
    want = AfterLoad(EndOfDay(tables)).new_violations().collect()

    def parse_again(feed):
        raise AssertionError("landed prices are parsed again")

    monkeypatch.setattr(loads, "parse_price_feed", parse_again)
    got = stream_violation_alerts(spark, stream, tables, str(tmp_path / "state"))
    assert not compare(got.collect(), want, got.columns)


def test_evidence_holds_each_frame_and_its_suppliers(after):
    report_rows = after.new_report().where("volatility_percentage > 5")
    violations = report_rows.withColumn("is_compliance_violation", F.lit(1))
    got = {(r.trading_symbol, r.trading_date, r.bar_date): r for r in after.violation_evidence(violations).collect()}
    history, supplier = {}, {}
    for r in after.bars.collect():
        history.setdefault(r.trading_symbol, []).append((r.trading_date, r.close_price, r.pipeline_run_id))
    for r in sorted(after.eod.accepted_bars.collect(), key=lambda r: (r.landed_at, r.payload_id, r.record_pos)):
        supplier[r.trading_symbol, r.trading_date] = r.payload_id
    keys = [(r.trading_symbol, r.trading_date) for r in violations.collect()]
    expected = 0
    for symbol, date in keys:
        frame = sorted((bar for bar in history[symbol] if bar[0] <= date), key=lambda bar: bar[0])[-30:]
        closes = [float(close) for _, close, _ in frame if close is not None]
        mean = sum(closes) / len(closes)
        spread = sum((close - mean) ** 2 for close in closes)
        expected += len(frame)
        for bar_date, close, run in frame:
            row = got[symbol, date, bar_date]
            assert (row.close_price, row.pipeline_run_id, row.payload_id) == (close, run, supplier.get((symbol, bar_date)))
            share = None if close is None else (float(close) - mean) ** 2 / spread
            assert row.variance_share == (share if share is None else pytest.approx(share, abs=1e-9))
    assert keys and len(got) == expected


def test_window_job_equals_full_report_rows(spark):
    base = data_dir("sf0.001")
    got = jobs.exception_report_window(spark, base)
    t = Tables(spark, base)
    want = report.exception_report(t.market_bars, t.asset_master, t.governance_audits).where(
        F.col("trading_date").between("2026-10-01", "2026-12-14"))
    assert not compare(got.collect(), want.collect(), got.columns)


def test_desk_reports_equal_row_by_row_counts(after):
    rows = {(r.trading_symbol, r.trading_date): r for r in after.end_of_day_exceptions().collect()}
    lists = {}
    for r in after.t.watch_lists.collect():
        lists.setdefault(r.run_id, set()).add(r.trading_symbol)
    runs = after.t.eod_runs.collect()

    slices, summary, desks = [], [], {}
    for run in runs:
        watched = lists.get(run.run_id, set())
        own = [rows[s, run.run_date] for s in watched if (s, run.run_date) in rows]
        slices += [(run.run_id, run.desk, *r) for r in own]
        summary.append((
            run.run_id, run.desk, run.run_date, len(own), sum(r.internal_score is not None for r in own),
            sum(r.is_compliance_violation for r in own),
            sum(r.operational_risk_tier == "Tier 3 - Critical" for r in own)))
        desks.setdefault((run.desk, run.run_date), set()).update(watched)
    trend = []
    for (desk, day), watched in desks.items():
        flagged = [rows[s, day].volatility_percentage for s in watched
                   if (s, day) in rows and rows[s, day].is_compliance_violation]
        trend.append((desk, day, len(watched), len(flagged), sum(flagged) / len(flagged) if flagged else None))

    for got, want in ((after.desk_exception_report(), slices), (after.desk_violation_summary(), summary),
                      (after.desk_risk_trend(), trend)):
        assert not compare(got.collect(), want, got.columns)


def test_approximate_symbol_counts_are_close(after):
    exact = {}
    dates = {r.run_id: r.run_date for r in after.t.eod_runs.collect()}
    for r in after.eod.accepted_bars.select("run_id", "trading_symbol").distinct().collect():
        if r.run_id in dates:
            exact.setdefault(dates[r.run_id], set()).add(r.trading_symbol)
    got = {r.run_date: r.approx_symbols for r in after.approx_distinct_symbols_loaded().collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - len(exact[d])) <= max(1, 0.05 * len(exact[d])) for d in exact)


def test_fingerprints_are_equal_exactly_when_frames_are(spark):
    # Two made-up histories with few different closes; the second also has some earlier and changed days.
    pick, start = random.Random(4), dt.date(2020, 1, 1)
    closes = [pick.choice([None, 0, 1, 2]) for _ in range(400)]
    changed = [pick.choice([None, 0, 1, 2]) if k % 90 == 70 else c for k, c in enumerate(closes)]
    histories = {"old": dict(enumerate(closes)), "new": dict(enumerate(changed)) | {k: 1 for k in range(-50, 0)}}
    rows = [(name, "A", start + dt.timedelta(days=k), c) for name, history in histories.items() for k, c in history.items()]
    table = spark.createDataFrame(rows, "history string, trading_symbol string, trading_date date, close_price int")
    prints = {name: {r[0]: r[1] for r in table.where(F.col("history") == name).select("trading_date", frame_fingerprint("close_price", 30)).collect()}
              for name in histories}
    same = 0
    for k in range(400):
        frames = [[history[i] for i in range(k - 29, k + 1) if i in history] for history in histories.values()]
        day = start + dt.timedelta(days=k)
        assert (prints["old"][day] == prints["new"][day]) is (frames[0] == frames[1])
        same += frames[0] == frames[1]
    assert 100 < same < 390
