"""Steps of the loads: what is derived once, and how much of it moves."""

import datetime as dt

from tests.conftest import data_dir
from tidemark import jobs
from tidemark.operators import assets
from tidemark.plans.loads import EndOfDay
from tidemark.sources.tables import Tables

START = dt.datetime(2026, 1, 5, 18)


def _inputs(spark):
    symbols = spark.createDataFrame(
        [("r", 1, START, 0, "AAA", None, "Alpha", "company_name")],
        "run_id string, payload_id long, landed_at timestamp_ntz, record_pos int, trading_symbol string, "
        "registrant_name string, company_name string, name_field string")
    watched = spark.createDataFrame([("r", 0, "AAA"), ("r", 1, "BBB")], "run_id string, list_pos int, trading_symbol string")
    names = spark.createDataFrame([("BBB", "Beta")], "trading_symbol string, company_name string")
    runs = spark.createDataFrame([("r", START)], "run_id string, started_at timestamp_ntz")
    return symbols, watched, names, runs


def test_later_parts_of_a_batch_use_the_kept_feed_rows(spark):
    kept = []

    def keep(name, rows):
        kept.append(name)
        return rows.where("trading_symbol = 'BBB'") if name == "feed_rows" else rows

    batches = assets.compact_batches(*_inputs(spark), keep=keep)
    assert kept == ["feed_rows", "rejected_asset_loads", "applied_asset_rows"]
    assert [r["trading_symbol"] for r in batches.applied.collect()] == ["BBB"]


def test_watch_lists_are_not_broadcast(spark):
    symbols, watched, _, runs = _inputs(spark)
    rows = assets.usable_feed_rows(symbols, watched, assets.feed_usability(symbols, runs))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [run_id" in line and ", trading_symbol" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert [r["company_name"] for r in rows.collect()] == ["Alpha"]


def test_symbol_lists_are_joined_once(spark):
    _, _, _, runs = _inputs(spark)
    symbols = spark.createDataFrame(
        [("r", 1, START, k, symbol, None, name, "company_name") for k, (symbol, name) in enumerate(
            [("AAA", "Alpha"), ("AAA", None), ("CCC", "Gamma"), (None, "Nameless")])],
        "run_id string, payload_id long, landed_at timestamp_ntz, record_pos int, trading_symbol string, "
        "registrant_name string, company_name string, name_field string")
    watched = spark.createDataFrame([("r", s) for s in ("AAA", "AAA", "BBB", "DDD", None)], "run_id string, trading_symbol string")
    names = spark.createDataFrame(
        [("AAA", "Unused"), ("BBB", "Beta"), ("BBB", None), (None, "Nobody")], "trading_symbol string, company_name string")
    usability = assets.feed_usability(symbols, runs)
    rows = assets.feed_batches(symbols, watched, names, usability)
    apart = assets.usable_feed_rows(symbols, watched, usability).unionByName(assets.feed_gap_fill(symbols, watched, names, usability))
    assert rows.columns == apart.columns
    assert sorted(map(str, rows.collect())) == sorted(map(str, apart.collect()))
    assert {(r["trading_symbol"], r["company_name"]) for r in rows.collect()} == {
        ("AAA", "Alpha"), ("AAA", None), ("BBB", "Beta"), ("BBB", None)}


def test_withdrawal_derives_no_batch_again(spark, monkeypatch):
    calls, derive = [], assets.feed_batches
    monkeypatch.setattr(assets, "feed_batches", lambda *given: calls.append(1) or derive(*given))
    jobs.withdraw_run(spark, data_dir("sf0.001")).collect()
    assert len(calls) == 1


def test_load_summary_needs_only_the_status_of_payloads(spark, tmp_path):
    status = spark.createDataFrame(
        [(1, "r", "AAA", START, "accepted", None, 3), (2, "r", "AAA", START, "rejected", "bad_value", 5),
         (3, "r", "BBB", START, "rejected", "bad_value", 4), (4, "r", "CCC", START, "unusable", None, 0)],
        "payload_id long, run_id string, requested_symbol string, landed_at timestamp_ntz, status string, reason string, records long")
    watched = spark.createDataFrame([("r", s) for s in ("AAA", "BBB", "CCC", "DDD")], "run_id string, trading_symbol string")
    # The folder holds no table: only the given frames can be read.
    tables = Tables(spark, str(tmp_path)).replaced(watch_lists=watched)
    rows = EndOfDay(tables, payload_status=status).load_summary().collect()
    assert sorted((r["trading_symbol"], r["rows_loaded"], r["status"]) for r in rows) == [
        ("AAA", 3, "loaded"), ("BBB", 0, "rejected"), ("CCC", 0, "empty"), ("DDD", 0, "not_fetched")]
