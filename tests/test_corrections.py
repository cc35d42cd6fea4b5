"""Runs taken back out, refused loads retried, and days loaded one by one equal plain full loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators.assets import EARLIEST
from tidemark.plans import loads
from tidemark.plans.corrections import refused_table, retry_refused, withdraw_run
from tidemark.plans.loads import EndOfDay
from tidemark.schemas import WAREHOUSE_SPECS
from tidemark.sources.feeds import parse_price_feed
from tidemark.sources.tables import Tables
from tidemark.sources.warehouse import open_warehouse


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def full_load(t, **given):
    eod = EndOfDay(t, **given)
    return {"asset_master": eod.loaded_assets(), "market_bars": eod.loaded_bars(), "governance_audits": eod.loaded_audits()}


def warehouse(t, location):
    return open_warehouse(t.spark, str(location), {name: getattr(t, name) for name in WAREHOUSE_SPECS})


def keyed(frame, name):
    spec = WAREHOUSE_SPECS[name]
    return {tuple(r[k] for k in spec.keys): tuple(r[c] for c in spec.columns) for r in frame.collect()}


def changes(before, after):
    """(table, symbol, date, change) for every key whose row differs."""
    out = set()
    for name in WAREHOUSE_SPECS:
        old, new = keyed(before[name], name), keyed(after[name], name)
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                change = "removed" if key not in new else "added" if key not in old else "changed"
                out.add((name, key[0], key[1] if len(key) > 1 else None, change))
    return out


@pytest.fixture(scope="module")
def small(spark):
    """The small tables, without every second watched symbol in the stored dimension."""
    t = Tables(spark, data_dir("sf0.001"))
    watched = t.watch_lists.select("trading_symbol").distinct()
    missing = watched.where(F.crc32("trading_symbol") % 2 == 0)
    return t.replaced(asset_master=t.asset_master.join(missing, "trading_symbol", "left_anti").select(*t.asset_master.columns))


@pytest.mark.parametrize("place", [-1, 0])
def test_a_withdrawn_run_leaves_no_trace(spark, small, tmp_path, place):
    run = sorted((r["started_at"], r["run_id"]) for r in small.eod_runs.collect())[place][1]
    wh = warehouse(small, tmp_path)
    found = withdraw_run(EndOfDay(small), wh, None if place == -1 else run)
    without = small.replaced(**{name: getattr(small, name).where(F.col("run_id") != run)
                                for name in ("eod_runs", "watch_lists", "price_feed", "symbol_feed")})
    expected = full_load(without)
    for name, table in expected.items():
        assert rows(wh.table(name)) == rows(table), name
    listed = [(r["table_name"], r["trading_symbol"], r["fact_date"], r["change"]) for r in found.collect()]
    assert len(set(listed)) == len(listed) and set(listed) == changes(full_load(small), expected)
    assert len(listed) > 20


def test_refused_loads_are_recovered_once_their_symbols_are_known(spark, small, tmp_path):
    eod, wh = EndOfDay(small), warehouse(small, tmp_path)
    found = retry_refused(eod, wh)
    everywhere = eod.loaded_assets().select("trading_symbol", F.lit(EARLIEST).cast("timestamp_ntz").alias("known_since"))
    expected = full_load(small, known=everywhere)
    for name, table in expected.items():
        assert rows(wh.table(name)) == rows(table), name
    listed = {(r["table_name"], r["trading_symbol"], r["fact_date"], r["change"]) for r in found.collect()}
    assert listed == changes(full_load(small), expected) and {"added", "changed"} >= {key[3] for key in listed}
    assert {"market_bars", "governance_audits"} == {key[0] for key in listed}
    left = EndOfDay(small, known=everywhere)
    assert {r["payload_id"] for r in refused_table(wh, "refused_payloads").read().collect()} == {r["payload_id"] for r in left.rejected_payloads.collect()}
    assert refused_table(wh, "refused_audits").read().count() == left.rejected_audits().count()
    before = {name: rows(wh.table(name)) for name in WAREHOUSE_SPECS}
    assert retry_refused(EndOfDay(small), wh).count() == 0
    assert {name: rows(wh.table(name)) for name in WAREHOUSE_SPECS} == before
