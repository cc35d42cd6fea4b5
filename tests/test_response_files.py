"""Response files load like the landed tables, and each of them once."""

import datetime as dt
import os

import pytest

from tests.conftest import data_dir
from tidemark import jobs
from tidemark.sources.tables import Tables
from tidemark.sources.warehouse import Warehouse


def write_files(feed, root, keep):
    """One file for each payload whose id ``keep`` accepts, dated when it landed."""
    payloads = {}
    for row in feed:
        payloads.setdefault(row["payload_id"], (row, {}))[1][row["record_pos"]] = row["record"]
    for payload, (row, records) in payloads.items():
        if not keep(payload):
            continue
        folder = os.path.join(root, f"run_id={row['run_id']}", *([f"requested_symbol={row['requested_symbol']}"] if "requested_symbol" in row else []))
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"{payload}.json")
        with open(path, "w") as file:
            file.write(records[None] if None in records else "[" + ",".join(records[k] for k in sorted(records)) + "]")
        landed = row["landed_at"].replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (landed, landed))


def rows(frame, columns=None):
    return sorted(map(tuple, (frame.select(*columns) if columns else frame).collect()), key=repr)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_files_load_once_and_like_the_tables(spark, tmp_path, zone):
    base, root = data_dir("sf0.001"), str(tmp_path)
    prices, symbols, location = (os.path.join(root, name) for name in ("prices", "symbols", "warehouse"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        t = Tables(spark, base)
        price_feed = [r.asDict() for r in t.price_feed.collect()]
        # The last payloads to land come in a second load.
        order = sorted({(r["landed_at"], r["payload_id"]) for r in price_feed})
        first = {payload for _, payload in order[:80]}
        write_files(price_feed, prices, first.__contains__)
        write_files([r.asDict() for r in t.symbol_feed.collect()], symbols, lambda _: True)
        assert jobs.load_response_files(spark, base, prices, symbols, location).count() == 80
        write_files(price_feed, prices, lambda payload: payload not in first)
        ledger = jobs.load_response_files(spark, base, prices, symbols, location)

        assert rows(ledger, ["payload_id", "status", "reason"]) == rows(jobs.payload_status(spark, base), ["payload_id", "status", "reason"])
        wh = Warehouse(spark, location, names=("asset_master", "market_bars")).open()
        expected = jobs.load_market_bars(spark, base), jobs.load_asset_master(spark, base)
        loaded = rows(wh.table("market_bars")), rows(wh.table("asset_master"))
        assert loaded == (rows(expected[0]), rows(expected[1]))
        assert sum(r["bars_inserted"] for r in ledger.collect()) == len(loaded[0]) - t.market_bars.count()

        before = rows(ledger)
        assert rows(jobs.load_response_files(spark, base, prices, symbols, location)) == before
        assert (rows(wh.table("market_bars")), rows(wh.table("asset_master"))) == loaded
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
