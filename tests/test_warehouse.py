"""The warehouse survives reopening, and a repeated end-of-day run changes nothing."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import data_dir
from tidemark import jobs
from tidemark.schemas import WAREHOUSE_SPECS
from tidemark.sources.warehouse import VersionedTable, Warehouse, open_warehouse


def snapshot(wh):
    return {name: sorted(map(tuple, wh.table(name).collect()), key=repr) for name in WAREHOUSE_SPECS}


def bar(symbol, day, close="1.0000", run="r0"):
    price = Decimal(close)
    return symbol, dt.date.fromisoformat(day), price, price, price, price, Decimal(1), dt.datetime(2024, 1, 1), run


def small_warehouse(spark, tmp_path, rows):
    frame = spark.createDataFrame(rows, WAREHOUSE_SPECS["market_bars"].schema)
    return open_warehouse(spark, str(tmp_path / "small"), {"market_bars": frame}, names=("market_bars",)), frame


def test_rewrites_touch_only_their_months_and_may_empty_them(spark, tmp_path):
    wh, frame = small_warehouse(spark, tmp_path, [bar("A", "2024-01-05"), bar("A", "2024-02-05"), bar("B", "2024-03-05")])
    before = wh.table("market_bars")
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)

    wh.rewrite_months("market_bars", [], frame.limit(0))
    assert wh.table("market_bars").count() == 3

    new = spark.createDataFrame([bar("A", "2024-01-06", "2.0000")], frame.schema)
    wh.rewrite_months("market_bars", [january, february], new)
    expected = {("A", dt.date(2024, 1, 6)), ("B", dt.date(2024, 3, 5))}
    assert {(r[0], r[1]) for r in wh.table("market_bars").collect()} == expected
    registered = spark.newSession().table(f"`{wh.database}`.market_bars")
    assert {(r[0], r[1]) for r in registered.collect()} == expected
    assert before.count() == 3, "a reader of the version before keeps its rows"


def test_a_stop_before_the_version_is_written_loses_nothing(spark, tmp_path, monkeypatch):
    wh, frame = small_warehouse(spark, tmp_path, [bar("A", "2024-01-05")])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            wh.rewrite_months("market_bars", [dt.date(2024, 1, 1)], frame.limit(0))
    assert Warehouse(spark, wh.location, names=("market_bars",)).open().table("market_bars").count() == 1


def test_opening_adopts_stored_tables_without_copying(spark, tmp_path):
    location = tmp_path / "adopted"
    rows = jobs.load_asset_master(spark, data_dir("sf0.001"), str(location))
    assert rows.count() > 0
    assert not (location / "market_bars").exists()
    jobs.open_warehouse(spark, data_dir("sf0.001"), str(location))
    assert not list((location / "market_bars").glob("data/*"))
