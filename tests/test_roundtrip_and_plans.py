"""Landed files round-trip to the landed tables; plans keep their intended shape."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import compare
from tests.conftest import data_dir
from tidemark.operators.window import market_volatility
from tidemark.plans import report
from tidemark.sources.feeds import parse_price_feed, scan_landed_payloads
from tidemark.sources.tables import Tables


def write_payload_files(price_feed_rows, root):
    """Rebuild each landed price payload as one JSON file, as the vendor sent it."""
    payloads = {}
    for r in price_feed_rows:
        payloads.setdefault(r["payload_id"], {"run": r["run_id"], "sym": r["requested_symbol"],
                                              "items": {}, "body": None})
        p = payloads[r["payload_id"]]
        if r["record_pos"] is None:
            p["body"] = r["record"]
        else:
            p["items"][r["record_pos"]] = r["record"]
    for pid, p in payloads.items():
        folder = os.path.join(root, f"run_id={p['run']}", f"requested_symbol={p['sym']}")
        os.makedirs(folder, exist_ok=True)
        body = p["body"] if p["body"] is not None else (
            "[" + ",".join(p["items"][k] for k in sorted(p["items"])) + "]")
        with open(os.path.join(folder, f"{pid}.json"), "w") as fh:
            fh.write(body)


def test_landed_files_round_trip(spark):
    t = Tables(spark, data_dir("sf0.001"))
    rows = [r.asDict() for r in t.price_feed.collect()]
    root = tempfile.mkdtemp(prefix="landed-")
    write_payload_files(rows, root)
    scanned = scan_landed_payloads(spark, root)
    cols = ["payload_id", "record_pos", "run_id", "requested_symbol", "trading_symbol",
            "trading_date", "open_price", "high_price", "low_price", "close_price", "volume",
            "bad_value", "absent_fields"]
    got = parse_price_feed(scanned).select(*cols).collect()
    want = parse_price_feed(t.price_feed).select(*cols).collect()
    assert not compare(got, want, cols)
    bodies_got = scanned.where(F.col("record_pos").isNull()).select("payload_id", "record").collect()
    bodies_want = (t.price_feed.where(F.col("record_pos").isNull())
                   .dropDuplicates(["payload_id"]).select("payload_id", "record").collect())
    assert sorted(bodies_got) == sorted(bodies_want)


def test_files_keep_digits_symbols_and_empty_answers(spark, tmp_path):
    # Invented answers of a vendor.
    record = '{"trading_symbol":"007","date":"2024-05-01","open":1,"high":1,"low":1,"close":1.50,"volume":%s}'
    bodies = {("007", 1): "[" + record % "12345678901234.5678" + "]", ("^JKSE", 2): "", ("A+B", 3): "",
              ("1E5", 4): "[" + record % 1 + "] trailing", ("^X", 5): "\n[" + record % 99999999999999 + ", " + record % 2 + "]\n"}
    for (symbol, payload), body in bodies.items():
        folder = tmp_path / "run_id=01" / f"requested_symbol={symbol.replace('^', '%5E')}"
        folder.mkdir(parents=True)
        (folder / f"{payload}.json").write_text(body)
    rows = scan_landed_payloads(spark, str(tmp_path))
    assert {(r["run_id"], r["requested_symbol"], r["payload_id"]) for r in rows.collect()} == {("01", *key) for key in bodies}
    assert {r["payload_id"] for r in rows.where("record_pos is null").collect()} == {2, 3, 4}
    volumes = {(r["payload_id"], r["record_pos"]): str(r["volume"]) for r in parse_price_feed(rows).collect()}
    assert volumes == {(1, 0): "12345678901234.5678", (5, 0): "99999999999999.0000", (5, 1): "2.0000"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_has_one_window_and_no_python(spark):
    t = Tables(spark, data_dir("sf0.001"))
    df = report.exception_report(t.market_bars, t.asset_master, t.governance_audits)
    text = plan_text(df)
    assert text.count("Window [") == 1
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_symbol_filter_reaches_the_scan(spark):
    t = Tables(spark, data_dir("sf0.001"))
    df = market_volatility(t.market_bars).where(F.col("trading_symbol") == "IDXW.XI")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trading_symbol), EqualTo(trading_symbol,IDXW.XI)]" in text


def test_report_reads_only_needed_bar_columns(spark):
    t = Tables(spark, data_dir("sf0.001"))
    df = report.exception_report(t.market_bars, t.asset_master, t.governance_audits)
    text = plan_text(df)
    assert "ReadSchema: struct<trading_symbol:string,trading_date:date,close_price:decimal(12,4)>" in text
