"""The set-based load jobs equal a row-by-row model of the runs."""

import pytest

from tests.compare import compare
from tests.conftest import data_dir
from tests.model import Model
from tidemark import jobs

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    base = data_dir(request.param)
    return base, Model(base)


def check(df, expected_rows):
    cols = df.columns
    want = [tuple(r.get(c) for c in cols) for r in expected_rows]
    problems = compare(df.collect(), want, cols)
    assert not problems, "\n".join(problems[:3])


def test_parse_price_feed(spark, case):
    base, m = case
    check(jobs.parse_price_feed(spark, base), m.parsed_price)


def test_parse_symbol_feed(spark, case):
    base, m = case
    check(jobs.parse_symbol_feed(spark, base), m.parsed_symbols)


def test_unusable_payloads(spark, case):
    base, m = case
    check(jobs.unusable_payloads(spark, base), m.unusable)


def test_asset_master_rows(spark, case):
    base, m = case
    check(jobs.asset_master_rows(spark, base), m.asset_rows)


def test_rejected_asset_loads(spark, case):
    base, m = case
    check(jobs.rejected_asset_loads(spark, base), m.rejected_asset_loads)


def test_load_asset_master(spark, case):
    base, m = case
    check(jobs.load_asset_master(spark, base), list(m.dimension.values()))


def test_rejected_payloads(spark, case):
    base, m = case
    check(jobs.rejected_payloads(spark, base), m.rejected_payloads)


def test_accepted_bars(spark, case):
    base, m = case
    check(jobs.accepted_bars(spark, base), m.accepted_bars)


def test_load_market_bars(spark, case):
    base, m = case
    check(jobs.load_market_bars(spark, base), list(m.bars.values()))


def test_rejected_audits(spark, case):
    base, m = case
    check(jobs.rejected_audits(spark, base), m.rejected_audits)


def test_load_governance_audits(spark, case):
    base, m = case
    check(jobs.load_governance_audits(spark, base), list(m.audits.values()))


def test_fallback_usage(spark, case):
    base, m = case
    expected = []
    watched_by_run = {}
    for w in m.t["watch_lists"]:
        watched_by_run.setdefault(w["run_id"], set()).add(w["trading_symbol"])
    for run in m.t["eod_runs"]:
        rows = [r for r in m.asset_rows if r["run_id"] == run["run_id"]]
        covered = {r["trading_symbol"] for r in rows}
        whole = any(not r["feed_usable"] for r in rows) or not rows
        expected.append({
            "run_id": run["run_id"],
            "feed_rows": sum(r["source"] == "feed" for r in rows),
            "fallback_rows": sum(r["source"] == "fallback" for r in rows),
            "whole_fallback": whole,
            "unfilled": len(watched_by_run.get(run["run_id"], set()) - covered),
        })
    check(jobs.fallback_usage(spark, base), expected)


def test_load_summary(spark, case):
    base, m = case
    status = {}
    unusable_ids = {u["payload_id"] for u in m.unusable if u["feed"] == "price"}
    rejected_ids = {r["payload_id"] for r in m.rejected_payloads}
    accepted_rows = {}
    for r in m.accepted_bars:
        accepted_rows[r["payload_id"]] = accepted_rows.get(r["payload_id"], 0) + 1
    for p in m.t["price_feed"]:
        key = (p["run_id"], p["requested_symbol"])
        pid = p["payload_id"]
        state = "unusable" if pid in unusable_ids else (
            "rejected" if pid in rejected_ids else "accepted")
        status.setdefault(key, {})[pid] = state
    expected = []
    seen = set()
    for w in m.t["watch_lists"]:
        key = (w["run_id"], w["trading_symbol"])
        if key in seen:
            continue
        seen.add(key)
        payloads = status.get(key, {})
        states = set(payloads.values())
        state = ("loaded" if "accepted" in states else "rejected" if "rejected" in states
                 else "empty" if states else "not_fetched")
        rows = sum(accepted_rows.get(pid, 0) for pid in payloads)
        expected.append({"run_id": key[0], "trading_symbol": key[1], "rows_loaded": rows,
                         "status": state})
    check(jobs.load_summary(spark, base), expected)


def test_end_of_day_run(spark, case):
    base, m = case
    unusable_ids = {u["payload_id"] for u in m.unusable if u["feed"] == "price"}
    rejected_ids = {r["payload_id"] for r in m.rejected_payloads}
    skipped = {r["run_id"] for r in m.rejected_asset_loads}
    expected = []
    for run in m.t["eod_runs"]:
        rid = run["run_id"]
        batch = [r for r in m.asset_rows if r["run_id"] == rid]
        payloads = {p["payload_id"] for p in m.t["price_feed"] if p["run_id"] == rid}
        expected.append({
            "run_id": rid, "desk": run["desk"], "run_date": run["run_date"],
            "stopped": run["finished_at"] is None,
            "symbol_feed_usable": bool(batch) and all(r["feed_usable"] for r in batch),
            "assets_loaded": 0 if rid in skipped else len(batch),
            "payloads": len(payloads),
            "unusable": len(payloads & unusable_ids),
            "rejected": len(payloads & rejected_ids),
            "accepted": len(payloads - unusable_ids - rejected_ids),
            "bars_applied": sum(1 for r in m.accepted_bars if r["run_id"] == rid),
            "audits_loaded": sum(1 for a in m.applied_audits if a[0] == rid),
        })
    check(jobs.end_of_day_run(spark, base), expected)


def test_payload_status(spark, case):
    base, m = case
    unusable_ids = {u["payload_id"] for u in m.unusable if u["feed"] == "price"}
    reasons = {r["payload_id"]: r["reason"] for r in m.rejected_payloads}
    records = {}
    for r in m.parsed_price:
        records[r["payload_id"]] = records.get(r["payload_id"], 0) + 1
    first = {}
    for p in m.t["price_feed"]:
        pid = p["payload_id"]
        cur = first.get(pid)
        if cur is None or p["landed_at"] < cur["landed_at"]:
            first[pid] = p
    expected = []
    for pid, p in first.items():
        status = "unusable" if pid in unusable_ids else (
            "rejected" if pid in reasons else "accepted")
        expected.append({
            "payload_id": pid, "run_id": p["run_id"], "requested_symbol": p["requested_symbol"],
            "landed_at": p["landed_at"], "status": status,
            "reason": reasons.get(pid) if status == "rejected" else None,
            "records": 0 if status == "unusable" else records.get(pid, 0),
        })
    check(jobs.payload_status(spark, base), expected)


def test_collapse_bar_revisions(spark, case):
    base, m = case
    folded = {}
    ordered = sorted(m.accepted_bars, key=lambda r: (r["landed_at"], r["payload_id"], r["record_pos"]))
    for r in ordered:
        key = (r["trading_symbol"], r["trading_date"])
        if key not in folded:
            folded[key] = {"trading_symbol": key[0], "trading_date": key[1],
                           "open_price": r["open_price"], "high_price": r["high_price"],
                           "low_price": r["low_price"], "first_run_id": r["run_id"],
                           "first_landed_at": r["landed_at"], "revisions": 0}
        f = folded[key]
        f.update(close_price=r["close_price"], volume=r["volume"], last_run_id=r["run_id"])
        f["revisions"] += 1
    check(jobs.collapse_bar_revisions(spark, base), list(folded.values()))


def test_missing_watch_symbols(spark, case):
    base, m = case
    fallback = {f["trading_symbol"] for f in m.t["fallback_names"]}
    expected, seen = [], set()
    for run in m.t["eod_runs"]:
        rid = run["run_id"]
        feed = [r for r in m.parsed_symbols if r["run_id"] == rid]
        if not feed or all(r["name_field"] is None for r in feed):
            continue
        in_feed = {r["trading_symbol"] for r in feed}
        for w in m.t["watch_lists"]:
            key = (rid, w["trading_symbol"])
            if w["run_id"] == rid and w["trading_symbol"] not in in_feed and key not in seen:
                seen.add(key)
                expected.append({"run_id": rid, "trading_symbol": w["trading_symbol"],
                                 "in_fallback": w["trading_symbol"] in fallback})
    check(jobs.missing_watch_symbols(spark, base), expected)


def test_symbol_mismatch_records(spark, case):
    base, m = case
    expected = []
    for r in m.parsed_price:
        sym, req = r["trading_symbol"], r["requested_symbol"]
        if sym is None or sym != req:
            kind = "missing" if sym is None else ("case" if sym.lower() == req.lower() else "other")
            expected.append({"payload_id": r["payload_id"], "record_pos": r["record_pos"],
                             "run_id": r["run_id"], "requested_symbol": req,
                             "trading_symbol": sym, "kind": kind})
    check(jobs.symbol_mismatch_records(spark, base), expected)


def test_bar_revision_profile(spark, case):
    base, m = case
    groups = {}
    for r in m.parsed_price:
        if r["trading_symbol"] is None or r["trading_date"] is None:
            continue
        groups.setdefault((r["trading_symbol"], r["trading_date"]), []).append(r)
    expected = []
    for (sym, day), rows in groups.items():
        if len(rows) < 2:
            continue
        expected.append({
            "trading_symbol": sym, "trading_date": day, "records": len(rows),
            "payloads": len({r["payload_id"] for r in rows}),
            "runs": len({r["run_id"] for r in rows}),
            "distinct_closes": len({r["close_price"] for r in rows if r["close_price"] is not None}),
            "null_closes": sum(r["close_price"] is None for r in rows),
        })
    check(jobs.bar_revision_profile(spark, base), expected)


def test_name_variants(spark, case):
    base, m = case
    offered = {}
    for r in m.parsed_symbols:
        nf = r["name_field"]
        if r["trading_symbol"] is not None and nf and r[nf] is not None:
            offered.setdefault(r["trading_symbol"], set()).add(r[nf])
    for f in m.t["fallback_names"]:
        if f["company_name"] is not None:
            offered.setdefault(f["trading_symbol"], set()).add(f["company_name"])
    stored = {a["trading_symbol"]: a["company_name"] for a in m.t["asset_master"]}
    expected = []
    for sym, names in offered.items():
        if len(names) < 2:
            continue
        expected.append({"trading_symbol": sym, "variants": sorted(names),
                         "folded_variants": len({n.strip().lower() for n in names}),
                         "stored_name": stored.get(sym)})
    check(jobs.name_variants(spark, base), expected)


def test_replayed_payloads(spark, case):
    base, m = case
    content, landed = {}, {}
    for p in m.t["price_feed"]:
        pid = p["payload_id"]
        c = content.setdefault(pid, [p["run_id"], p["requested_symbol"], set()])
        c[2].add((p["record_pos"], p["record"]))
        landed[pid] = min(landed.get(pid, p["landed_at"]), p["landed_at"])
    groups = {}
    for pid, (run, sym, items) in content.items():
        groups.setdefault((run, sym, frozenset(items)), []).append(pid)
    expected = []
    for (run, sym, _), ids in groups.items():
        if len(ids) < 2:
            continue
        first = min(ids, key=lambda i: (landed[i], i))
        expected.append({"run_id": run, "requested_symbol": sym, "first_payload_id": first,
                         "copies": len(ids), "last_landed_at": max(landed[i] for i in ids)})
    check(jobs.replayed_payloads(spark, base), expected)


def test_dimension_name_changes(spark, case):
    base, m = case
    old = {a["trading_symbol"]: a["company_name"] for a in m.t["asset_master"]}
    expected = []
    for sym, row in m.dimension.items():
        new = row["company_name"]
        if sym in old and old[sym] == new:
            continue
        if sym not in old:
            kind = "added"
        elif new is None:
            kind = "to_null"
        elif old[sym] is None:
            kind = "from_null"
        elif old[sym].strip().lower() == new.strip().lower():
            kind = "case_or_space"
        else:
            kind = "other"
        expected.append({"trading_symbol": sym, "old_name": old.get(sym), "new_name": new,
                         "kind": kind, "last_run_id": row["pipeline_run_id"]})
    check(jobs.dimension_name_changes(spark, base), expected)


def test_restated_bars(spark, case):
    base, m = case
    stored = {(b["trading_symbol"], b["trading_date"]): b for b in m.t["market_bars"]}
    last = {}
    for r in sorted(m.accepted_bars, key=lambda r: (r["landed_at"], r["payload_id"], r["record_pos"])):
        last[(r["trading_symbol"], r["trading_date"])] = r
    expected = []
    for key, r in last.items():
        s = stored.get(key)
        if s is None or (s["close_price"] == r["close_price"] and s["volume"] == r["volume"]):
            continue
        pct = None
        if s["close_price"] is not None and r["close_price"] is not None and s["close_price"] != 0:
            pct = float((r["close_price"] - s["close_price"]) / s["close_price"] * 100)
        expected.append({"trading_symbol": key[0], "trading_date": key[1],
                         "stored_close": s["close_price"], "new_close": r["close_price"],
                         "stored_volume": s["volume"], "new_volume": r["volume"],
                         "close_change_pct": pct, "last_run_id": r["run_id"]})
    check(jobs.restated_bars(spark, base), expected)


def test_unscored_loaded_bars(spark, case):
    base, m = case
    stored = {(b["trading_symbol"], b["trading_date"]) for b in m.t["market_bars"]}
    expected = []
    for key, b in m.bars.items():
        if key in stored:
            continue
        audit = m.audits.get(key)
        if audit is None:
            reason = "no_audit"
        elif audit["internal_score"] is None:
            reason = "null_score"
        else:
            continue
        expected.append({"trading_symbol": key[0], "trading_date": key[1],
                         "pipeline_run_id": b["pipeline_run_id"], "reason": reason})
    check(jobs.unscored_loaded_bars(spark, base), expected)
