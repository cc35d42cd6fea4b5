"""A row-by-row model of the end-of-day runs, in plain Python.

It applies each run in order of its start, each payload row by row, exactly
as a sequential loader would, and serves as the brute-force check of
the set-based Spark jobs. It reads the Parquet tables with pyarrow and is only
meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

FIELDS = ("trading_symbol", "date", "open", "high", "low", "close", "volume")
NUMERIC = {"open": ("open_price", 8), "high": ("high_price", 8), "low": ("low_price", 8),
           "close": ("close_price", 8), "volume": ("volume", 14)}
NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
TIERS = ((Decimal(80), "Tier 1 - Optimal"), (Decimal(50), "Tier 2 - Monitor"))


def read(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def text_of(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def to_number(v, int_digits: int):
    if v is None or not isinstance(v, str) or not NUMBER.match(v):
        return None
    try:
        d = Decimal(v.strip()).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** int_digits else None


def to_date(v):
    if not isinstance(v, str) or not DATE.match(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def load_json(text: str):
    return json.loads(text, parse_float=str, parse_int=str)


def distinct_elements(feed: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in feed:
        if r["record_pos"] is None:
            continue
        key = (r["payload_id"], r["record_pos"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def parse_price(feed: list[dict]) -> list[dict]:
    out = []
    for r in distinct_elements(feed):
        try:
            obj = load_json(r["record"])
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        row = {k: r[k] for k in ("payload_id", "record_pos", "run_id", "requested_symbol", "landed_at")}
        sym = text_of(obj.get("trading_symbol"))
        row["trading_symbol"] = sym
        row["trading_date"] = to_date(obj.get("date"))
        bad = sym is not None and len(sym) > 50
        if obj.get("date") is not None and row["trading_date"] is None:
            bad = True
        for field, (name, digits) in NUMERIC.items():
            raw = obj.get(field)
            row[name] = to_number(raw if isinstance(raw, str) else None, digits)
            if raw is not None and row[name] is None:
                bad = True
        row["bad_value"] = bad
        row["absent_fields"] = sorted(f for f in FIELDS if f not in obj)
        out.append(row)
    return out


def parse_symbols(feed: list[dict]) -> list[dict]:
    out, naming = [], {}
    for r in distinct_elements(feed):
        try:
            obj = load_json(r["record"])
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        flags = naming.setdefault(r["payload_id"], [False, False])
        flags[0] |= "registrant_name" in obj
        flags[1] |= "company_name" in obj
        out.append({
            "payload_id": r["payload_id"], "record_pos": r["record_pos"], "run_id": r["run_id"],
            "landed_at": r["landed_at"],
            "trading_symbol": text_of(obj.get("trading_symbol")),
            "registrant_name": text_of(obj.get("registrant_name")),
            "company_name": text_of(obj.get("company_name")),
        })
    for row in out:
        reg, comp = naming[row["payload_id"]]
        row["name_field"] = "registrant_name" if reg else ("company_name" if comp else None)
    return out


def classify(body: str):
    if body.strip() == "":
        return "empty", None
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed", None
    if isinstance(obj, list) and not obj:
        return "empty_array", None
    if isinstance(obj, dict):
        msg = obj.get("message")
        return "error", msg if isinstance(msg, str) else None
    return "malformed", None


def unusable(price_feed, symbol_feed) -> list[dict]:
    out, seen = [], set()
    for feed, rows_ in (("price", price_feed), ("symbol", symbol_feed)):
        for r in rows_:
            if r["record_pos"] is not None or (feed, r["payload_id"]) in seen:
                continue
            seen.add((feed, r["payload_id"]))
            kind, msg = classify(r["record"])
            out.append({"feed": feed, "payload_id": r["payload_id"], "run_id": r["run_id"],
                        "requested_symbol": r.get("requested_symbol") if feed == "price" else None,
                        "landed_at": r["landed_at"], "kind": kind, "message": msg})
    return out


def tier(score):
    if score is None:
        return None
    for bound, label in TIERS:
        if score >= bound:
            return label
    return "Tier 3 - Critical"


def score_assessments(assessments, baselines) -> dict:
    base = {b["trading_symbol"]: b["base_score"] for b in baselines}
    latest = {}
    for a in assessments:
        key = (a["trading_symbol"], a["audit_date"])
        if key not in latest or a["assessed_at"] > latest[key]["assessed_at"]:
            latest[key] = a
    out = {}
    q = Decimal("0.01")
    for key, a in latest.items():
        b = base.get(key[0], Decimal("75.00"))
        if a["adjustment"] is None:
            out[key] = (None, None, None, None, None)
            continue
        raw = min(Decimal(100), max(Decimal(0), b + a["adjustment"]))
        s = raw.quantize(q, rounding=ROUND_HALF_UP)

        def pillar(u):
            return None if u is None else min(Decimal(100), s + u).quantize(q, rounding=ROUND_HALF_UP)

        out[key] = (s, pillar(a["environmental_uplift"]), pillar(a["social_uplift"]), s, tier(s))
    return out


class Model:
    """Run every landed run in order and record what happened."""

    def __init__(self, base: str):
        t = {n: read(base, n) for n in (
            "asset_master", "market_bars", "governance_audits", "eod_runs", "watch_lists",
            "price_feed", "symbol_feed", "fallback_names", "score_baselines", "assessments")}
        self.t = t
        self.parsed_price = parse_price(t["price_feed"])
        self.parsed_symbols = parse_symbols(t["symbol_feed"])
        self.unusable = unusable(t["price_feed"], t["symbol_feed"])
        self.runs = sorted(t["eod_runs"], key=lambda r: (r["started_at"], r["run_id"]))
        self.run_by_id = {r["run_id"]: r for r in t["eod_runs"]}
        self._assets()
        self._prices()
        self._audits()

    # ------------------------------------------------------------ assets
    def _asset_rows(self, run) -> list[dict]:
        rid = run["run_id"]
        feed = [r for r in self.parsed_symbols if r["run_id"] == rid]
        usable = bool(feed) and any(r["name_field"] is not None for r in feed)
        watched = {w["trading_symbol"] for w in self.t["watch_lists"] if w["run_id"] == rid}
        fallback = {f["trading_symbol"]: f["company_name"] for f in self.t["fallback_names"]}
        out = []
        if usable:
            for r in sorted(feed, key=lambda r: r["record_pos"]):
                if r["trading_symbol"] in watched:
                    nf = r["name_field"]
                    out.append({"run_id": rid, "trading_symbol": r["trading_symbol"],
                                "company_name": r[nf] if nf else None, "source": "feed",
                                "record_pos": r["record_pos"], "feed_usable": True})
            in_feed = {r["trading_symbol"] for r in feed}
            for s in sorted(watched - in_feed):
                if s in fallback:
                    out.append({"run_id": rid, "trading_symbol": s, "company_name": fallback[s],
                                "source": "fallback", "record_pos": None, "feed_usable": True})
        else:
            for f in self.t["fallback_names"]:
                out.append({"run_id": rid, "trading_symbol": f["trading_symbol"],
                            "company_name": f["company_name"], "source": "fallback",
                            "record_pos": None, "feed_usable": False})
        return out

    def _assets(self):
        self.dimension = {a["trading_symbol"]: dict(a) for a in self.t["asset_master"]}
        self.asset_rows, self.rejected_asset_loads, self.known_after = [], [], {}
        known = set(self.dimension)
        for run in self.runs:
            batch = self._asset_rows(run)
            self.asset_rows.extend(batch)
            reason = None
            if any(r["trading_symbol"] is None or len(r["trading_symbol"]) > 50 for r in batch):
                reason = "bad_symbol"
            elif any(r["company_name"] is not None and len(r["company_name"]) > 255 for r in batch):
                reason = "long_name"
            if reason:
                self.rejected_asset_loads.append(
                    {"run_id": run["run_id"], "rows": len(batch), "reason": reason})
            else:
                for r in batch:
                    cur = self.dimension.get(r["trading_symbol"])
                    if cur is None:
                        self.dimension[r["trading_symbol"]] = {
                            "trading_symbol": r["trading_symbol"], "company_name": r["company_name"],
                            "created_at_timestamp": run["started_at"], "pipeline_run_id": run["run_id"]}
                    else:
                        cur["company_name"] = r["company_name"]
                        cur["pipeline_run_id"] = run["run_id"]
                    known.add(r["trading_symbol"])
            self.known_after[run["run_id"]] = set(known)

    def known_to(self, run_id: str) -> set:
        """Symbols known to a run: stored, or loaded by runs starting no later."""
        run = self.run_by_id.get(run_id)
        if run is None:
            return {a["trading_symbol"] for a in self.t["asset_master"]}
        last = None
        for r in self.runs:
            if r["started_at"] <= run["started_at"]:
                last = r["run_id"]
        return self.known_after[last] if last else {a["trading_symbol"] for a in self.t["asset_master"]}

    # ------------------------------------------------------------ prices
    def _prices(self):
        unusable_ids = {u["payload_id"] for u in self.unusable if u["feed"] == "price"}
        by_payload = {}
        for r in self.parsed_price:
            by_payload.setdefault(r["payload_id"], []).append(r)
        self.rejected_payloads, accepted = [], []
        for pid, recs in by_payload.items():
            if pid in unusable_ids:
                continue
            reason = None
            if any(all(f in r["absent_fields"] for r in recs) for f in FIELDS):
                reason = "missing_field"
            elif any(r["bad_value"] or r["trading_symbol"] is None or r["trading_date"] is None
                     for r in recs):
                reason = "bad_value"
            else:
                known = self.known_to(recs[0]["run_id"])
                if any(r["trading_symbol"] not in known for r in recs):
                    reason = "unknown_symbol"
            if reason:
                self.rejected_payloads.append({
                    "payload_id": pid, "run_id": recs[0]["run_id"],
                    "requested_symbol": recs[0]["requested_symbol"],
                    "landed_at": min(r["landed_at"] for r in recs), "records": len(recs),
                    "reason": reason})
            else:
                accepted.extend(recs)
        self.accepted_bars = accepted
        bars = {(b["trading_symbol"], b["trading_date"]): dict(b) for b in self.t["market_bars"]}
        for r in sorted(accepted, key=lambda r: (r["landed_at"], r["payload_id"], r["record_pos"])):
            key = (r["trading_symbol"], r["trading_date"])
            run = self.run_by_id.get(r["run_id"])
            if key not in bars:
                bars[key] = {"trading_symbol": key[0], "trading_date": key[1],
                             "open_price": r["open_price"], "high_price": r["high_price"],
                             "low_price": r["low_price"], "close_price": r["close_price"],
                             "volume": r["volume"],
                             "created_at_timestamp": run["started_at"] if run else None,
                             "pipeline_run_id": r["run_id"]}
            else:
                bars[key].update(close_price=r["close_price"], volume=r["volume"],
                                 pipeline_run_id=r["run_id"])
        self.bars = bars

    # ------------------------------------------------------------ audits
    def _audits(self):
        scores = score_assessments(self.t["assessments"], self.t["score_baselines"])
        audits = {(a["trading_symbol"], a["audit_date"]): dict(a) for a in self.t["governance_audits"]}
        self.applied_audits, self.rejected_audits = [], []
        for run in self.runs:
            requested = sorted({p["requested_symbol"] for p in self.t["price_feed"]
                                if p["run_id"] == run["run_id"]})
            known = self.known_to(run["run_id"])
            for sym in requested:
                key = (sym, run["run_date"])
                s = scores.get(key, (None,) * 5)
                if sym not in known:
                    self.rejected_audits.append({"run_id": run["run_id"], "trading_symbol": sym,
                                                 "audit_date": run["run_date"],
                                                 "internal_score": s[0],
                                                 "operational_risk_tier": s[4]})
                    continue
                self.applied_audits.append((run["run_id"], sym))
                if key not in audits:
                    audits[key] = {"trading_symbol": sym, "audit_date": run["run_date"],
                                   "internal_score": s[0], "environmental_score": s[1],
                                   "social_score": s[2], "governance_score": s[3],
                                   "operational_risk_tier": s[4],
                                   "created_at_timestamp": run["started_at"],
                                   "pipeline_run_id": run["run_id"]}
                else:
                    audits[key].update(internal_score=s[0], operational_risk_tier=s[4],
                                       pipeline_run_id=run["run_id"])
        self.audits = audits
