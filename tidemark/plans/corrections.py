"""Correct a loaded warehouse: take a faulty run back out, or add what a repaired dimension recovers.

Neither loads everything again. The rows that runs had accepted are kept with
their place in the loading order, so only the keys that a correction touches are
merged anew, from the rows before the loads and all accepted rows that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.loads import PAYLOAD, RUN, SYMBOL, EndOfDay
from tidemark.plans.writes import write_loaded_audits, write_loaded_bars
from tidemark.schemas import WAREHOUSE_SPECS, TableSpec
from tidemark.sources.warehouse import VersionedTable, Warehouse, in_months, months_of

KEY_NAMES = [SYMBOL, "fact_date"]
#: What the loads refused, kept in the warehouse until it is recovered.
REFUSED = {
    "refused_payloads": ([PAYLOAD], "payload_id long, run_id string, requested_symbol string, landed_at timestamp_ntz, records long, reason string"),
    "refused_audits": ([RUN, SYMBOL], "run_id string, trading_symbol string, audit_date date, internal_score decimal(5,2), operational_risk_tier string"),
}


def refused_table(wh: Warehouse, name: str) -> VersionedTable:
    keys, schema = REFUSED[name]
    spec = TableSpec(name, T.StructType.fromDDL(schema), tuple(keys), (), ())
    return VersionedTable(wh.spark, wh.path(f"_{name}"), spec)


def differences(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys whose row ``after`` is missing, added or differs in any column, with both rows."""
    keys = list(spec.keys)
    both = before.select(*keys, F.struct(*spec.columns).alias("before")).join(
        after.select(*keys, F.struct(*spec.columns).alias("after")), keys, "full")
    change = F.when(F.col("after").isNull(), "removed").when(F.col("before").isNull(), "added").otherwise("changed")
    dated = F.col(spec.date_column) if spec.date_column else F.lit(None).cast("date")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.lit(spec.name).alias("table_name"), SYMBOL, dated.alias("fact_date"), change.alias("change"), "after")


def _correct_facts(eod: EndOfDay, wh: Warehouse, name: str, touched: DataFrame, remaining: EndOfDay) -> DataFrame:
    """Merge the keys of ``touched`` again from the accepted rows of ``remaining``, and write their months."""
    spec = WAREHOUSE_SPECS[name]
    keys = eod._keep(f"touched_{name}", touched.select(*spec.keys).distinct())
    months = months_of(keys, spec.date_column)
    near = in_months(spec.date_column, months)

    def of_keys(rows: DataFrame, how: str = "left_semi") -> DataFrame:
        return rows.where(near).join(keys, list(spec.keys), how)

    stored = of_keys(getattr(eod.t, name))
    if name == "market_bars":
        merged = EndOfDay(remaining.t, accepted_bars=of_keys(remaining.accepted_bars)).loaded_bars(stored, all_touched=True)
    else:
        merged = EndOfDay(remaining.t, applied_audits=of_keys(remaining.applied_audits)).loaded_audits(stored, all_touched=True)
    corrected, loaded = eod._keep(f"corrected_{name}", merged), wh.table(name)
    changed = eod._keep(f"changes_{name}", differences(of_keys(loaded), corrected, spec))
    if not changed.isEmpty():
        wh.rewrite_months(name, months, of_keys(loaded, "left_anti").unionByName(corrected))
    return changed


def _load(eod: EndOfDay, wh: Warehouse) -> None:
    wh.replace("asset_master", eod.loaded_assets(wh.table("asset_master")))
    write_loaded_bars(wh, eod)
    write_loaded_audits(wh, eod)


def withdraw_run(eod: EndOfDay, wh: Warehouse, run_id: str | None = None) -> DataFrame:
    """Load ``eod`` into ``wh`` and take one run back out, by default the last to start.

    Values that the run had overwritten return. If only that run had introduced
    a symbol, other runs' payloads and audits with the symbol go too. Returns one
    row for each key that changes.
    """
    _load(eod, wh)
    if run_id is None:
        run_id = eod.runs.orderBy(F.desc("started_at"), F.desc(RUN)).select(RUN).first()[0]

    def others(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(RUN) != run_id)

    t = eod.t
    rest = EndOfDay(
        t.replaced(eod_runs=others(t.eod_runs), watch_lists=others(t.watch_lists)),
        parsed_symbols=others(eod.parsed_symbols), feed_rows=others(eod.batches.feed_rows))
    # Without a run, symbols can only become known later: nothing else is accepted than before.
    starts = t.eod_runs.select(RUN, "started_at")
    symbols = others(eod.accepted_bars).select(PAYLOAD, RUN, SYMBOL).distinct().join(starts, RUN, "left")
    unknown = symbols.join(rest.known, SYMBOL, "left").where(~rest.is_known())
    lost = eod._keep("lost_payloads", unknown.select(PAYLOAD).distinct())
    rest.accepted_bars = others(eod.accepted_bars).join(lost, PAYLOAD, "left_anti")
    lost_audits = others(eod.applied_audits).drop("known_since").join(rest.known, SYMBOL, "left").where(~rest.is_known()).select(RUN, SYMBOL)
    rest.applied_audits = others(eod.applied_audits).join(lost_audits, [RUN, SYMBOL], "left_anti")

    own = F.col(RUN) == run_id
    bars = eod.accepted_bars.where(own).unionByName(eod.accepted_bars.join(lost, PAYLOAD, "left_semi"))
    audits = eod.applied_audits.where(own).unionByName(eod.applied_audits.join(lost_audits, [RUN, SYMBOL], "left_semi"))
    assets = eod._keep("corrected_assets", rest.loaded_assets())
    changed = eod._keep("changes_asset_master", differences(wh.table("asset_master"), assets, WAREHOUSE_SPECS["asset_master"]))
    wh.replace("asset_master", assets)
    parts = [changed, _correct_facts(eod, wh, "market_bars", bars, rest), _correct_facts(eod, wh, "governance_audits", audits, rest)]
    columns = ["table_name", *KEY_NAMES, "change", F.col("after.pipeline_run_id").alias("pipeline_run_id")]
    return parts[0].select(*columns).unionByName(parts[1].select(*columns)).unionByName(parts[2].select(*columns))


def retry_refused(eod: EndOfDay, wh: Warehouse) -> DataFrame:
    """Load what the loads of ``eod`` refused only for symbols that the dimension has by now.

    Recovered rows take their original place in the loading order, so they never
    overwrite later values. A payload with any symbol that is still unknown stays
    refused whole. Returns one row for each key that is added or changed. A new
    warehouse is loaded first; its refused payloads and audits are kept there
    until they are recovered.
    """
    payloads, audits = refused_table(wh, "refused_payloads"), refused_table(wh, "refused_audits")
    if not audits.exists():
        _load(eod, wh)
        payloads.replace(eod.rejected_payloads)
        audits.replace(eod.rejected_audits())

    symbols = wh.table("asset_master").select(SYMBOL)
    waiting = eod.parsed_price.join(payloads.read().where("reason = 'unknown_symbol'").select(PAYLOAD), PAYLOAD, "left_semi")
    still = waiting.join(symbols, SYMBOL, "left_anti").select(PAYLOAD).distinct()
    bars = eod._keep("recovered_bars", waiting.join(still, PAYLOAD, "left_anti").select(*eod.accepted_bars.columns))
    found = eod._keep("recovered_audits", eod.audit_batch.join(audits.read().select(RUN, SYMBOL), [RUN, SYMBOL], "left_semi").join(symbols, SYMBOL, "left_semi"))
    everything = EndOfDay(eod.t, accepted_bars=eod.accepted_bars.unionByName(bars), applied_audits=eod.applied_audits.unionByName(found))

    parts = [_correct_facts(eod, wh, "market_bars", bars, everything), _correct_facts(eod, wh, "governance_audits", found, everything)]
    payloads.replace(payloads.read().join(bars.select(PAYLOAD).distinct(), PAYLOAD, "left_anti"))
    audits.replace(audits.read().join(found.select(RUN, SYMBOL), [RUN, SYMBOL], "left_anti"))

    def columns(close: Column, score: Column) -> list[Column | str]:
        return ["table_name", *KEY_NAMES, "change", close.cast("decimal(12,4)").alias("close_price"),
                score.cast("decimal(5,2)").alias("internal_score"), F.col("after.pipeline_run_id").alias("pipeline_run_id")]

    return parts[0].select(*columns(F.col("after.close_price"), F.lit(None))).unionByName(
        parts[1].select(*columns(F.lit(None), F.col("after.internal_score"))))
