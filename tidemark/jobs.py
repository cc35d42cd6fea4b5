"""Named jobs: one function per deliverable, each taking ``(spark, base)``.

``base`` is the folder holding the project tables as ``<name>.parquet``. Every
job reads the tables it needs with declared schemas and returns a lazy
DataFrame; jobs that also publish (views, extracts, warehouse tables) say so.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.window import market_volatility as _market_volatility
from tidemark.plans import governance, history, report, risk_bands, splits
from tidemark.sources.tables import Tables


# ---------------------------------------------------------------- report family

def exception_report(spark: SparkSession, base: str) -> DataFrame:
    """The flagship exception report over the stored tables.

    Publishes the result as the view ``vw_grc_exception_report`` and writes it
    as a Parquet extract for BI readers; returns the extract.
    """
    from tidemark.sources.warehouse import publish_report

    t = Tables(spark, base)
    out = report.exception_report(t.market_bars, t.asset_master, t.governance_audits)
    return publish_report(spark, out)


def market_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 30-row mean and deviation of the close, published as a view."""
    t = Tables(spark, base)
    out = _market_volatility(t.market_bars)
    out.createOrReplaceTempView("vw_market_volatility")
    return out


def _stored_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return report.exception_report(t.market_bars, t.asset_master, t.governance_audits)


def compliance_violations(spark: SparkSession, base: str) -> DataFrame:
    """Only the flagged rows of the exception report."""
    return report.compliance_violations(_stored_report(spark, base))


def exception_report_window(spark: SparkSession, base: str,
                            start_date: dt.date = dt.date(2026, 10, 1),
                            end_date: dt.date = dt.date(2026, 12, 14)) -> DataFrame:
    """The exception report for a date range, values equal to the full report's."""
    t = Tables(spark, base)
    return report.exception_report_window(
        t.market_bars, t.asset_master, t.governance_audits, start_date, end_date
    )


def exception_report_custom_thresholds(spark: SparkSession, base: str, window_rows: int = 60,
                                       max_volatility=Decimal("20"),
                                       min_score=Decimal("45")) -> DataFrame:
    """The exception report for a stress scenario: 60-row frame, 20% and score 45."""
    t = Tables(spark, base)
    return report.exception_report_custom(
        t.market_bars, t.asset_master, t.governance_audits, window_rows, max_volatility, min_score
    )


def violations_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: violation days, span and worst volatility."""
    return report.violations_by_symbol(_stored_report(spark, base))


def violation_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of consecutive flagged bars per symbol."""
    return report.violation_streaks(_stored_report(spark, base))


def monthly_violation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Month-by-month report totals."""
    return report.monthly_violation_summary(_stored_report(spark, base))


def top_volatile_symbols(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per date, the k most volatile symbols with ties at the cut."""
    return report.top_volatile_symbols(_stored_report(spark, base), k)


def volatility_quantiles_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Per date, approximate volatility percentiles for dashboard bands."""
    return report.volatility_quantiles_by_date(_stored_report(spark, base))


def volatility_tier_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Monthly grid of report rows by tier and by exact volatility above 15%."""
    t = Tables(spark, base)
    rv = report.report_with_volatile(t.market_bars, t.asset_master, t.governance_audits)
    return report.volatility_tier_matrix(rv)


def missed_exceptions(spark: SparkSession, base: str) -> DataFrame:
    """Volatile days that escape the flag for lack of a score, though the last score was under 50."""
    t = Tables(spark, base)
    rv = report.report_with_volatile(t.market_bars, t.asset_master, t.governance_audits)
    return report.missed_exceptions(rv, t.governance_audits)


# ------------------------------------------------------------------ governance

def score_assessments(spark: SparkSession, base: str) -> DataFrame:
    """Scored and tiered audits from the latest assessment per symbol-day."""
    t = Tables(spark, base)
    return governance.score_assessments(t.assessments, t.score_baselines)


def reassessed_audits(spark: SparkSession, base: str) -> DataFrame:
    """Symbol-days assessed more than once, first and last score."""
    t = Tables(spark, base)
    return governance.reassessed_audits(t.assessments, t.score_baselines)


def baseline_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Effective base score of every watched symbol."""
    t = Tables(spark, base)
    return governance.baseline_coverage(t.watch_lists, t.score_baselines)


def tier_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Stored audits per date and tier."""
    return governance.tier_distribution(Tables(spark, base).governance_audits)


def tier_changes(spark: SparkSession, base: str) -> DataFrame:
    """Tier changes between a symbol's consecutive tiered audits."""
    return governance.tier_changes(Tables(spark, base).governance_audits)


def latest_audit_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's most recent scored audit."""
    t = Tables(spark, base)
    return governance.latest_audit_per_symbol(t.governance_audits, t.asset_master)


def pillar_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Audits whose governance pillar or tier disagrees with the score."""
    return governance.pillar_divergence(Tables(spark, base).governance_audits)


def audits_without_bar(spark: SparkSession, base: str) -> DataFrame:
    """Audits with no bar on that exact date."""
    t = Tables(spark, base)
    return governance.audits_without_bar(t.market_bars, t.governance_audits)


def audit_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, bars that have a same-day audit."""
    t = Tables(spark, base)
    return governance.audit_coverage(t.market_bars, t.governance_audits)


# -------------------------------------------------------------- stored history

def stored_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """NULL or repeated primary keys in the stored tables."""
    t = Tables(spark, base)
    return history.stored_key_violations(t.asset_master, t.market_bars, t.governance_audits)


def orphan_facts(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars and audits whose symbol is not in the dimension."""
    t = Tables(spark, base)
    return history.orphan_facts(t.asset_master, t.market_bars, t.governance_audits)


def price_sanity_report(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars with missing, non-positive or inconsistent prices."""
    return history.price_sanity_report(Tables(spark, base).market_bars)


def symbol_history_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol span and statistics of the stored history."""
    return history.symbol_history_profile(Tables(spark, base).market_bars)


def bar_gaps(spark: SparkSession, base: str, min_gap_days: int = 5) -> DataFrame:
    """Holes in each symbol's stored price series."""
    return history.bar_gaps(Tables(spark, base).market_bars, min_gap_days)


def rows_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows per table and last-writing run."""
    t = Tables(spark, base)
    return history.rows_by_run(t.asset_master, t.market_bars, t.governance_audits)


def stale_symbols(spark: SparkSession, base: str, max_gap_days: int = 14) -> DataFrame:
    """Watched symbols whose stored history stopped or never started."""
    t = Tables(spark, base)
    return history.stale_symbols(t.watch_lists, t.market_bars, max_gap_days)


# ------------------------------------------------------------- feeds and loads

def _eod(spark: SparkSession, base: str):
    from tidemark.plans.loads import EndOfDay

    return EndOfDay(Tables(spark, base))


def _after(spark: SparkSession, base: str):
    from tidemark.plans.post_load import AfterLoad

    return AfterLoad(_eod(spark, base))


def _warehouse(spark: SparkSession, base: str, location: str | None,
               names: tuple[str, ...] = ("asset_master", "market_bars", "governance_audits"),
               database: str | None = None):
    """The tables ``names`` of the warehouse at ``location``, by default a new one.

    A table that the warehouse lacks begins as the stored table in ``base``,
    which is read where it lies.
    """
    from tidemark.session import new_work_dir
    from tidemark.sources.tables import table_path
    from tidemark.sources.warehouse import open_warehouse

    seed = {name: table_path(base, name) for name in names}
    return open_warehouse(spark, location or new_work_dir(spark, "warehouse"), seed, database, names)


def parse_price_feed(spark: SparkSession, base: str) -> DataFrame:
    """Typed price records with lineage and conversion failures."""
    return _eod(spark, base).parsed_price


def parse_symbol_feed(spark: SparkSession, base: str) -> DataFrame:
    """Symbol-list records with both name fields and the payload's naming."""
    return _eod(spark, base).parsed_symbols


def unusable_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Landed payloads whose body is not a usable array, classified."""
    return _eod(spark, base).unusable


def asset_master_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each run's gap-filled dimension batch."""
    return _eod(spark, base).asset_rows


def missing_watch_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Per run with a usable symbol feed, the watched symbols it lacks."""
    from tidemark.operators.assets import missing_watch_symbols as op

    e = _eod(spark, base)
    return op(e.parsed_symbols, e.t.watch_lists, e.t.fallback_names, e.t.eod_runs)


def rejected_asset_loads(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose dimension batch is skipped, with the reason; also written as a table."""
    from tidemark.session import new_work_dir
    from tidemark.sources.warehouse import write_table

    out = _eod(spark, base).rejected_asset_loads
    return write_table(spark, out, new_work_dir(spark, "quarantine/asset_batches"))


def fallback_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per run, dimension rows from the feed and from the fallback list."""
    from tidemark.operators.assets import fallback_usage as op

    e = _eod(spark, base)
    return op(e.batches, e.t.watch_lists, e.t.eod_runs, e.t.fallback_names)


def rejected_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Price payloads rejected whole, with the reason.

    The rejected payloads' raw records are written to a quarantine table.
    """
    from tidemark.session import new_work_dir
    from tidemark.sources.warehouse import write_table

    e = _eod(spark, base)
    rejected = e.rejected_payloads
    raw = e.t.price_feed.join(rejected.select("payload_id", "reason"), "payload_id", "inner")
    write_table(spark, raw, new_work_dir(spark, "quarantine/price_payloads"))
    return rejected


def accepted_bars(spark: SparkSession, base: str) -> DataFrame:
    """Typed records of accepted price payloads, ready to merge."""
    return _eod(spark, base).accepted_bars


def collapse_bar_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Incoming bars folded to one per symbol and date."""
    return _eod(spark, base).collapsed_bars()


def payload_status(spark: SparkSession, base: str) -> DataFrame:
    """One status row per landed price payload."""
    return _eod(spark, base).payload_status


def audit_schedule(spark: SparkSession, base: str) -> DataFrame:
    """The audit keys each run must produce."""
    return _eod(spark, base).audit_keys.drop("started_at", "landed_at")


def unassessed_audits(spark: SparkSession, base: str) -> DataFrame:
    """Audit keys with no assessment for that symbol and date."""
    e = _eod(spark, base)
    assessed = e.t.assessments.select("trading_symbol", "audit_date")
    return e.audit_keys.join(assessed, ["trading_symbol", "audit_date"], "left_anti").select(
        "run_id", "trading_symbol", "audit_date"
    )


def rejected_audits(spark: SparkSession, base: str) -> DataFrame:
    """Audits skipped because their symbol is unknown to the run; written as a quarantine table."""
    from tidemark.session import new_work_dir
    from tidemark.sources.warehouse import write_table

    out = _eod(spark, base).rejected_audits()
    return write_table(spark, out, new_work_dir(spark, "quarantine/audits"))


def load_asset_master(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Upsert every run's applied dimension batch and return the new dimension."""
    e = _eod(spark, base)
    wh = _warehouse(spark, base, location, ("asset_master",))
    wh.replace("asset_master", e.loaded_assets(wh.table("asset_master")))
    return wh.table("asset_master")


def load_market_bars(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Merge accepted payloads into the bars; only the months they touch are written."""
    from tidemark.plans.writes import write_loaded_bars

    e = _eod(spark, base)
    wh = _warehouse(spark, base, location, ("market_bars",))
    write_loaded_bars(wh, e)
    return wh.table("market_bars")


def load_governance_audits(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Score and upsert each run's audits; only the months they touch are written."""
    from tidemark.plans.writes import write_loaded_audits

    e = _eod(spark, base)
    wh = _warehouse(spark, base, location, ("governance_audits",))
    write_loaded_audits(wh, e)
    return wh.table("governance_audits")


def load_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run and watched symbol, rows loaded or why none; written as a table."""
    from tidemark.session import new_work_dir
    from tidemark.sources.warehouse import write_table

    out = _eod(spark, base).load_summary()
    return write_table(spark, out, new_work_dir(spark, "summaries/load_summary"))


def end_of_day_run(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Run every landed run's loads into a warehouse and return one summary row per run."""
    from tidemark.plans.writes import run_end_of_day

    return run_end_of_day(spark, _eod(spark, base), _warehouse(spark, base, location))


def load_response_files(spark: SparkSession, base: str, price_path: str, symbol_path: str,
                        location: str | None = None) -> DataFrame:
    """Load the vendor's response files that the warehouse hasn't loaded yet; returns its ledger of price files."""
    from tidemark.plans import response_files

    wh = _warehouse(spark, base, location, ("asset_master", "market_bars"))
    return response_files.load_response_files(Tables(spark, base), wh, price_path, symbol_path)


def daily_warehouse_runs(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Load the landed window day by day on one warehouse; returns its state after each day."""
    from tidemark.plans.daily import run_days

    return run_days(Tables(spark, base), _warehouse(spark, base, location)).drop("loaded_until")


def exception_history(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Load the landed window day by day; returns when each violation was first published or cleared."""
    from tidemark.plans.daily import EVENTS, run_days
    from tidemark.sources.warehouse import Log

    wh = _warehouse(spark, base, location)
    run_days(Tables(spark, base), wh, history=True)
    return Log(wh, "violation_events", EVENTS).read()


def withdraw_run(spark: SparkSession, base: str, run_id: str | None = None, location: str | None = None) -> DataFrame:
    """Take one run, by default the last to start, back out of the loaded warehouse; returns the keys that change."""
    from tidemark.plans import corrections

    return corrections.withdraw_run(_eod(spark, base), _warehouse(spark, base, location), run_id)


def retry_quarantined_loads(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Load payloads and audits that were refused for a symbol the dimension has by now; returns what that recovers."""
    from tidemark.plans.corrections import retry_refused

    return retry_refused(_eod(spark, base), _warehouse(spark, base, location))


def open_warehouse(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Create the warehouse tables from the stored tables, register them, list them."""
    from tidemark.plans.writes import describe_warehouse
    from tidemark.sources.warehouse import DEFAULT_DATABASE

    return describe_warehouse(_warehouse(spark, base, location, database=DEFAULT_DATABASE))


# ---------------------------------------------------------------- monitoring

def symbol_mismatch_records(spark: SparkSession, base: str) -> DataFrame:
    """Price records whose symbol differs from the requested one."""
    from tidemark.plans import monitoring

    return monitoring.symbol_mismatch_records(_eod(spark, base).parsed_price)


def bar_revision_profile(spark: SparkSession, base: str) -> DataFrame:
    """How often the feed repeats or restates a bar."""
    from tidemark.plans import monitoring

    return monitoring.bar_revision_profile(_eod(spark, base).parsed_price)


def replayed_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Price payloads delivered again under new ids with identical content."""
    from tidemark.plans import monitoring

    return monitoring.replayed_payloads(Tables(spark, base).price_feed)


def late_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Price payloads that landed after their run finished."""
    from tidemark.plans import monitoring

    t = Tables(spark, base)
    return monitoring.late_payloads(t.price_feed, t.eod_runs)


def capped_symbol_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose symbol list hit the vendor's 500-record cap."""
    from tidemark.operators.assets import feed_usability
    from tidemark.plans import monitoring

    e = _eod(spark, base)
    return monitoring.capped_symbol_feeds(
        e.parsed_symbols, e.t.watch_lists, feed_usability(e.parsed_symbols, e.t.eod_runs)
    )


def watchlist_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per run, watched symbols known, with bars and with a baseline."""
    from tidemark.plans import monitoring

    t = Tables(spark, base)
    return monitoring.watchlist_coverage(t.eod_runs, t.watch_lists, t.asset_master,
                                         t.market_bars, t.score_baselines)


def watchlist_changes(spark: SparkSession, base: str) -> DataFrame:
    """Symbols added or dropped between a desk's consecutive runs."""
    from tidemark.plans import monitoring

    t = Tables(spark, base)
    return monitoring.watchlist_changes(t.eod_runs, t.watch_lists)


def resume_stopped_runs(spark: SparkSession, base: str) -> DataFrame:
    """Watched symbols a stopped run never fetched, and the run restarting it."""
    from tidemark.plans import monitoring

    t = Tables(spark, base)
    return monitoring.resume_stopped_runs(t.eod_runs, t.watch_lists, t.price_feed)


def name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Distinct company names offered per symbol."""
    from tidemark.plans import monitoring

    e = _eod(spark, base)
    return monitoring.name_variants(e.parsed_symbols, e.t.fallback_names, e.t.asset_master)


# ----------------------------------------------------------------- post load

def end_of_day_exceptions(spark: SparkSession, base: str) -> DataFrame:
    """The post-load report for the run dates."""
    return _after(spark, base).end_of_day_exceptions()


def report_delta(spark: SparkSession, base: str) -> DataFrame:
    """Report keys the loads add, remove or change."""
    return _after(spark, base).report_delta()


def refresh_report_extract(spark: SparkSession, base: str, extract: str | None = None) -> DataFrame:
    """Refresh the report extract at ``extract``, by default a new one, rewriting only the months with changed keys."""
    from tidemark.plans.writes import refresh_extract

    return refresh_extract(spark, _after(spark, base), extract)


def desk_exception_report(spark: SparkSession, base: str) -> DataFrame:
    """Each run's slice of the post-load report."""
    return _after(spark, base).desk_exception_report()


def desk_violation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run, reported, scored and flagged rows of its slice."""
    return _after(spark, base).desk_violation_summary()


def desk_risk_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per desk and run date, the watched symbols in violation and their mean volatility."""
    return _after(spark, base).desk_risk_trend()


def violation_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Every price behind each violation after the loads, with its payload and its share in the volatility."""
    return _after(spark, base).violation_evidence()


def restated_bars(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars whose close or volume the feed restates."""
    return _after(spark, base).restated_bars()


def dimension_name_changes(spark: SparkSession, base: str) -> DataFrame:
    """Company names the loads add or overwrite."""
    return _after(spark, base).dimension_name_changes()


def unscored_loaded_bars(spark: SparkSession, base: str) -> DataFrame:
    """Inserted bars that can never be flagged for lack of a scored audit."""
    return _after(spark, base).unscored_loaded_bars()


def approx_distinct_symbols_loaded(spark: SparkSession, base: str) -> DataFrame:
    """Per run date, the approximate number of distinct symbols loaded."""
    return _after(spark, base).approx_distinct_symbols_loaded()


def symbol_volatility_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and month: mean and peak 30-row volatility and flagged days."""
    return report.symbol_volatility_trend(_stored_report(spark, base))


def split_adjusted_report(spark: SparkSession, base: str) -> DataFrame:
    """The exception report on closes adjusted for suspected stock splits."""
    t = Tables(spark, base)
    return splits.split_adjusted_report(t.market_bars, t.asset_master, t.governance_audits)


def risk_bands_by_period(spark: SparkSession, base: str, ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Volatility bands, violations and symbols of date ranges, by default of every calendar month, quarter and year.

    Writes one summary a trading date as a table, and answers from that alone.
    """
    from tidemark.session import new_work_dir
    from tidemark.sources.warehouse import write_table

    summaries = write_table(spark, risk_bands.daily_summaries(_stored_report(spark, base)), new_work_dir(spark, "tables/daily_risk"))
    return risk_bands.risk_bands(summaries, ranges)
