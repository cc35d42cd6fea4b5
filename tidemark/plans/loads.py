"""The end-of-day load: landed payloads into the three warehouse tables.

For every landed run, in order of its start: the run's gap-filled dimension
batch is upserted (skipped whole if one row breaks a constraint); each price
payload is accepted or rejected whole and the accepted records are upserted
into the bars in landing order; and one audit per requested symbol, scored
from its assessment, is upserted into the audits.

The sequential semantics are evaluated set-wise. ``EndOfDay`` derives every
intermediate (parsed feeds, batches, quarantines, accepted rows) as a lazy
DataFrame, and each table's final contents is one ``groupBy`` over stored and
incoming rows (see ``tidemark.operators.merge``). Whether a fact's symbol is
known to its run is a comparison with the earliest run start from which the
dimension holds the symbol, so no run-by-run loop is needed.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import assets as asset_ops
from tidemark.operators.merge import collapse_revisions, order_struct, upsert
from tidemark.plans.governance import score_assessments
from tidemark.schemas import ASSET_SPEC, AUDITS_SPEC, BARS_SPEC, PRICE_RECORD_FIELDS
from tidemark.sources.feeds import parse_price_feed, parse_symbol_feed, unusable_payloads
from tidemark.sources.tables import Tables

RUN = "run_id"
SYMBOL = "trading_symbol"
PAYLOAD = "payload_id"
BAR_COLUMNS = ["trading_symbol", "trading_date", "open_price", "high_price", "low_price",
               "close_price", "volume"]


def merge_months(stored: DataFrame, incoming: DataFrame, date: str, merge, all_touched: bool) -> DataFrame:
    """Merge ``incoming`` into the months it falls in; the others pass through as they are.

    With ``all_touched`` the caller has left out the other months already.
    """
    if all_touched:
        return merge(stored)
    untouched, touched = split_by_month(stored, incoming, date, date)
    merged = merge(touched)
    return untouched.select(*merged.columns).unionByName(merged)


def split_by_month(stored: DataFrame, incoming: DataFrame, stored_date: str,
                   incoming_date: str) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into months no incoming row falls in, and the rest.

    The list of touched months is tiny and is broadcast by adaptive
    execution, so neither side of the split shuffles the stored rows.
    """
    months = incoming.select(F.trunc(F.col(incoming_date), "month").alias("_month")).distinct()
    month = F.trunc(F.col(stored_date), "month")
    untouched = stored.join(months, month == F.col("_month"), "left_anti")
    touched = stored.join(months, month == F.col("_month"), "left_semi")
    return untouched, touched


class EndOfDay:
    """All derived inputs of the landed window's runs.

    With ``stage=True`` (the default) every intermediate that several outputs
    share (parsed feeds, batches, quarantines, accepted rows, audit batch) is
    written once as Parquet below the shared work folder and read back. That
    cuts the lineage at a reliable copy: downstream plans stay small, the JSON
    is parsed once, and a lost executor re-reads the staged files instead of
    recomputing the whole feed pipeline.

    With ``lasting=True`` the stored tables are what earlier loads have left, and
    ``eod_runs`` still lists the runs of those. Late arrivals then get the place
    that they would have had among the earlier ones.
    """

    def __init__(self, tables: Tables, stage: bool = True, lasting: bool = False, **given: DataFrame):
        self.t = tables
        self.stage = stage
        self.lasting = lasting
        self._folder = None
        # Intermediates supplied by the caller (a stream's landed state, say)
        # take the place of the derived ones.
        self.__dict__.update(given)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if not self.stage:
            return df
        from tidemark.session import new_work_dir
        from tidemark.sources.warehouse import write_table

        if self._folder is None:
            self._folder = new_work_dir(self.t.spark, "staged")
        return write_table(self.t.spark, df, os.path.join(self._folder, name))

    # ------------------------------------------------------------ feeds
    @cached_property
    def parsed_price(self) -> DataFrame:
        return self._keep("parsed_price", parse_price_feed(self.t.price_feed))

    @cached_property
    def parsed_symbols(self) -> DataFrame:
        return self._keep("parsed_symbols", parse_symbol_feed(self.t.symbol_feed))

    @cached_property
    def unusable(self) -> DataFrame:
        return self._keep("unusable", unusable_payloads(self.t.price_feed, self.t.symbol_feed))

    @cached_property
    def runs(self) -> DataFrame:
        return self.t.eod_runs.select(RUN, "desk", "run_date", "started_at", "finished_at")

    # ----------------------------------------------------------- assets
    @cached_property
    def asset_rows(self) -> DataFrame:
        """Every run's dimension batch, whole-list fallbacks listed per run (a report)."""
        return asset_ops.asset_master_rows(
            self.parsed_symbols, self.t.watch_lists, self.t.fallback_names, self.t.eod_runs
        )

    @cached_property
    def batch_runs(self) -> DataFrame:
        """The runs whose dimension batch is to be applied."""
        return self.t.eod_runs

    @cached_property
    def batch_period(self) -> F.Column | None:
        """The period of a run's start, if the dimension is wanted after each period."""
        return None

    #: The batches of runs with a usable feed, if the caller knows them.
    feed_rows: DataFrame | None = None

    @cached_property
    def batches(self) -> asset_ops.Batches:
        return asset_ops.compact_batches(
            self.parsed_symbols, self.t.watch_lists, self.t.fallback_names, self.batch_runs, self.batch_period, self._keep, self.feed_rows
        )

    @cached_property
    def rejected_asset_loads(self) -> DataFrame:
        return self.batches.rejected

    @cached_property
    def applied_asset_rows(self) -> DataFrame:
        return self.batches.applied

    @cached_property
    def known(self) -> DataFrame:
        began = F.lit(self.runs.agg(F.min("started_at")).first()[0]).cast("timestamp_ntz") if self.lasting else None
        return self._keep("known", asset_ops.known_since(self.t.asset_master, self.applied_asset_rows, began))

    def is_known(self) -> F.Column:
        """True when a row's run (``started_at``) may reference its symbol (``known_since``).

        A run without a start, because it is not listed, knows the stored symbols.
        """
        start = F.coalesce("started_at", F.lit(asset_ops.EARLIEST).cast("timestamp_ntz"))
        return F.coalesce(F.col("known_since") <= start, F.lit(False))

    def loaded_assets(self, stored: DataFrame | None = None) -> DataFrame:
        """The dimension after every applied batch, in run and row order."""
        stored = self.t.asset_master if stored is None else stored
        incoming = self.applied_asset_rows.select(
            SYMBOL, "company_name",
            F.col("started_at").alias("created_at_timestamp"),
            F.col(RUN).alias("pipeline_run_id"),
            "started_at", RUN,
            F.when(F.col("source") == "feed", 0).otherwise(1).alias("_src"),
            "record_pos",
        )
        order = order_struct("started_at", RUN, "_src", "record_pos")
        return upsert(stored, incoming, ASSET_SPEC.keys, ASSET_SPEC.frozen, ASSET_SPEC.updated,
                      order).select(*ASSET_SPEC.columns)

    # ------------------------------------------------------------- bars
    @cached_property
    def rejected_payloads(self) -> DataFrame:
        """Price payloads rejected whole, with the first reason that applies."""
        unusable_ids = self.unusable.where(F.col("feed") == "price").select(PAYLOAD)
        rows = self.parsed_price.join(unusable_ids, PAYLOAD, "left_anti")
        symbols = (
            rows.select(PAYLOAD, RUN, SYMBOL).where(F.col(SYMBOL).isNotNull()).distinct()
            .join(self.runs.select(RUN, "started_at"), RUN, "left")
            .join(self.known, SYMBOL, "left")
            .groupBy(PAYLOAD)
            .agg(F.bool_or(~self.is_known()).alias("_unknown"))
        )
        missing = F.lit(False)
        for field in PRICE_RECORD_FIELDS:
            missing = missing | F.col(f"_all_lack_{field}")
        per_payload = rows.groupBy(PAYLOAD).agg(
            F.min(RUN).alias(RUN),
            F.min("requested_symbol").alias("requested_symbol"),
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("records"),
            F.bool_or(
                F.col("bad_value") | F.col(SYMBOL).isNull() | F.col("trading_date").isNull()
            ).alias("_bad"),
            *[
                F.bool_and(F.array_contains("absent_fields", f)).alias(f"_all_lack_{f}")
                for f in PRICE_RECORD_FIELDS
            ],
        )
        judged = per_payload.join(symbols, PAYLOAD, "left")
        reason = (
            F.when(missing, F.lit("missing_field"))
            .when(F.col("_bad"), F.lit("bad_value"))
            .when(F.coalesce(F.col("_unknown"), F.lit(False)), F.lit("unknown_symbol"))
        )
        return self._keep("rejected_payloads", judged.select(
            PAYLOAD, RUN, "requested_symbol", "landed_at", "records", reason.alias("reason")
        ).where(F.col("reason").isNotNull()))

    @cached_property
    def accepted_bars(self) -> DataFrame:
        """Typed records of usable, non-rejected price payloads, one row each."""
        unusable_ids = self.unusable.where(F.col("feed") == "price").select(PAYLOAD)
        dropped = unusable_ids.unionByName(self.rejected_payloads.select(PAYLOAD))
        return self._keep("accepted_bars", self.parsed_price.join(dropped, PAYLOAD, "left_anti").select(
            PAYLOAD, "record_pos", RUN, "landed_at", *BAR_COLUMNS
        ))

    @cached_property
    def bar_order(self) -> F.Column:
        return order_struct("landed_at", PAYLOAD, "record_pos")

    def collapsed_bars(self) -> DataFrame:
        """One row per incoming (symbol, date): first frozen values, last restated ones."""
        folded = collapse_revisions(
            self.accepted_bars,
            [SYMBOL, "trading_date"],
            ["open_price", "high_price", "low_price",
             F.col(RUN).alias("first_run_id"), F.col("landed_at").alias("first_landed_at")],
            ["close_price", "volume", F.col(RUN).alias("last_run_id")],
            F.struct("landed_at", PAYLOAD, "record_pos"),
        )
        return folded.select(
            SYMBOL, "trading_date", "open_price", "high_price", "low_price", "close_price",
            "volume", "first_run_id", "last_run_id",
            F.col("_revisions").alias("revisions"), "first_landed_at",
        )

    def incoming_bars(self) -> DataFrame:
        return self.accepted_bars.join(self.runs.select(RUN, "started_at"), RUN, "left").select(
            *BAR_COLUMNS,
            F.col("started_at").alias("created_at_timestamp"),
            F.col(RUN).alias("pipeline_run_id"),
            "landed_at", PAYLOAD, "record_pos",
        )

    def loaded_bars(self, stored: DataFrame | None = None, all_touched: bool = False) -> DataFrame:
        """The bar table after every accepted record, in landing order.

        Only months holding an incoming bar can change: the other months pass
        through without a shuffle, and only the touched months are merged.
        """
        incoming = self.incoming_bars()

        def merge(touched: DataFrame) -> DataFrame:
            return upsert(touched, incoming, BARS_SPEC.keys, BARS_SPEC.frozen,
                          BARS_SPEC.updated, self.bar_order).select(*BARS_SPEC.columns)

        return merge_months(self.t.market_bars if stored is None else stored, incoming, "trading_date", merge, all_touched)

    def loaded_closes(self, stored: DataFrame, all_touched: bool = False) -> DataFrame:
        """Symbol, date and close of ``loaded_bars``: all that the reports need of the bars."""
        def merge(touched: DataFrame) -> DataFrame:
            return upsert(touched, self.accepted_bars, BARS_SPEC.keys, (), ("close_price",), self.bar_order)

        return merge_months(stored, self.accepted_bars, "trading_date", merge, all_touched)

    @cached_property
    def payload_status(self) -> DataFrame:
        """One row per landed price payload: accepted, rejected (with reason) or unusable."""
        payloads = self.t.price_feed.groupBy(PAYLOAD).agg(
            F.min(RUN).alias(RUN),
            F.min("requested_symbol").alias("requested_symbol"),
            F.min("landed_at").alias("landed_at"),
        )
        records = self.parsed_price.groupBy(PAYLOAD).agg(F.count(F.lit(1)).alias("_records"))
        unusable_ids = self.unusable.where(F.col("feed") == "price").select(
            PAYLOAD, F.lit(True).alias("_unusable")
        )
        rejected = self.rejected_payloads.select(PAYLOAD, "reason")
        joined = (
            payloads.join(records, PAYLOAD, "left")
            .join(unusable_ids, PAYLOAD, "left")
            .join(rejected, PAYLOAD, "left")
        )
        status = (
            F.when(F.col("_unusable"), F.lit("unusable"))
            .when(F.col("reason").isNotNull(), F.lit("rejected"))
            .otherwise(F.lit("accepted"))
        )
        return self._keep("payload_status", joined.select(
            PAYLOAD, RUN, "requested_symbol", "landed_at", status.alias("status"),
            F.when(F.col("_unusable"), F.lit(None)).otherwise(F.col("reason")).alias("reason"),
            F.when(F.col("_unusable"), F.lit(0))
            .otherwise(F.coalesce(F.col("_records"), F.lit(0)))
            .cast("long").alias("records"),
        ))

    # ----------------------------------------------------------- audits
    @cached_property
    def audit_keys(self) -> DataFrame:
        """Each run's audit keys: its distinct requested symbols, dated the run date, and when the first landed."""
        requested = self.t.price_feed.groupBy(RUN, F.col("requested_symbol").alias(SYMBOL)).agg(F.min("landed_at").alias("landed_at"))
        return requested.join(self.runs.select(RUN, "run_date", "started_at"), RUN, "inner").select(
            RUN, SYMBOL, F.col("run_date").alias("audit_date"), "started_at", "landed_at"
        )

    @cached_property
    def scored(self) -> DataFrame:
        return score_assessments(self.t.assessments, self.t.score_baselines)

    @cached_property
    def audit_batch(self) -> DataFrame:
        """Audit keys with scores (NULL when unassessed) and whether the run knows the symbol."""
        return self._keep("audit_batch", (
            self.audit_keys.join(self.scored, [SYMBOL, "audit_date"], "left")
            .join(self.known, SYMBOL, "left")
            .withColumn("_known", self.is_known())
        ))

    def rejected_audits(self) -> DataFrame:
        return self.audit_batch.where(~F.col("_known")).select(
            RUN, SYMBOL, "audit_date", "internal_score", "operational_risk_tier"
        )

    @cached_property
    def applied_audits(self) -> DataFrame:
        return self.audit_batch.where(F.col("_known"))

    def loaded_audits(self, stored: DataFrame | None = None, all_touched: bool = False) -> DataFrame:
        """The audit table after every run's applied audits, in run order."""
        incoming = self.applied_audits.select(
            *AUDITS_SPEC.keys, "internal_score", "environmental_score", "social_score",
            "governance_score", "operational_risk_tier",
            F.col("started_at").alias("created_at_timestamp"),
            F.col(RUN).alias("pipeline_run_id"), "started_at", RUN,
        )
        order = order_struct("started_at", RUN)

        def merge(touched: DataFrame) -> DataFrame:
            origins = None
            if self.lasting:
                touched, origins = self._audit_origins(touched)
            return upsert(touched, incoming, AUDITS_SPEC.keys, AUDITS_SPEC.frozen,
                          AUDITS_SPEC.updated, order, origins).select(*AUDITS_SPEC.columns)

        return merge_months(self.t.governance_audits if stored is None else stored, incoming, "audit_date", merge, all_touched)

    def _audit_origins(self, stored: DataFrame) -> tuple[DataFrame, tuple[list[F.Column], list[F.Column]]]:
        """Stored audits with the runs that created them and restated them last, as merge orders.

        Either may have started after the run of an audit that comes late.
        """
        last = self.runs.select(F.col(RUN).alias("pipeline_run_id"), F.col("started_at").alias("_last"))
        first = self.runs.select(F.col("started_at").alias("created_at_timestamp"), F.col("started_at").alias("_first")).distinct()
        found = stored.join(last, "pipeline_run_id", "left").join(first, "created_at_timestamp", "left")

        def place(column: str, run: F.Column) -> list[F.Column]:
            return [F.when(F.col(column).isNull(), 0).otherwise(1), F.col(column), run]

        return found, (place("_first", F.lit("")), place("_last", F.col("pipeline_run_id")))

    # ---------------------------------------------------------- summaries
    def load_summary(self) -> DataFrame:
        """Per run and watched symbol: rows loaded, or why none were."""
        # An accepted payload loads all its records, any other none.
        per_symbol = self.payload_status.groupBy(RUN, F.col("requested_symbol").alias(SYMBOL)).agg(
            F.sum(F.when(F.col("status") == "accepted", F.col("records")).otherwise(0)).alias("_rows"),
            F.bool_or(F.col("status") == "accepted").alias("_accepted"),
            F.bool_or(F.col("status") == "rejected").alias("_rejected"),
        )
        watched = self.t.watch_lists.select(RUN, SYMBOL).distinct()
        joined = watched.join(per_symbol, [RUN, SYMBOL], "left")
        state = (
            F.when(F.col("_accepted"), F.lit("loaded"))
            .when(F.col("_rejected"), F.lit("rejected"))
            .when(F.col("_rows").isNotNull(), F.lit("empty"))
            .otherwise(F.lit("not_fetched"))
        )
        return joined.select(
            RUN, SYMBOL, F.coalesce("_rows", F.lit(0)).cast("long").alias("rows_loaded"),
            state.alias("status"),
        )

    def run_summary(self) -> DataFrame:
        """One row per run: dimension batch, payload outcomes, bars and audits applied."""
        usability = asset_ops.feed_usability(self.parsed_symbols, self.t.eod_runs)
        b = self.batches
        batches = b.feed_rows.groupBy(RUN).agg(F.count(F.lit(1)).alias("_assets")).unionByName(
            b.unusable_runs.select(RUN, b.list_rows.alias("_assets"))
        )
        skipped = self.rejected_asset_loads.select(RUN, F.lit(True).alias("_skipped"))
        payloads = self.payload_status.groupBy(RUN).agg(
            F.count(F.lit(1)).alias("payloads"),
            F.count(F.when(F.col("status") == "unusable", 1)).alias("unusable"),
            F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
            F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted"),
        )
        bars = self.accepted_bars.groupBy(RUN).agg(F.count(F.lit(1)).alias("bars_applied"))
        audits = self.applied_audits.groupBy(RUN).agg(F.count(F.lit(1)).alias("audits_loaded"))
        out = (
            self.runs.join(usability, RUN, "left")
            .join(batches, RUN, "left")
            .join(skipped, RUN, "left")
            .join(payloads, RUN, "left")
            .join(bars, RUN, "left")
            .join(audits, RUN, "left")
        )

        def zero(name: str) -> F.Column:
            return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

        return out.select(
            RUN, "desk", "run_date",
            F.col("finished_at").isNull().alias("stopped"),
            F.coalesce(F.col("feed_usable"), F.lit(False)).alias("symbol_feed_usable"),
            F.when(F.col("_skipped"), F.lit(0)).otherwise(F.coalesce("_assets", F.lit(0)))
            .cast("long").alias("assets_loaded"),
            zero("payloads"), zero("unusable"), zero("rejected"), zero("accepted"),
            zero("bars_applied"), zero("audits_loaded"),
        )
