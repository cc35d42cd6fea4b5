"""What the landed window's loads change, and the deliverables after them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.risk import WIDE, close_ticks, volatility_exceeds
from tidemark.operators.window import rolling_close_stats
from tidemark.plans import report
from tidemark.plans.loads import EndOfDay
from tidemark.schemas import REPORT_COLUMNS, WAREHOUSE_SPECS
from tidemark.sources.warehouse import in_months, months_of

SYMBOL = "trading_symbol"
DATE = "trading_date"
RUN = "run_id"
KEY = [SYMBOL, DATE]


def frame_fingerprint(column: str, rows: int) -> Column:
    """A 128-bit fingerprint of the ordered values in each row's trailing frame, NULLs included.

    Every value's hash is turned by its row number and all are combined by XOR;
    turning the result back by the last row's number leaves only places within
    the frame. So frames are compared without carrying their values. Two frames
    that differ have the same fingerprint with a chance of about 1 in 2^128.
    """
    symbol = Window.partitionBy(SYMBOL).orderBy(DATE)
    number = F.row_number().over(symbol) % 64

    def turned(value: Column, by: Column) -> Column:
        left, right = (F.call_function(name, value, places) for name, places in (("shiftleft", by), ("shiftrightunsigned", 64 - by)))
        return left.bitwiseOR(right)

    def half(salt: int) -> Column:
        value = turned(F.xxhash64(F.lit(salt), F.col(column).isNull(), column), number)
        return turned(F.bit_xor(value).over(symbol.rowsBetween(1 - rows, 0)), (64 - number) % 64)

    return F.struct(half(1), half(2), F.count(F.lit(1)).over(symbol.rowsBetween(1 - rows, 0)))


class AfterLoad:
    """Stored tables, loaded tables and the reports on both.

    A caller that has written the loads gives the warehouse's tables ``before``
    and ``after`` them; otherwise they follow from the tables of ``eod``.
    """

    def __init__(self, eod: EndOfDay, before: dict[str, DataFrame] | None = None,
                 after: dict[str, DataFrame] | None = None):
        self.eod = eod
        self.t = eod.t.replaced(**before) if before else eod.t
        if after:
            self.bars, self.assets, self.audits = (after[name] for name in ("market_bars", "asset_master", "governance_audits"))

    def _merged(self, name: str, stored: DataFrame, incoming: DataFrame, merge, part: str | None = None) -> DataFrame:
        """A loaded fact table: the months that incoming rows touch, merged and staged, and the stored rest.

        ``part`` names what is merged if it isn't the whole table.
        """
        date = WAREHOUSE_SPECS[name].date_column
        months = months_of(incoming, date)
        if not months:
            return stored
        changed = self.eod._keep(f"loaded_{part or name}", merge(stored.where(in_months(date, months)), all_touched=True))
        return changed.unionByName(stored.where(~in_months(date, months)))

    @cached_property
    def bars(self) -> DataFrame:
        return self._merged("market_bars", self.t.market_bars, self.eod.accepted_bars, self.eod.loaded_bars)

    @cached_property
    def closes(self) -> DataFrame:
        """The loaded bars' closes. The reports need no more, so other columns are only merged for ``bars``."""
        columns = [*KEY, "close_price"]
        if "bars" in self.__dict__:
            return self.bars.select(*columns)
        return self._merged("market_bars", self.t.market_bars.select(*columns), self.eod.accepted_bars, self.eod.loaded_closes, "closes")

    @cached_property
    def audits(self) -> DataFrame:
        return self._merged("governance_audits", self.t.governance_audits, self.eod.applied_audits,
                            self.eod.loaded_audits)

    @cached_property
    def assets(self) -> DataFrame:
        return self.eod._keep("loaded_assets", self.eod.loaded_assets())

    def new_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The loaded closes, dimension and audits."""
        return self.closes, self.assets, self.audits

    def old_report(self) -> DataFrame:
        return report.exception_report(self.t.market_bars, self.t.asset_master, self.t.governance_audits)

    def new_report(self) -> DataFrame:
        bars, assets, audits = self.new_tables()
        return report.exception_report(bars, assets, audits)

    def end_of_day_exceptions(self) -> DataFrame:
        """The post-load report on the run dates, each row equal to the full report's.

        Only bars from the first run date onward, plus each symbol's 29 bars
        before it, enter the window; the filter on the run dates comes after.
        """
        bars, assets, audits = self.new_tables()
        run_dates = self.t.eod_runs.select(F.col("run_date").alias(DATE)).distinct()
        first = self.t.eod_runs.agg(F.min("run_date")).scalar()
        last = self.t.eod_runs.agg(F.max("run_date")).scalar()
        windowed = report.exception_report_window(bars, assets, audits, first, last)
        return windowed.join(run_dates, DATE, "left_semi").select(*REPORT_COLUMNS)

    def change_starts(self) -> DataFrame:
        """Per symbol, the earliest date from which its report rows can change.

        Frames only look back, so a key dated before every incoming bar and
        every changed audit of its symbol keeps its frame, score and tier. A
        symbol whose dimension entry (presence or name) changes can change on
        every date, so it starts at the beginning of time.
        """
        earliest = F.lit("0001-01-01").cast("date")
        bar_starts = self.eod.accepted_bars.groupBy(SYMBOL).agg(F.min(DATE).alias("_start"))
        # Only audits that the loads apply can differ.
        applied = self.eod.applied_audits.select(SYMBOL, F.col("audit_date").alias(DATE)).distinct()

        def scored(audits: DataFrame, name: str) -> DataFrame:
            return audits.select(SYMBOL, F.col("audit_date").alias(DATE),
                                 F.struct("internal_score", "operational_risk_tier").alias(name))

        audit_starts = (
            applied.join(scored(self.audits, "_new"), KEY, "left")
            .join(scored(self.t.governance_audits, "_old"), KEY, "left")
            .where(~F.col("_old").eqNullSafe(F.col("_new")))
            .groupBy(SYMBOL).agg(F.min(DATE).alias("_start"))
        )
        old_n = self.t.asset_master.select(SYMBOL, F.struct("company_name").alias("_old"))
        new_n = self.assets.select(SYMBOL, F.struct("company_name").alias("_new"))
        name_starts = (
            old_n.join(new_n, SYMBOL, "full")
            .where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(SYMBOL, earliest.alias("_start"))
        )
        return (
            bar_starts.unionByName(audit_starts).unionByName(name_starts)
            .where(F.col(SYMBOL).isNotNull())
            .groupBy(SYMBOL).agg(F.min("_start").alias("_start"))
        )

    @cached_property
    def _kept_starts(self) -> DataFrame:
        return self.eod._keep("change_starts", self.change_starts())

    @staticmethod
    def _rows_since(bars: DataFrame, starts: DataFrame) -> DataFrame:
        """The closes from each symbol's start on, plus the 29 rows before it (a per-symbol top-k).

        Only these need to enter a window for the report rows from the start on,
        so the work follows the changed part of the history rather than its whole length.
        """
        scoped = bars.select(SYMBOL, DATE, "close_price").join(starts, SYMBOL, "inner")
        after = scoped.where(F.col(DATE) >= F.col("_start"))
        latest_first = Window.partitionBy(SYMBOL).orderBy(F.col(DATE).desc())
        lead_in = (
            scoped.where(F.col(DATE) < F.col("_start"))
            .withColumn("_rn", F.row_number().over(latest_first))
            .where(F.col("_rn") < 30)
            .drop("_rn")
        )
        return after.unionByName(lead_in)

    def _framed_report(self, bars, assets, audits, starts: DataFrame) -> DataFrame:
        """Report rows dated on or after each symbol's start, with a fingerprint of each frame's closes."""
        stats = rolling_close_stats(self._rows_since(bars, starts), 30)
        stats = stats.withColumn("_frame", frame_fingerprint("close_price", 30))
        stats = stats.where(F.col(DATE) >= F.col("_start"))
        return report.join_report(stats, assets, audits, extra=("_frame",)).select(
            *REPORT_COLUMNS, "_frame"
        )

    def compared_reports(self, starts: DataFrame | None = None) -> DataFrame:
        """Keys added, removed or changed, with the old flag and the whole new report row as ``new``.

        Only keys on or after each symbol's change start are compared (see
        ``change_starts``); the frame comparison uses a fingerprint of each row's
        ordered list of 30 closes, NULLs equal to NULLs. ``starts`` may give later
        dates, of fewer symbols, to compare from.
        """
        starts = self._kept_starts if starts is None else starts
        old = self._framed_report(self.t.market_bars, self.t.asset_master,
                                  self.t.governance_audits, starts)
        new = self._framed_report(*self.new_tables(), starts)
        inputs = F.struct("company_name", "internal_score", "operational_risk_tier", "_frame")
        o = old.select(*KEY, inputs.alias("_o"), F.col("is_compliance_violation").alias("old_violation"))
        n = new.select(*KEY, inputs.alias("_n"), F.struct(*REPORT_COLUMNS).alias("new"))
        change = (
            F.when(F.col("_o").isNull(), F.lit("added"))
            .when(F.col("_n").isNull(), F.lit("removed"))
            .when(~F.col("_o").eqNullSafe(F.col("_n")), F.lit("changed"))
        )
        return o.join(n, KEY, "full").select(*KEY, change.alias("change"), "old_violation", "new").where(F.col("change").isNotNull())

    def report_delta(self) -> DataFrame:
        """Keys added, removed or changed between the stored and the loaded report."""
        return self.compared_reports().select(
            *KEY, "change", "old_violation", F.col("new.is_compliance_violation").alias("new_violation"))

    def new_violations(self) -> DataFrame:
        """Report rows of the loaded tables that the loads made violations.

        Few rows are in violation. They are found first, from the loaded tables
        alone, and the reports are only compared for their symbols, from each
        symbol's first violation on.
        """
        closes, assets, audits = self.new_tables()
        stats = rolling_close_stats(self._rows_since(closes, self._kept_starts), report.DEFAULT_ROWS)
        volatile = stats.where((F.col(DATE) >= F.col("_start")) & volatility_exceeds(
            F.col("_n"), F.col("_s"), F.col("_q"), report.DEFAULT_MAX_VOLATILITY))
        poor = audits.where(F.col("internal_score") < F.lit(report.DEFAULT_MIN_SCORE)).select(SYMBOL, F.col("audit_date").alias(DATE))
        found = volatile.select(*KEY).join(poor, KEY, "left_semi")
        firsts = self.eod._keep("first_violations", found.groupBy(SYMBOL).agg(F.min(DATE).alias("_start")))
        return self.compared_reports(firsts).where(F.col("new.is_compliance_violation") == 1).select("new.*")

    def violation_evidence(self, exceptions: DataFrame | None = None) -> DataFrame:
        """Every bar in the frame of every violation, the payload it came from and its share in the variance.

        Bars are numbered within their symbol, and a violation is turned into the
        30 numbers of its frame, so that an equality join finds its bars. Only
        symbols in violation are numbered. The share is exact up to its last
        division, as closes are added up in whole ticks.
        """
        loaded = self.bars  # merged first, as the report then takes its closes from it
        exceptions = self.end_of_day_exceptions() if exceptions is None else exceptions
        violations = self.eod._keep("violations", report.compliance_violations(exceptions).select(*KEY))
        bars = loaded.select(*KEY, "close_price", "pipeline_run_id").join(violations.select(SYMBOL).distinct(), SYMBOL, "left_semi")
        numbered = rolling_close_stats(bars, report.DEFAULT_ROWS).withColumn(
            "_k", F.row_number().over(Window.partitionBy(SYMBOL).orderBy(DATE)))
        frames = numbered.join(violations, KEY, "left_semi").select(
            *KEY, "_n", "_s", "_q",
            F.explode(F.sequence(F.greatest(F.col("_k") - (report.DEFAULT_ROWS - 1), F.lit(1)), F.col("_k"))).alias("_k"))
        suppliers = self.eod.accepted_bars.groupBy(SYMBOL, F.col(DATE).alias("bar_date")).agg(
            F.max_by("payload_id", F.struct("landed_at", "payload_id", "record_pos")).alias("payload_id"))
        evidence = frames.join(
            numbered.select(SYMBOL, F.col(DATE).alias("bar_date"), "close_price", "pipeline_run_id", "_k"), [SYMBOL, "_k"])
        n, total = F.col("_n").cast(WIDE), F.col("_s").cast(WIDE)
        off = (n * close_ticks(F.col("close_price")) - total).cast("double")
        share = off * off / F.col("_n") / (n * F.col("_q").cast(WIDE) - total * total).cast("double")
        return evidence.join(suppliers, [SYMBOL, "bar_date"], "left").select(
            *KEY, "bar_date", "close_price", "payload_id", "pipeline_run_id", share.alias("variance_share"))

    def restated_bars(self) -> DataFrame:
        """Stored bars whose close or volume the landed feed restates."""
        folded = self.eod.collapsed_bars()
        stored = self.t.market_bars.select(
            *KEY, F.col("close_price").alias("stored_close"), F.col("volume").alias("stored_volume")
        )
        joined = folded.join(stored, KEY, "inner")
        changed = ~F.col("close_price").eqNullSafe(F.col("stored_close")) | ~F.col(
            "volume"
        ).eqNullSafe(F.col("stored_volume"))
        pct = F.when(
            F.col("stored_close") != 0,
            ((F.col("close_price") - F.col("stored_close")) / F.col("stored_close")).cast("double")
            * F.lit(100.0),
        )
        return joined.where(changed).select(
            *KEY, "stored_close", F.col("close_price").alias("new_close"), "stored_volume",
            F.col("volume").alias("new_volume"), pct.alias("close_change_pct"), "last_run_id",
        )

    def dimension_name_changes(self) -> DataFrame:
        """Symbols whose company name the loads add or overwrite."""
        old = self.t.asset_master.select(SYMBOL, F.col("company_name").alias("old_name"),
                                         F.lit(True).alias("_old"))
        new = self.assets.select(SYMBOL, F.col("company_name").alias("new_name"),
                                              F.col("pipeline_run_id").alias("last_run_id"))
        joined = new.join(old, SYMBOL, "left")

        def fold(c):
            return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))

        kind = (
            F.when(F.col("_old").isNull(), F.lit("added"))
            .when(F.col("new_name").isNull(), F.lit("to_null"))
            .when(F.col("old_name").isNull(), F.lit("from_null"))
            .when(fold("old_name") == fold("new_name"), F.lit("case_or_space"))
            .otherwise(F.lit("other"))
        )
        changed = F.col("_old").isNull() | ~F.col("old_name").eqNullSafe(F.col("new_name"))
        return joined.where(changed).select(SYMBOL, "old_name", "new_name", kind.alias("kind"),
                                            "last_run_id")

    def unscored_loaded_bars(self) -> DataFrame:
        """Bars the loads insert that have no scored same-day audit."""
        incoming = self.eod.collapsed_bars().select(*KEY, F.col("last_run_id").alias("pipeline_run_id"))
        inserted = incoming.join(self.t.market_bars.select(*KEY), KEY, "left_anti")
        scores = self.audits.select(SYMBOL, F.col("audit_date").alias(DATE), "internal_score",
                               F.lit(True).alias("_audit"))
        joined = inserted.join(scores, KEY, "left")
        reason = F.when(F.col("_audit").isNull(), F.lit("no_audit")).when(
            F.col("internal_score").isNull(), F.lit("null_score")
        )
        return joined.select(*KEY, "pipeline_run_id", reason.alias("reason")).where(
            F.col("reason").isNotNull()
        )

    def approx_distinct_symbols_loaded(self) -> DataFrame:
        """Per run date, an HLL estimate of distinct symbols with accepted bars."""
        rows = self.eod.accepted_bars.join(self.t.eod_runs.select(RUN, "run_date"), RUN, "inner")
        return rows.groupBy("run_date").agg(
            F.approx_count_distinct(SYMBOL, rsd=0.01).alias("approx_symbols")
        )

    def desk_exception_report(self, exceptions: DataFrame | None = None) -> DataFrame:
        """Each run's watched symbols on its run date, from the post-load report."""
        exceptions = self.end_of_day_exceptions() if exceptions is None else exceptions
        watched = self.t.watch_lists.select(RUN, SYMBOL).distinct()
        runs = self.t.eod_runs.select(RUN, "desk", F.col("run_date").alias(DATE))
        keys = watched.join(runs, RUN, "inner")
        out = keys.join(exceptions, KEY, "inner")
        return out.select(RUN, "desk", *REPORT_COLUMNS)

    def desk_violation_summary(self) -> DataFrame:
        """Per run: reported, scored, flagged and tier-3 rows of its slice."""
        rows = self.desk_exception_report()
        per_run = rows.groupBy(RUN).agg(
            F.count(F.lit(1)).alias("reported"),
            F.count("internal_score").alias("scored"),
            F.count(F.when(F.col("is_compliance_violation") == 1, 1)).alias("violations"),
            F.count(F.when(F.col("operational_risk_tier") == "Tier 3 - Critical", 1)).alias("tier3"),
        )
        out = self.t.eod_runs.select(RUN, "desk", "run_date").join(per_run, RUN, "left")
        return out.select(
            RUN, "desk", "run_date",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("reported", "scored", "violations", "tier3")],
        )

    def desk_risk_trend(self) -> DataFrame:
        """Per desk and run date: watched symbols, those in violation and their mean volatility.

        A symbol counts once, also if a stopped run and its restart both watch it.
        """
        days = self.t.eod_runs.select(RUN, "desk", F.col("run_date").alias(DATE))
        watched = self.t.watch_lists.select(RUN, SYMBOL).join(days, RUN).select("desk", *KEY).distinct()
        flagged = report.compliance_violations(self.end_of_day_exceptions()).select(*KEY, "volatility_percentage")
        counts = watched.join(flagged, KEY, "left").groupBy("desk", DATE).agg(
            F.count(F.lit(1)).alias("watched_symbols"),
            F.count("volatility_percentage").alias("symbols_in_violation"),
            F.avg("volatility_percentage").alias("mean_volatility"),
        )
        return days.select("desk", DATE).distinct().join(counts, ["desk", DATE], "left").select(
            "desk", F.col(DATE).alias("run_date"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("watched_symbols", "symbols_in_violation")],
            "mean_volatility",
        )
