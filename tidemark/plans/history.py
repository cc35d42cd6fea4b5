"""Checks and profiles of the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYMBOL = "trading_symbol"
DATE = "trading_date"


def stored_key_violations(assets: DataFrame, bars: DataFrame, audits: DataFrame) -> DataFrame:
    """Primary-key values that have a NULL part or occur in more than one row.

    ``groupBy`` treats NULLs as equal, as the check requires; counts are
    combined map-side before the exchange.
    """
    def check(df: DataFrame, table: str, date_col: str | None) -> DataFrame:
        key_date = F.col(date_col) if date_col else F.lit(None).cast("date")
        grouped = df.groupBy(F.col(SYMBOL), key_date.alias("key_date")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        has_null = F.col(SYMBOL).isNull()
        if date_col:
            has_null = has_null | F.col("key_date").isNull()
        return grouped.where(has_null | (F.col("occurrences") > 1)).select(
            F.lit(table).alias("table_name"), SYMBOL, "key_date", "occurrences"
        )

    return (
        check(assets, "asset_master", None)
        .unionByName(check(bars, "market_bars", DATE))
        .unionByName(check(audits, "governance_audits", "audit_date"))
    )


def orphan_facts(assets: DataFrame, bars: DataFrame, audits: DataFrame) -> DataFrame:
    """Bars and audits whose symbol is missing from the asset dimension."""
    known = assets.select(SYMBOL)
    orphan_bars = bars.join(known, SYMBOL, "left_anti").select(
        F.lit("market_bars").alias("table_name"), SYMBOL, F.col(DATE).alias("fact_date")
    )
    orphan_audits = audits.join(known, SYMBOL, "left_anti").select(
        F.lit("governance_audits").alias("table_name"), SYMBOL,
        F.col("audit_date").alias("fact_date"),
    )
    return orphan_bars.unionByName(orphan_audits)


def price_sanity_report(bars: DataFrame) -> DataFrame:
    """Bars whose prices are missing, non-positive or outside their own range."""
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))

    def flag(cond):
        return F.coalesce(cond, F.lit(False))

    out = bars.select(
        SYMBOL, DATE,
        c.isNull().alias("null_close"),
        (flag(o <= 0) | flag(h <= 0) | flag(lo <= 0) | flag(c <= 0)).alias("nonpositive_price"),
        flag(h < lo).alias("high_below_low"),
        (flag(c < lo) | flag(c > h)).alias("close_outside_range"),
        (flag(o < lo) | flag(o > h)).alias("open_outside_range"),
    )
    flags = ["null_close", "nonpositive_price", "high_below_low",
             "close_outside_range", "open_outside_range"]
    any_flag = F.col(flags[0])
    for name in flags[1:]:
        any_flag = any_flag | F.col(name)
    return out.where(any_flag)


def symbol_history_profile(bars: DataFrame) -> DataFrame:
    """Per symbol: date span, bars, NULL closes, close range and total volume."""
    return bars.groupBy(SYMBOL).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("close_price").isNull(), 1)).alias("null_closes"),
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
        F.sum("volume").cast("decimal(38,4)").alias("total_volume"),
    )


def bar_gaps(bars: DataFrame, min_gap_days: int = 5) -> DataFrame:
    """Adjacent bars of a symbol more than ``min_gap_days`` calendar days apart."""
    w = Window.partitionBy(SYMBOL).orderBy(DATE)
    paired = bars.select(SYMBOL, DATE, F.lead(DATE).over(w).alias("_next"))
    gaps = paired.select(
        SYMBOL, F.col(DATE).alias("gap_start"), F.col("_next").alias("gap_end"),
        F.datediff("_next", DATE).alias("calendar_days"),
    )
    return gaps.where(F.col("calendar_days") > min_gap_days)


def rows_by_run(assets: DataFrame, bars: DataFrame, audits: DataFrame) -> DataFrame:
    """How many stored rows each run last wrote, per table, with creation times."""
    def per_run(df: DataFrame, table: str) -> DataFrame:
        return df.groupBy("pipeline_run_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("created_at_timestamp").alias("first_created"),
            F.max("created_at_timestamp").alias("last_created"),
        ).select(F.lit(table).alias("table_name"), "pipeline_run_id", "rows",
                 "first_created", "last_created")

    return (
        per_run(assets, "asset_master")
        .unionByName(per_run(bars, "market_bars"))
        .unionByName(per_run(audits, "governance_audits"))
    )


def stale_symbols(watch_lists: DataFrame, bars: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Watched symbols whose bars stopped more than ``max_gap_days`` before the latest date."""
    last = bars.groupBy(SYMBOL).agg(F.max(DATE).alias("last_bar_date"))
    latest = bars.agg(F.max(DATE)).scalar()
    watched = watch_lists.select(SYMBOL).distinct()
    joined = watched.join(last, SYMBOL, "left")
    out = joined.select(
        SYMBOL, "last_bar_date",
        F.datediff(latest, "last_bar_date").cast("int").alias("days_behind"),
    )
    return out.where(F.col("last_bar_date").isNull() | (F.col("days_behind") > max_gap_days))
