"""Gap-filled asset-dimension rows per run, and what each run knows.

A run's symbol payload holds at most a page of the vendor's universe, so most
watched symbols are missing from it. For a usable feed, the run's dimension
batch is the feed records of watched symbols plus a maintained fallback name
for each watched symbol the feed lacks; for an unusable feed (no payload, an
error, an empty or broken body, or no naming field) it is the whole fallback
list.

The loads never materialise "every unusable run times the fallback list":
every such run applies the same list, so its validity is a property of the
list alone, and only the first and the last applied such run can supply a
symbol's frozen or restated values (``compact_batches``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import MAX_NAME_LENGTH, MAX_SYMBOL_LENGTH
from tidemark.sources.feeds import offered_name

SYMBOL = "trading_symbol"
RUN = "run_id"
EARLIEST = "0001-01-01 00:00:00"
BATCH_COLUMNS = [RUN, SYMBOL, "company_name", "source", "record_pos", "feed_usable"]


def feed_usability(parsed_symbols: DataFrame, eod_runs: DataFrame) -> DataFrame:
    """Per run: whether its symbol feed is usable (parsed rows with a naming)."""
    usable = parsed_symbols.groupBy(RUN).agg(
        F.bool_or(F.col("name_field").isNotNull()).alias("_usable")
    )
    return eod_runs.select(RUN).join(usable, RUN, "left").select(
        RUN, F.coalesce(F.col("_usable"), F.lit(False)).alias("feed_usable")
    )


def usable_feed_rows(parsed_symbols: DataFrame, watch_lists: DataFrame,
                     usability: DataFrame) -> DataFrame:
    """Feed records of watched symbols, for runs whose feed is usable.

    Watch lists take little room as files but much in memory, so they aren't broadcast.
    """
    usable_runs = usability.where(F.col("feed_usable")).select(RUN)
    watched = watch_lists.select(RUN, SYMBOL).distinct()
    feed = parsed_symbols.join(usable_runs, RUN, "left_semi")
    return feed.join(watched.hint("merge"), [RUN, SYMBOL], "left_semi").select(
        RUN, SYMBOL, offered_name(feed).alias("company_name"),
        F.lit("feed").alias("source"), "record_pos", F.lit(True).alias("feed_usable"),
    )


def feed_gap_fill(parsed_symbols: DataFrame, watch_lists: DataFrame,
                  fallback_names: DataFrame, usability: DataFrame) -> DataFrame:
    """Fallback names for the watched symbols a usable feed lacks."""
    usable_runs = usability.where(F.col("feed_usable")).select(RUN)
    watched = watch_lists.select(RUN, SYMBOL).distinct()
    in_feed = parsed_symbols.join(usable_runs, RUN, "left_semi").select(RUN, SYMBOL).where(
        F.col(SYMBOL).isNotNull()
    )
    gaps = watched.join(usable_runs, RUN, "left_semi").join(in_feed.hint("merge"), [RUN, SYMBOL], "left_anti")
    return gaps.join(fallback_names.select(SYMBOL, "company_name"), SYMBOL, "inner").select(
        RUN, SYMBOL, "company_name", F.lit("fallback").alias("source"),
        F.lit(None).cast("int").alias("record_pos"), F.lit(True).alias("feed_usable"),
    )


def feed_batches(parsed_symbols: DataFrame, watch_lists: DataFrame,
                 fallback_names: DataFrame, usability: DataFrame) -> DataFrame:
    """The batches of runs with a usable feed: ``usable_feed_rows`` and ``feed_gap_fill`` together.

    Both ask which watched symbols the feed holds. The symbol lists are the larger
    side and grow with runs and symbols, so they are joined once.
    """
    usable_runs = usability.where(F.col("feed_usable")).select(RUN)
    watched = watch_lists.select(RUN, SYMBOL).distinct().join(usable_runs, RUN, "left_semi")
    feed = parsed_symbols.select(RUN, SYMBOL, "record_pos", F.struct(offered_name(parsed_symbols).alias("company_name")).alias("_offered"))
    listed = fallback_names.groupBy(SYMBOL).agg(F.collect_list(F.struct("company_name")).alias("_listed"))
    in_feed = F.col("_offered").isNotNull()
    rows = watched.hint("merge").join(feed, [RUN, SYMBOL], "left").join(listed, SYMBOL, "left")
    return rows.select(
        RUN, SYMBOL, F.explode(F.when(in_feed, F.array("_offered")).otherwise(F.col("_listed"))).alias("_name"),
        F.when(in_feed, "feed").otherwise("fallback").alias("source"), "record_pos",
    ).select(RUN, SYMBOL, "_name.company_name", "source", "record_pos", F.lit(True).alias("feed_usable"))


def asset_master_rows(
    parsed_symbols: DataFrame,
    watch_lists: DataFrame,
    fallback_names: DataFrame,
    eod_runs: DataFrame,
) -> DataFrame:
    """Each run's gap-filled dimension batch with its source and usability.

    This report lists, for every run with an unusable feed, every fallback
    row: that product is the listed output itself. The run side (runs with an
    unusable feed in one landed window) is broadcast; the loads use
    ``compact_batches`` instead and never build the product.
    """
    usability = feed_usability(parsed_symbols, eod_runs)
    unusable_runs = usability.where(~F.col("feed_usable")).select(RUN)
    whole = fallback_names.select(SYMBOL, "company_name").crossJoin(F.broadcast(unusable_runs)).select(
        RUN, SYMBOL, "company_name", F.lit("fallback").alias("source"),
        F.lit(None).cast("int").alias("record_pos"), F.lit(False).alias("feed_usable"),
    )
    return (
        usable_feed_rows(parsed_symbols, watch_lists, usability)
        .unionByName(feed_gap_fill(parsed_symbols, watch_lists, fallback_names, usability))
        .unionByName(whole)
    )


def _batch_flags(symbol: Column, name: Column) -> tuple[Column, Column]:
    bad_symbol = symbol.isNull() | (F.length(symbol) > MAX_SYMBOL_LENGTH)
    long_name = F.coalesce(F.length(name) > MAX_NAME_LENGTH, F.lit(False))
    return bad_symbol, long_name


def rejected_asset_loads(asset_rows: DataFrame) -> DataFrame:
    """Runs whose dimension batch holds a row that breaks a type or key constraint."""
    bad_symbol, long_name = _batch_flags(F.col(SYMBOL), F.col("company_name"))
    per_run = asset_rows.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(bad_symbol).alias("_bad_symbol"),
        F.bool_or(long_name).alias("_long_name"),
    )
    reason = F.when(F.col("_bad_symbol"), F.lit("bad_symbol")).when(
        F.col("_long_name"), F.lit("long_name")
    )
    return per_run.select(RUN, "rows", reason.alias("reason")).where(F.col("reason").isNotNull())


@dataclass
class Batches:
    """The landed window's dimension batches in compact form."""

    feed_rows: DataFrame        # batches of runs with a usable feed
    unusable_runs: DataFrame    # (run_id, started_at) of runs taking the whole list
    list_rows: Column           # literal: size of the fallback list
    list_reason: Column         # literal: why the whole list is rejected, or NULL
    rejected: DataFrame         # (run_id, rows, reason) per skipped batch
    applied: DataFrame          # rows that determine the upsert, with started_at


def compact_batches(parsed_symbols: DataFrame, watch_lists: DataFrame,
                    fallback_names: DataFrame, eod_runs: DataFrame, period: Column | None = None,
                    keep: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows,
                    feed_rows: DataFrame | None = None) -> Batches:
    """Dimension batches for the loads, carrying the fallback list at most twice.

    With ``period``, a column of a run's start, the dimension can be had after each
    period, and the list is carried at most twice for each. ``keep`` may write a
    named part and return what it wrote, so that later parts don't derive it again.
    ``feed_rows`` are the batches of runs with a usable feed, if they are known.
    """
    runs = eod_runs.select(RUN, "started_at")
    usability = feed_usability(parsed_symbols, eod_runs)
    if feed_rows is None:
        feed_rows = keep("feed_rows", feed_batches(parsed_symbols, watch_lists, fallback_names, usability))
    unusable_runs = usability.where(~F.col("feed_usable")).join(runs, RUN, "inner").select(
        RUN, "started_at"
    )
    # A one-row aggregate, evaluated once and used as literals: the size and
    # verdict of the fallback list.
    bad_symbol, long_name = _batch_flags(F.col(SYMBOL), F.col("company_name"))
    verdict = fallback_names.agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.coalesce(F.bool_or(bad_symbol), F.lit(False)), F.lit("bad_symbol"))
        .when(F.coalesce(F.bool_or(long_name), F.lit(False)), F.lit("long_name"))
        .alias("reason"),
    ).first()
    list_rows = F.lit(verdict["rows"]).cast("long")
    list_reason = F.lit(verdict["reason"]).cast("string")
    rejected = keep("rejected_asset_loads", rejected_asset_loads(feed_rows).unionByName(
        unusable_runs.select(RUN, list_rows.alias("rows"), list_reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    ))
    applied = feed_rows.join(rejected.select(RUN), RUN, "left_anti").join(runs, RUN, "inner")
    if verdict["reason"] is None:
        order = F.struct("started_at", RUN)
        ends = unusable_runs.groupBy((F.lit(0) if period is None else period).alias("_period")).agg(
            F.array(F.min_by(order, order), F.max_by(order, order)).alias("_ends")
        ).select(F.inline(F.array_distinct("_ends")))
        applied = applied.unionByName(fallback_names.crossJoin(F.broadcast(ends)).select(
            RUN, SYMBOL, "company_name", F.lit("fallback").alias("source"),
            F.lit(None).cast("int").alias("record_pos"), F.lit(False).alias("feed_usable"), "started_at",
        ))
    return Batches(feed_rows, unusable_runs, list_rows, list_reason, rejected, keep("applied_asset_rows", applied))


def known_since(stored_assets: DataFrame, applied_rows: DataFrame, began: Column | None = None) -> DataFrame:
    """Per symbol, the earliest run start from which the dimension holds it.

    Symbols already stored are known from the start of time. If earlier loads
    have filled the dimension, ``began`` is the start of their first run, and
    what they created is known from then on. A fact of run R may reference a
    symbol when ``known_since <= R.started_at``.
    """
    since = F.lit(EARLIEST).cast("timestamp_ntz")
    if began is not None:
        since = F.when(F.col("created_at_timestamp") >= began, F.col("created_at_timestamp")).otherwise(since)
    stored = stored_assets.select(SYMBOL, since.alias("_t"))
    loaded = applied_rows.select(SYMBOL, F.col("started_at").alias("_t"))
    return stored.unionByName(loaded).groupBy(SYMBOL).agg(F.min("_t").alias("known_since"))


def missing_watch_symbols(parsed_symbols: DataFrame, watch_lists: DataFrame,
                          fallback_names: DataFrame, eod_runs: DataFrame) -> DataFrame:
    """Per run with a usable feed, the watched symbols the feed lacks."""
    usability = feed_usability(parsed_symbols, eod_runs)
    usable_runs = usability.where(F.col("feed_usable")).select(RUN)
    watched = watch_lists.select(RUN, SYMBOL).distinct().join(usable_runs, RUN, "left_semi")
    in_feed = parsed_symbols.select(RUN, SYMBOL).where(F.col(SYMBOL).isNotNull())
    missing = watched.join(in_feed, [RUN, SYMBOL], "left_anti")
    fallback = fallback_names.select(SYMBOL, F.lit(True).alias("_fb"))
    return missing.join(fallback, SYMBOL, "left").select(
        RUN, SYMBOL, F.coalesce(F.col("_fb"), F.lit(False)).alias("in_fallback")
    )


def fallback_usage(batches: Batches, watch_lists: DataFrame, eod_runs: DataFrame,
                   fallback_names: DataFrame) -> DataFrame:
    """Per run: feed rows, fallback rows, whole-list fallback, unfilled watched symbols."""
    counts = batches.feed_rows.groupBy(RUN).agg(
        F.count(F.when(F.col("source") == "feed", 1)).alias("feed_rows"),
        F.count(F.when(F.col("source") == "fallback", 1)).alias("fallback_rows"),
    )
    unusable = batches.unusable_runs.select(RUN, F.lit(True).alias("_whole"))
    watched = watch_lists.select(RUN, SYMBOL).distinct()
    covered_by_feed = batches.feed_rows.select(RUN, SYMBOL).where(F.col(SYMBOL).isNotNull())
    unfilled_usable = watched.join(unusable, RUN, "left_anti").join(
        covered_by_feed, [RUN, SYMBOL], "left_anti")
    unfilled_whole = watched.join(unusable, RUN, "left_semi").join(
        fallback_names.select(SYMBOL), SYMBOL, "left_anti")
    unfilled = unfilled_usable.unionByName(unfilled_whole).groupBy(RUN).agg(
        F.count(F.lit(1)).alias("unfilled"))
    out = eod_runs.select(RUN).join(counts, RUN, "left").join(unusable, RUN, "left").join(
        unfilled, RUN, "left")
    whole = F.coalesce(F.col("_whole"), F.lit(False))
    return out.select(
        RUN,
        F.when(whole, F.lit(0)).otherwise(F.coalesce("feed_rows", F.lit(0))).cast("long")
        .alias("feed_rows"),
        F.when(whole, batches.list_rows).otherwise(F.coalesce("fallback_rows", F.lit(0)))
        .cast("long").alias("fallback_rows"),
        whole.alias("whole_fallback"),
        F.coalesce("unfilled", F.lit(0)).cast("long").alias("unfilled"),
    )
