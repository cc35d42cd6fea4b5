"""Feed monitoring: how the vendor's payloads and the runs behave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.feeds import offered_name

RUN = "run_id"
SYMBOL = "trading_symbol"
PAYLOAD = "payload_id"


def symbol_mismatch_records(parsed_price: DataFrame) -> DataFrame:
    """Records whose own symbol is missing or differs from the requested one."""
    sym, req = F.col(SYMBOL), F.col("requested_symbol")
    kind = (
        F.when(sym.isNull(), F.lit("missing"))
        .when(F.lower(sym) == F.lower(req), F.lit("case"))
        .otherwise(F.lit("other"))
    )
    return parsed_price.where(sym.isNull() | (sym != req)).select(
        PAYLOAD, "record_pos", RUN, "requested_symbol", SYMBOL, kind.alias("kind")
    )


def bar_revision_profile(parsed_price: DataFrame) -> DataFrame:
    """Per (symbol, date) seen more than once: records, payloads, runs, closes."""
    rows = parsed_price.where(F.col(SYMBOL).isNotNull() & F.col("trading_date").isNotNull())
    agg = rows.groupBy(SYMBOL, "trading_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(PAYLOAD).alias("payloads"),
        F.count_distinct(RUN).alias("runs"),
        F.count_distinct("close_price").alias("distinct_closes"),
        F.count(F.when(F.col("close_price").isNull(), 1)).alias("null_closes"),
    )
    return agg.where(F.col("records") > 1)


def _payload_fingerprints(price_feed: DataFrame) -> DataFrame:
    """Per payload: its content fingerprint and first landing time.

    The content is the set of distinct (position, record) pairs. Two
    order-independent 64-bit hash sums over that set, with its size, the run
    and the requested symbol, identify equal content without collecting any
    payload's records; sums are taken in ``DECIMAL`` so they cannot overflow.
    """
    distinct_rows = price_feed.dropDuplicates([PAYLOAD, "record_pos"])
    pos = F.coalesce(F.col("record_pos").cast("string"), F.lit("-"))
    h1 = F.xxhash64(pos, F.col("record")).cast("decimal(20,0)")
    h2 = F.xxhash64(F.col("record"), pos, F.lit("content")).cast("decimal(20,0)")
    return distinct_rows.groupBy(PAYLOAD).agg(
        F.min(RUN).alias(RUN),
        F.min("requested_symbol").alias("requested_symbol"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(h1).alias("_h1"),
        F.sum(h2).alias("_h2"),
    )


def replayed_payloads(price_feed: DataFrame) -> DataFrame:
    """Groups of two or more payload ids delivered with identical content."""
    fp = _payload_fingerprints(price_feed)
    groups = fp.groupBy(RUN, "requested_symbol", "_n", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(PAYLOAD, F.struct("landed_at", PAYLOAD)).alias("first_payload_id"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return groups.where(F.col("copies") >= 2).select(
        RUN, "requested_symbol", "first_payload_id", "copies", "last_landed_at"
    )


def late_payloads(price_feed: DataFrame, eod_runs: DataFrame) -> DataFrame:
    """Price payloads that landed after their run had finished, with the delay."""
    payloads = price_feed.groupBy(PAYLOAD).agg(
        F.min(RUN).alias(RUN),
        F.min("requested_symbol").alias("requested_symbol"),
        F.min("landed_at").alias("landed_at"),
    )
    runs = eod_runs.where(F.col("finished_at").isNotNull()).select(RUN, "finished_at")
    late = payloads.join(runs, RUN, "inner").where(F.col("landed_at") > F.col("finished_at"))
    return late.select(
        PAYLOAD, RUN, "requested_symbol", "landed_at", "finished_at",
        F.timestamp_diff("SECOND", F.col("finished_at"), F.col("landed_at")).cast("long")
        .alias("delay_seconds"),
    )


def capped_symbol_feeds(parsed_symbols: DataFrame, watch_lists: DataFrame,
                        usability: DataFrame, cap: int = 500) -> DataFrame:
    """Runs whose usable symbol list holds at least ``cap`` records."""
    records = parsed_symbols.groupBy(RUN).agg(F.count_distinct("record_pos").alias("records"))
    usable = usability.where(F.col("feed_usable")).select(RUN)
    capped = records.join(usable, RUN, "left_semi").where(F.col("records") >= cap)
    watched = watch_lists.select(RUN, SYMBOL).distinct().join(capped, RUN, "left_semi")
    in_feed = parsed_symbols.select(RUN, SYMBOL).where(F.col(SYMBOL).isNotNull()).distinct()
    flagged = watched.join(in_feed.withColumn("_hit", F.lit(True)), [RUN, SYMBOL], "left")
    counts = flagged.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("watched"),
        F.count(F.when(F.col("_hit").isNull(), 1)).alias("missing"),
    )
    out = capped.join(counts, RUN, "left")
    return out.select(
        RUN, "records",
        F.coalesce("watched", F.lit(0)).cast("long").alias("watched"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
    )


def watchlist_coverage(eod_runs: DataFrame, watch_lists: DataFrame, assets: DataFrame,
                       bars: DataFrame, baselines: DataFrame) -> DataFrame:
    """Per run: watched symbols known to the dimension, with bars, with a baseline."""
    listed = watch_lists.groupBy(RUN).agg(F.count(F.lit(1)).alias("_listed"))
    watched = watch_lists.select(RUN, SYMBOL).distinct()
    flags = (
        watched.join(assets.select(SYMBOL, F.lit(True).alias("_dim")), SYMBOL, "left")
        .join(bars.select(SYMBOL).distinct().withColumn("_bars", F.lit(True)), SYMBOL, "left")
        .join(baselines.select(SYMBOL, F.lit(True).alias("_base")), SYMBOL, "left")
    )
    per_run = flags.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("watched"),
        F.count("_dim").alias("in_dimension"),
        F.count("_bars").alias("with_bars"),
        F.count("_base").alias("with_baseline"),
    )
    out = eod_runs.select(RUN, "desk", "run_date").join(per_run, RUN, "left").join(listed, RUN, "left")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        RUN, "desk", "run_date", zero("watched").alias("watched"),
        zero("in_dimension").alias("in_dimension"), zero("with_bars").alias("with_bars"),
        zero("with_baseline").alias("with_baseline"),
        (zero("_listed") - zero("watched")).alias("duplicates"),
    )


def watchlist_changes(eod_runs: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Symbols added to or dropped from a desk's list between consecutive runs."""
    w = Window.partitionBy("desk").orderBy("started_at", RUN)
    pairs = eod_runs.select("desk", RUN, F.lag(RUN).over(w).alias("previous_run_id")).where(
        F.col("previous_run_id").isNotNull()
    )
    watched = watch_lists.select(RUN, SYMBOL).distinct()
    current = pairs.join(watched, RUN, "inner")
    previous = pairs.join(
        watched.withColumnRenamed(RUN, "previous_run_id"), "previous_run_id", "inner"
    )
    keys = ["desk", RUN, "previous_run_id", SYMBOL]
    added = current.select(*keys).join(previous.select(*keys), keys, "left_anti").withColumn(
        "change", F.lit("added")
    )
    dropped = previous.select(*keys).join(current.select(*keys), keys, "left_anti").withColumn(
        "change", F.lit("dropped")
    )
    return added.unionByName(dropped).select("desk", RUN, "previous_run_id", SYMBOL, "change")


def resume_stopped_runs(eod_runs: DataFrame, watch_lists: DataFrame,
                        price_feed: DataFrame) -> DataFrame:
    """For stopped runs: watched symbols with no price payload, and the restarting run."""
    starts = eod_runs.groupBy("desk", "run_date", "started_at").agg(F.min(RUN).alias("_first"))
    w = Window.partitionBy("desk", "run_date").orderBy("started_at")
    following = starts.select(
        "desk", "run_date", "started_at", F.lead("_first").over(w).alias("restart_run_id")
    )
    stopped = eod_runs.where(F.col("finished_at").isNull()).join(
        following, ["desk", "run_date", "started_at"], "left"
    )
    watched = watch_lists.select(RUN, SYMBOL).distinct()
    landed = price_feed.select(RUN, F.col("requested_symbol").alias(SYMBOL)).distinct()
    never = watched.join(landed, [RUN, SYMBOL], "left_anti")
    return stopped.join(never, RUN, "inner").select(
        RUN, "desk", "run_date", SYMBOL, "restart_run_id"
    )


def name_variants(parsed_symbols: DataFrame, fallback_names: DataFrame,
                  assets: DataFrame) -> DataFrame:
    """Symbols offered two or more distinct names by the feeds and fallback list."""
    from_feed = parsed_symbols.where(F.col(SYMBOL).isNotNull()).select(
        SYMBOL, offered_name(parsed_symbols).alias("_name")
    )
    from_fallback = fallback_names.select(SYMBOL, F.col("company_name").alias("_name"))
    names = from_feed.unionByName(from_fallback).where(F.col("_name").isNotNull()).distinct()
    folded = F.lower(F.regexp_replace(F.col("_name"), r"^\s+|\s+$", ""))
    per_symbol = names.groupBy(SYMBOL).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list("_name")).alias("variants"),
        F.count_distinct(folded).alias("folded_variants"),
    ).where(F.col("_n") >= 2)
    stored = assets.select(SYMBOL, F.col("company_name").alias("stored_name"))
    return per_symbol.join(stored, SYMBOL, "left").select(
        SYMBOL, "variants", "folded_variants", "stored_name"
    )
