"""Continuous versions of the loads and of the reports that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.loads import EndOfDay
from tidemark.session import symbols_together
from tidemark.sources.feeds import parse_price_feed, unusable_payloads
from tidemark.sources.tables import Tables, table_path
from tidemark.sources.warehouse import Warehouse, in_months, months_of, write_table
from tidemark.streaming.landing import LandedState, run_to_end


def _replace(spark: SparkSession, df: DataFrame, state: LandedState, name: str,
             epoch_id: int) -> None:
    """Write a small result as a new version and point ``<name>/_current`` at it."""
    version = state.path(name, f"v{epoch_id:012d}")
    df.write.mode("overwrite").parquet(version)
    spark.createDataFrame([(version,)], "path string").coalesce(1).write.mode("overwrite").text(
        state.path(name, "_current")
    )


def read_current(spark: SparkSession, state: LandedState, name: str) -> DataFrame:
    """The latest committed version of a result written with ``_replace``."""
    pointer = spark.read.text(state.path(name, "_current")).first()[0]
    return spark.read.parquet(pointer)


def stream_price_feed_upsert(spark: SparkSession, stream: DataFrame, tables: Tables,
                             state_root: str) -> DataFrame:
    """Merge price payloads into the bar table as they land; returns the final table.

    Before the stream starts, what does not depend on the price feed (which
    symbols each run knows, from the symbol feed and the dimension) is
    derived and staged once. Per micro-batch: the batch's rows are landed raw
    and parsed (parsing is row-local, so each row is parsed once); the months
    holding any bar of a payload the batch touches are recomputed from the
    stored bars of those months and the accepted landed rows of those months,
    and only those months are rewritten. Payload verdicts are
    re-derived from all landed rows of the payloads involved, so a payload
    counts with every row that has arrived, and rejected payloads are written
    to a quarantine folder per micro-batch.
    """
    state = LandedState(spark, state_root)
    wh = Warehouse(spark, state.path("warehouse"), names=("market_bars",)).open(
        {"market_bars": table_path(tables.base, "market_bars")})
    known = EndOfDay(tables).known

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        price = batch.where(F.col("feed") == "price")
        state.land(price, epoch_id)
        parse_price_feed(price).write.mode("overwrite").parquet(
            state.path("parsed", f"epoch={epoch_id}"))
        parsed_all = spark.read.parquet(state.path("parsed")).drop("epoch")
        touched = price.select("payload_id").distinct()
        months = months_of(parsed_all.join(touched, "payload_id", "left_semi"), "trading_date")
        # A payload without any valid date touches no month but needs its verdict too.
        payloads = parsed_all.where(in_months("trading_date", months)).select("payload_id").union(touched).distinct()
        raw = state.feed("price").join(payloads, "payload_id", "left_semi")
        eod = EndOfDay(
            state.tables(tables, ("price",)), stage=False,
            parsed_price=parsed_all.join(payloads, "payload_id", "left_semi").dropDuplicates(["payload_id", "record_pos"]),
            unusable=unusable_payloads(raw, tables.symbol_feed.limit(0)),
            known=known,
        )
        eod.rejected_payloads = write_table(spark, eod.rejected_payloads, state.path("quarantine", f"epoch={epoch_id}"), "overwrite")
        stored = tables.market_bars.where(in_months("trading_date", months))
        # The merge takes one row of each key, so a row that landed again needs no removal.
        eod.parsed_price = parsed_all.where(in_months("trading_date", months))
        merged = in_months("trading_date", months_of(eod.accepted_bars, "trading_date"))
        wh.rewrite_months("market_bars", months, eod.loaded_bars(stored.where(merged), all_touched=True).unionByName(stored.where(~merged)))

    run_to_end(stream, state, on_batch)
    return wh.table("market_bars")


def stream_asset_master_upsert(spark: SparkSession, stream: DataFrame, tables: Tables,
                               state_root: str) -> DataFrame:
    """Apply landed symbol lists to the dimension as they land; returns the final dimension.

    The dimension is small (one row per symbol), so each micro-batch rebuilds
    it from the stored dimension and all landed symbol payloads, always
    applying run batches in order of the runs' start whatever the arrival
    order, and swaps the new version in.
    """
    state = LandedState(spark, state_root)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        state.land(batch.where(F.col("feed") == "symbol"), epoch_id)
        eod = EndOfDay(state.tables(tables, ("symbol",)), stage=False)
        _replace(spark, eod.loaded_assets(), state, "asset_master", epoch_id)

    run_to_end(stream, state, on_batch)
    return read_current(spark, state, "asset_master")


def stream_load_summary(spark: SparkSession, stream: DataFrame, tables: Tables,
                        state_root: str) -> DataFrame:
    """Keep the per-run, per-symbol load summary current as payloads land."""
    state = LandedState(spark, state_root)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        state.land(batch, epoch_id)
        eod = EndOfDay(state.tables(tables, ("price", "symbol")), stage=False)
        _replace(spark, eod.load_summary(), state, "load_summary", epoch_id)

    run_to_end(stream, state, on_batch)
    return read_current(spark, state, "load_summary")


def stream_violation_alerts(spark: SparkSession, stream: DataFrame, tables: Tables,
                            state_root: str) -> DataFrame:
    """Raise alerts for report rows that the landed data turns into violations.

    Each micro-batch's prices are parsed once, as they land. The alerts are then
    the violations of the report on the tables as loaded by now that the stored
    report lacks or derives from other values; the final table is the set of
    violations the loads caused.
    """
    from tidemark.plans.post_load import AfterLoad

    state = LandedState(spark, state_root)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        state.land(batch, epoch_id)
        parse_price_feed(batch.where(F.col("feed") == "price")).write.mode("overwrite").parquet(state.path("parsed", f"epoch={epoch_id}"))
        # A row that landed again changes neither a payload's verdict nor a merge.
        parsed = spark.read.parquet(state.path("parsed")).drop("epoch")
        after = AfterLoad(EndOfDay(state.tables(tables, ("price", "symbol")), parsed_price=parsed))
        with symbols_together(spark):
            _replace(spark, after.new_violations(), state, "alerts", epoch_id)

    run_to_end(stream, state, on_batch)
    return read_current(spark, state, "alerts")
