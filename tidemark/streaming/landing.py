"""Structured Streaming over landed payload rows.

Both vendor feeds arrive as one stream of landed rows with the schema
``LANDED_FEED`` (``feed`` is ``'price'`` or ``'symbol'``). Every streaming job
here is a ``foreachBatch`` sink that

1. lands the micro-batch's rows under ``<state>/landed/epoch=<id>`` (the folder
   is overwritten when an epoch is replayed after a restart, so a replay never
   adds rows twice), then
2. recomputes its result from the landed state and the static tables,
   touching only what the batch can change, and writes it under ``<state>``.

The query's checkpoint (``<state>/_checkpoint``) records committed offsets, so
a restarted stream resumes after the last committed micro-batch. Results are
pure functions of the landed rows, so whatever order payloads arrive in,
the final result equals the batch job's.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import Tables

LANDED_FEED = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("payload_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("requested_symbol", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("record_pos", T.IntegerType()),
    T.StructField("record", T.StringType()),
])

PRICE_COLUMNS = ["payload_id", "run_id", "requested_symbol", "landed_at", "record_pos", "record"]
SYMBOL_COLUMNS = ["payload_id", "run_id", "landed_at", "record_pos", "record"]


def as_landed(price_feed: DataFrame | None = None, symbol_feed: DataFrame | None = None) -> DataFrame:
    """Rows of either feed in the landed-stream shape."""
    parts = []
    if price_feed is not None:
        parts.append(price_feed.select(F.lit("price").alias("feed"), *PRICE_COLUMNS))
    if symbol_feed is not None:
        parts.append(symbol_feed.select(
            F.lit("symbol").alias("feed"), "payload_id", "run_id",
            F.lit(None).cast("string").alias("requested_symbol"), "landed_at", "record_pos", "record",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class LandedState:
    """The folder a streaming job keeps its landed rows and results in."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def land(self, batch: DataFrame, epoch_id: int) -> None:
        batch.select(*LANDED_FEED.fieldNames()).write.mode("overwrite").parquet(
            self.path("landed", f"epoch={epoch_id}")
        )

    def landed(self) -> DataFrame:
        """Every row landed so far (replayed epochs count once)."""
        try:
            df = self.spark.read.schema(LANDED_FEED).parquet(self.path("landed"))
            return df.select(*LANDED_FEED.fieldNames())
        except AnalysisException:
            return self.spark.createDataFrame([], LANDED_FEED)

    def feed(self, name: str) -> DataFrame:
        rows = self.landed().where(F.col("feed") == name)
        return rows.select(*(PRICE_COLUMNS if name == "price" else SYMBOL_COLUMNS))

    def tables(self, base: Tables, feeds: tuple[str, ...]) -> Tables:
        """The static tables with the given feeds replaced by the landed rows."""
        t = Tables(base.spark, base.base)
        for name in feeds:
            t._cache[f"{name}_feed"] = self.feed(name)
        return t


def run_to_end(stream: DataFrame, state: LandedState,
               on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything available in the stream, then stop.

    ``availableNow`` drains the source in micro-batches (respecting the
    source's per-trigger limits) and stops; the checkpoint makes a later
    start resume where this one ended.
    """
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", state.path("_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
