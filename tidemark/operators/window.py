"""Trailing row-frame statistics of the close.

The frame of a bar is that bar and the ``rows - 1`` bars before it of the same
symbol by trading date; calendar gaps do not matter and a NULL close takes a
slot but is skipped by the aggregates.

Partitioning: the window is a hash exchange on ``trading_symbol`` followed by
a sort on (symbol, date). The bar table's key is (symbol, date), so a single
symbol's partition holds at most one row per trading day (about 252 a year);
a hot symbol cannot grow a window partition beyond its own date range, and
symbols spread over all shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.risk import close_ticks, volatility_percentage

SYMBOL = "trading_symbol"
DATE = "trading_date"
CLOSE = "close_price"


def frame(rows: int, symbol: str = SYMBOL, date: str = DATE):
    if rows < 1:
        raise ValueError("a frame holds at least one row")
    return Window.partitionBy(symbol).orderBy(date).rowsBetween(1 - rows, Window.currentRow)


def rolling_close_stats(bars: DataFrame, rows: int = 30,
                        stddev_name: str = "stddev_30d", avg_name: str = "avg_30d") -> DataFrame:
    """Add the frame's sample deviation and mean of the close, plus exact tick sums.

    Adds ``stddev_name`` and ``avg_name`` (DOUBLE), ``volatility_percentage``
    and the helper columns ``_n``, ``_s``, ``_q`` (count, sum and sum of
    squares of the closes in ticks) used by the exact threshold test.
    All aggregates share one window specification, so the plan has a single
    sort and a single Window node.
    """
    w = frame(rows)
    ticks = close_ticks(F.col(CLOSE))
    out = bars.select(
        "*",
        F.count(CLOSE).over(w).alias("_n"),
        F.sum(ticks).over(w).alias("_s"),
        F.sum(ticks * ticks).over(w).alias("_q"),
        F.stddev_samp(CLOSE).over(w).alias(stddev_name),
    )
    mean = F.col("_s").cast("double") / F.col("_n") / F.lit(10_000.0)
    out = out.withColumn(avg_name, mean)
    return out.withColumn(
        "volatility_percentage",
        volatility_percentage(F.col(stddev_name), F.col("_s"), F.col(avg_name)),
    )


def market_volatility(bars: DataFrame, rows: int = 30) -> DataFrame:
    """Trailing mean and sample deviation of the close for every bar."""
    stats = rolling_close_stats(bars.select(SYMBOL, DATE, CLOSE), rows)
    return stats.select(SYMBOL, DATE, CLOSE, "stddev_30d", "avg_30d")
