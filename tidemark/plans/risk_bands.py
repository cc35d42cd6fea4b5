"""Volatility bands for any period, from one stored summary a trading date.

A summary holds exact counts and two sketches, of the day's symbols and of its
volatilities. Sketches of many days merge into that of the whole period, so a
dashboard's question about a year reads some 250 small rows, and a new day adds
one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.window import DATE, SYMBOL

# 2^15 registers: a standard error of 0.5 % in the number of symbols.
SYMBOL_SKETCH = 15
# Ranks of the quantiles are then off by well under 1 %.
VOLATILITY_SKETCH = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
PERIODS = ("month", "quarter", "year")


def daily_summaries(report: DataFrame) -> DataFrame:
    """One row for each trading date of ``report`` with a volatility: counts and sketches."""
    return report.where(F.col("volatility_percentage").isNotNull() & F.col(DATE).isNotNull()).groupBy(DATE).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_compliance_violation") == 1, 1)).alias("violations"),
        F.hll_sketch_agg(SYMBOL, SYMBOL_SKETCH).alias("symbols"),
        F.kll_sketch_agg_double("volatility_percentage", VOLATILITY_SKETCH).alias("volatilities"),
    )


def calendar_periods(summaries: DataFrame) -> DataFrame:
    """``(from_date, to_date)`` of every calendar month, quarter and year that holds a summary."""
    starts = F.array(*(F.struct(F.trunc(DATE, period).alias("from_date"), F.lit(months).alias("months"))
                       for period, months in zip(PERIODS, (1, 3, 12))))
    return summaries.select(F.inline(starts)).distinct().select(
        "from_date", F.date_sub(F.add_months("from_date", F.col("months")), 1).alias("to_date"))


def risk_bands(summaries: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Counts and volatility quantiles of each range that holds a summary, both ends included.

    Without ``ranges``, every calendar month, quarter and year is one. A range is
    turned into its days first, so that an equality join finds its summaries.
    """
    periods = calendar_periods(summaries) if ranges is None else summaries.sparkSession.createDataFrame(
        list(ranges), "from_date date, to_date date").where("from_date <= to_date").distinct()
    days = periods.withColumn(DATE, F.explode(F.sequence("from_date", "to_date")))
    merged = days.join(summaries, DATE).groupBy("from_date", "to_date").agg(
        F.sum("n").alias("n"), F.sum("violations").alias("violations"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"),
        F.kll_merge_agg_double("volatilities", VOLATILITY_SKETCH).alias("_v"))
    return merged.select(
        "from_date", "to_date", "n", "violations", "approx_symbols",
        *(F.kll_sketch_get_quantile_double("_v", F.lit(q)).alias(name) for name, q in QUANTILES.items()))
