"""The exception report on prices adjusted for suspected stock splits.

A split changes the price at one stroke but not the value of a holding. The raw
report takes that jump for volatility. Here the closes before a split are
brought to the scale after it first.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.risk import violation_flag
from tidemark.operators.window import CLOSE, DATE, SYMBOL, frame, rolling_close_stats
from tidemark.plans.report import DEFAULT_MAX_VOLATILITY, DEFAULT_MIN_SCORE, DEFAULT_ROWS, join_report

# How many new shares an old one becomes, or the other way round in a reverse split.
SPLITS = (2, 3, 4, 5, 10, 20)
PRIMES = (2, 3, 5)
TOLERANCE_PERCENT = 5


def _times(ratio: int, prime: int) -> int:
    """How often ``prime`` divides ``ratio``."""
    return 0 if ratio % prime else 1 + _times(ratio // prime, prime)


def _power_of(prime: int, before: Column) -> Column:
    """The power of ``prime`` that a split on this bar scales earlier closes by; 0 without a split."""
    low, high = F.least(CLOSE, before), F.greatest(CLOSE, before)
    sign = F.when(F.col(CLOSE) < before, -1).otherwise(1)
    powers = [
        F.when((F.col(CLOSE) > 0) & (high * 100 >= low * (k * (100 - TOLERANCE_PERCENT)))
               & (high * 100 <= low * (k * (100 + TOLERANCE_PERCENT))), sign * _times(k, prime))
        for k in SPLITS]
    return F.coalesce(*powers, F.lit(0))


def with_split_factor(bars: DataFrame) -> DataFrame:
    """``bars`` with ``split_factor``, the product of the ratios of all later splits of the symbol.

    A bar is a suspected split if its close is about a whole ratio away from the
    last positive close before it. Ratios are added up as powers of primes, so
    equal factors are equal to the last bit. One sort a symbol serves both
    windows.
    """
    by_date = Window.partitionBy(SYMBOL).orderBy(DATE)
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bars.withColumn("_before", F.last(F.when(F.col(CLOSE) > 0, F.col(CLOSE)), ignorenulls=True).over(earlier))
    out = out.withColumns({f"_p{p}": F.when(F.col("_before").isNull(), 0).otherwise(_power_of(p, F.col("_before"))) for p in PRIMES})
    later = {p: F.sum(f"_p{p}").over(Window.partitionBy(SYMBOL)) - F.sum(f"_p{p}").over(upto) for p in PRIMES}
    out = out.withColumns({f"_p{p}": power for p, power in later.items()})
    up = reduce(mul, (F.pow(F.lit(float(p)), F.greatest(F.col(f"_p{p}"), F.lit(0))) for p in PRIMES))
    down = reduce(mul, (F.pow(F.lit(float(p)), F.greatest(-F.col(f"_p{p}"), F.lit(0))) for p in PRIMES))
    return out.withColumn("split_factor", up / down).drop("_before", *(f"_p{p}" for p in PRIMES))


def split_adjusted_report(bars: DataFrame, assets: DataFrame, audits: DataFrame, rows: int = DEFAULT_ROWS,
                          max_volatility=DEFAULT_MAX_VOLATILITY, min_score=DEFAULT_MIN_SCORE) -> DataFrame:
    """One row for each row of the exception report, with volatility and flag from adjusted closes.

    Scaling a whole frame changes no volatility, so frames without a split keep
    the raw values and the exact threshold test. ``raw_violation`` is the flag of
    the exception report.
    """
    adjusted = with_split_factor(bars.select(SYMBOL, DATE, CLOSE)).withColumn(
        "adjusted_close", F.col(CLOSE).cast("double") * F.col("split_factor"))
    w = frame(rows)
    mean = F.avg("adjusted_close").over(w)
    stats = rolling_close_stats(adjusted, rows).withColumns({
        "_split": F.min("split_factor").over(w) != F.max("split_factor").over(w),
        "_adjusted": F.when(mean == 0, 0.0).otherwise(F.stddev_samp("adjusted_close").over(w) / mean * 100),
    })
    report = join_report(stats, assets, audits, max_volatility, min_score,
                         extra=("split_factor", "adjusted_close", "_split", "_adjusted"))
    volatile = F.when(F.col("_split"), F.col("_adjusted") > float(max_volatility)).otherwise(F.col("volatile"))
    return report.select(
        SYMBOL, "company_name", DATE, CLOSE, "split_factor", "adjusted_close",
        F.when(F.col("_split"), F.col("_adjusted")).otherwise(F.col("volatility_percentage")).alias("volatility_percentage"),
        "internal_score", violation_flag(volatile, F.col("internal_score"), min_score).alias("is_compliance_violation"),
        F.col("is_compliance_violation").alias("raw_violation"),
    )
