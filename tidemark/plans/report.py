"""The exception report and the analytics built on it.

The report holds every stored bar whose symbol is in the asset dimension,
with its company, the trailing 30-row volatility of the close, the same-day
audit's score and tier (exact date match, not as-of) and a 0/1 flag for days
that are both volatile (above 15%) and poorly rated (score under 50).

Plan shape: ``scan(bars) -> exchange(symbol) -> sort -> window`` then an inner
join to the dimension and a left join to the audits. Adaptive execution
broadcasts whichever side measures under the broadcast threshold at runtime;
otherwise both joins stay sort-merge joins and skewed partitions are split.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.risk import violation_flag, volatility_exceeds
from tidemark.operators.window import CLOSE, DATE, SYMBOL, rolling_close_stats
from tidemark.schemas import REPORT_COLUMNS

DEFAULT_ROWS = 30
DEFAULT_MAX_VOLATILITY = Decimal("15")
DEFAULT_MIN_SCORE = Decimal("50")


def _audit_side(audits: DataFrame) -> DataFrame:
    return audits.select(
        SYMBOL,
        F.col("audit_date").alias(DATE),
        "internal_score",
        "operational_risk_tier",
    )


def join_report(
    stats: DataFrame,
    assets: DataFrame,
    audits: DataFrame,
    max_volatility=DEFAULT_MAX_VOLATILITY,
    min_score=DEFAULT_MIN_SCORE,
    stddev_name: str = "stddev_30d",
    avg_name: str = "avg_30d",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Join windowed close statistics to names and same-day audits and flag them.

    ``stats`` comes from ``rolling_close_stats``. Adds the boolean
    ``volatile`` (exact threshold test) next to the report columns, and
    carries the ``extra`` columns of ``stats`` through.
    """
    stats = stats.withColumn(
        "volatile", volatility_exceeds(F.col("_n"), F.col("_s"), F.col("_q"), max_volatility)
    )
    names = assets.select(SYMBOL, "company_name")
    joined = stats.join(names, SYMBOL, "inner").join(_audit_side(audits), [SYMBOL, DATE], "left")
    return joined.select(
        SYMBOL,
        "company_name",
        DATE,
        CLOSE,
        stddev_name,
        avg_name,
        "volatility_percentage",
        "internal_score",
        "operational_risk_tier",
        violation_flag(F.col("volatile"), F.col("internal_score"), min_score).alias(
            "is_compliance_violation"
        ),
        "volatile",
        *extra,
    )


def report_with_volatile(
    bars: DataFrame,
    assets: DataFrame,
    audits: DataFrame,
    rows: int = DEFAULT_ROWS,
    max_volatility=DEFAULT_MAX_VOLATILITY,
    min_score=DEFAULT_MIN_SCORE,
    stddev_name: str = "stddev_30d",
    avg_name: str = "avg_30d",
    keep: "callable | None" = None,
) -> DataFrame:
    """The report plus a boolean ``volatile`` column (exact threshold test).

    ``keep`` optionally filters the windowed bars (by date, say) before the
    joins; it must not be applied before the window.
    """
    stats = rolling_close_stats(bars.select(SYMBOL, DATE, CLOSE), rows, stddev_name, avg_name)
    if keep is not None:
        stats = keep(stats)
    return join_report(stats, assets, audits, max_volatility, min_score, stddev_name, avg_name)


def exception_report(bars: DataFrame, assets: DataFrame, audits: DataFrame) -> DataFrame:
    """The flagship report: every bar of a known symbol, flagged 0/1."""
    return report_with_volatile(bars, assets, audits).select(*REPORT_COLUMNS)


def exception_report_custom(
    bars: DataFrame,
    assets: DataFrame,
    audits: DataFrame,
    window_rows: int = 60,
    max_volatility=Decimal("20"),
    min_score=Decimal("45"),
) -> DataFrame:
    """The report with its frame length and both thresholds as parameters."""
    out = report_with_volatile(
        bars, assets, audits, window_rows, max_volatility, min_score,
        stddev_name="stddev_window", avg_name="avg_window",
    )
    return out.drop("volatile")


def exception_report_window(
    bars: DataFrame,
    assets: DataFrame,
    audits: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    rows: int = DEFAULT_ROWS,
) -> DataFrame:
    """Report rows dated within ``[start_date, end_date]``, equal to the full report's.

    Bars after the range are pruned at the scan. From the bars before the
    range only each symbol's last ``rows - 1`` are kept (a per-symbol top-k that
    Spark plans as a partial ``WindowGroupLimit`` before the exchange), so the
    frames near the start reach back exactly as in the full report.
    """
    upto = bars.where(F.col(DATE) <= F.lit(end_date))
    inside = upto.where(F.col(DATE) >= F.lit(start_date))
    before = upto.where(F.col(DATE) < F.lit(start_date))
    latest_first = Window.partitionBy(SYMBOL).orderBy(F.col(DATE).desc())
    lead_in = (
        before.select(SYMBOL, DATE, CLOSE)
        .withColumn("_rn", F.row_number().over(latest_first))
        .where(F.col("_rn") < rows)
        .drop("_rn")
    )
    scoped = inside.select(SYMBOL, DATE, CLOSE).unionByName(lead_in)

    def in_range(df: DataFrame) -> DataFrame:
        return df.where(F.col(DATE) >= F.lit(start_date))

    return report_with_volatile(
        scoped, assets, audits.where(F.col("audit_date").between(start_date, end_date)),
        rows, keep=in_range,
    ).select(*REPORT_COLUMNS)


def compliance_violations(report: DataFrame) -> DataFrame:
    """Only the flagged rows of the report."""
    return report.where(F.col("is_compliance_violation") == 1)


def violations_by_symbol(report: DataFrame) -> DataFrame:
    """Per symbol with a violation: counts, first/last violation date, worst volatility."""
    flagged = F.col("is_compliance_violation") == 1
    agg = report.groupBy(SYMBOL).agg(
        F.first("company_name").alias("company_name"),
        F.count(F.when(flagged, 1)).alias("violation_days"),
        F.count(F.lit(1)).alias("bars"),
        F.min(F.when(flagged, F.col(DATE))).alias("first_violation_date"),
        F.max(F.when(flagged, F.col(DATE))).alias("last_violation_date"),
        F.max(F.when(flagged, F.col("volatility_percentage"))).alias("max_volatility"),
    )
    return agg.where(F.col("violation_days") > 0)


def violation_streaks(report: DataFrame) -> DataFrame:
    """Maximal runs of consecutive flagged rows per symbol (gaps-and-islands).

    ``row_number`` over all of a symbol's rows minus ``row_number`` over its
    flagged rows is constant within a run of consecutive flagged rows.
    """
    by_date = Window.partitionBy(SYMBOL).orderBy(DATE)
    ranked = report.select(
        SYMBOL, DATE, "is_compliance_violation",
        F.row_number().over(by_date).alias("_all"),
    ).where(F.col("is_compliance_violation") == 1)
    islands = ranked.withColumn(
        "_island", F.col("_all") - F.row_number().over(by_date)
    )
    return islands.groupBy(SYMBOL, "_island").agg(
        F.min(DATE).alias("start_date"),
        F.max(DATE).alias("end_date"),
        F.count(F.lit(1)).alias("bars"),
    ).drop("_island")


def monthly_violation_summary(report: DataFrame) -> DataFrame:
    """Per calendar month: report rows, audited rows, violations, symbols in violation."""
    flagged = F.col("is_compliance_violation") == 1
    return report.groupBy(F.trunc(DATE, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count("internal_score").alias("audited_bars"),
        F.count(F.when(flagged, 1)).alias("violations"),
        F.count_distinct(F.when(flagged, F.col(SYMBOL))).alias("symbols_in_violation"),
    )


def top_volatile_symbols(report: DataFrame, k: int = 10) -> DataFrame:
    """Per trading date the ``k`` most volatile symbols, ties at the cut kept.

    ``rank`` (1 + number of strictly greater values) per date with ``rank <= k``
    is planned as a partial ``WindowGroupLimit`` before the exchange on date,
    so only up to k-plus-ties rows per date and partition are shuffled.
    """
    w = Window.partitionBy(DATE).orderBy(F.col("volatility_percentage").desc())
    ranked = report.where(F.col("volatility_percentage").isNotNull()).withColumn(
        "rank", F.rank().over(w)
    )
    return ranked.where(F.col("rank") <= k).select(
        DATE, F.col("rank").cast("int").alias("rank"), SYMBOL, "company_name",
        "volatility_percentage", "is_compliance_violation",
    )


def volatility_quantiles_by_date(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th/90th/99th percentile of volatility per date.

    ``percentile_approx`` keeps a mergeable quantile sketch per date, so the
    aggregation is partial on the map side and each returned value is one of
    the date's values; with ``accuracy`` 10^4 the rank error is at most n/10^4.
    """
    vol = F.col("volatility_percentage")
    return (
        report.where(vol.isNotNull())
        .groupBy(DATE)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(vol, [0.5, 0.9, 0.99], accuracy).alias("_p"),
        )
        .select(
            DATE, "n",
            F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"),
        )
    )


def volatility_tier_matrix(report_volatile: DataFrame) -> DataFrame:
    """Monthly grid of report rows by tier and by the exact volatile test."""
    return report_volatile.groupBy(
        F.trunc(DATE, "month").alias("month"), "operational_risk_tier", "volatile"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_compliance_violation") == 1, 1)).alias("violations"),
    )


def symbol_volatility_trend(report: DataFrame) -> DataFrame:
    """Per symbol and calendar month: bars, mean and peak volatility, flagged days.

    Trends a symbol's risk beyond single days; one partial-aggregated
    ``groupBy`` over the report.
    """
    vol = F.col("volatility_percentage")
    return report.groupBy(SYMBOL, F.trunc(DATE, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.avg(vol).alias("mean_volatility"),
        F.max(vol).alias("max_volatility"),
        F.count(F.when(F.col("is_compliance_violation") == 1, 1)).alias("violation_days"),
    )


def missed_exceptions(report_volatile: DataFrame, audits: DataFrame, min_score=DEFAULT_MIN_SCORE) -> DataFrame:
    """Volatile days without a score whose symbol was last scored under ``min_score``.

    One window a symbol carries the last earlier score to each such day. Only
    the volatile, unscored report rows and the scored audits enter it.
    """
    missed = report_volatile.where(F.col("volatile") & F.col("internal_score").isNull()).select(
        SYMBOL, DATE, "company_name", "volatility_percentage", F.lit(True).alias("_missed"))
    scores = audits.where(F.col("internal_score").isNotNull()).select(
        SYMBOL, F.col("audit_date").alias(DATE), F.struct("audit_date", "internal_score").alias("_last"))
    last = F.last("_last", ignorenulls=True).over(Window.partitionBy(SYMBOL).orderBy(DATE))
    rows = missed.unionByName(scores, allowMissingColumns=True).withColumn("_last", last)
    return rows.where(F.col("_missed") & (F.col("_last.internal_score") < F.lit(min_score))).select(
        SYMBOL, DATE, "company_name", "volatility_percentage",
        F.col("_last.audit_date").alias("last_audit_date"),
        F.col("_last.internal_score").alias("last_score"),
        F.date_diff(DATE, "_last.audit_date").alias("days_since_audit"),
    )
