"""Scoring of assessments and analytics over the stored audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scoring import bounded_score, effective_base, pillar_score, risk_tier

SYMBOL = "trading_symbol"
AUDIT_DATE = "audit_date"
KEY = [SYMBOL, AUDIT_DATE]


def _with_base(assessments: DataFrame, baselines: DataFrame) -> DataFrame:
    return assessments.join(baselines.select(SYMBOL, "base_score"), SYMBOL, "left").withColumn(
        "base", effective_base(F.col("base_score"))
    )


def score_assessments(assessments: DataFrame, baselines: DataFrame) -> DataFrame:
    """One scored, tiered audit per (symbol, audit date), from its latest assessment.

    The latest assessment is chosen with ``max_by`` over ``assessed_at`` in a
    hash aggregate, so repeated assessments of a hot symbol-day collapse in
    the map-side partial aggregation before the shuffle.
    """
    latest = assessments.groupBy(*KEY).agg(
        F.max_by(
            F.struct("adjustment", "environmental_uplift", "social_uplift"), F.col("assessed_at")
        ).alias("_a")
    ).select(*KEY, "_a.*")
    based = _with_base(latest, baselines)
    score = bounded_score(F.col("base"), F.col("adjustment"))
    scored = based.withColumn("internal_score", score)
    return scored.select(
        *KEY,
        "internal_score",
        pillar_score(F.col("internal_score"), F.col("environmental_uplift")).alias("environmental_score"),
        pillar_score(F.col("internal_score"), F.col("social_uplift")).alias("social_score"),
        F.col("internal_score").alias("governance_score"),
        risk_tier(F.col("internal_score")).alias("operational_risk_tier"),
    )


def reassessed_audits(assessments: DataFrame, baselines: DataFrame) -> DataFrame:
    """Symbol-days assessed more than once, with the first and last score."""
    folded = assessments.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("assessments"),
        F.min("assessed_at").alias("first_assessed_at"),
        F.max("assessed_at").alias("last_assessed_at"),
        F.min_by("adjustment", "assessed_at").alias("_first_adj"),
        F.max_by("adjustment", "assessed_at").alias("_last_adj"),
    ).where(F.col("assessments") > 1)
    based = _with_base(folded, baselines)
    first = bounded_score(F.col("base"), F.col("_first_adj"))
    last = bounded_score(F.col("base"), F.col("_last_adj"))
    out = based.select(
        *KEY, "assessments", "first_assessed_at", "last_assessed_at",
        first.alias("first_score"), last.alias("last_score"),
    )
    return out.withColumn(
        "tier_changed",
        ~risk_tier(F.col("first_score")).eqNullSafe(risk_tier(F.col("last_score"))),
    )


def baseline_coverage(watch_lists: DataFrame, baselines: DataFrame) -> DataFrame:
    """Every watched symbol's effective base score and whether it defaulted."""
    watched = watch_lists.groupBy(SYMBOL).agg(F.count_distinct("run_id").alias("runs"))
    joined = watched.join(baselines.select(SYMBOL, "base_score"), SYMBOL, "left")
    return joined.select(
        SYMBOL,
        effective_base(F.col("base_score")).alias("effective_base"),
        F.col("base_score").isNull().alias("defaulted"),
        "runs",
    )


def tier_distribution(audits: DataFrame) -> DataFrame:
    """Per audit date and tier: audits, score range and mean."""
    return audits.groupBy(AUDIT_DATE, "operational_risk_tier").agg(
        F.count(F.lit(1)).alias("audits"),
        F.min("internal_score").alias("min_score"),
        F.max("internal_score").alias("max_score"),
        F.avg(F.col("internal_score").cast("double")).alias("avg_score"),
    )


def tier_changes(audits: DataFrame) -> DataFrame:
    """Each audit whose tier differs from the symbol's previous tiered audit."""
    tiered = audits.where(F.col("operational_risk_tier").isNotNull())
    w = Window.partitionBy(SYMBOL).orderBy(AUDIT_DATE)
    prev = tiered.select(
        SYMBOL,
        AUDIT_DATE,
        F.lag(AUDIT_DATE).over(w).alias("previous_audit_date"),
        F.lag("operational_risk_tier").over(w).alias("previous_tier"),
        F.col("operational_risk_tier").alias("tier"),
        F.lag("internal_score").over(w).alias("previous_score"),
        F.col("internal_score").alias("score"),
    )
    return prev.where(
        F.col("previous_audit_date").isNotNull() & (F.col("previous_tier") != F.col("tier"))
    )


def latest_audit_per_symbol(audits: DataFrame, assets: DataFrame) -> DataFrame:
    """Each symbol's most recent audit with a score, with its company name."""
    cols = ["audit_date", "internal_score", "environmental_score", "social_score",
            "governance_score", "operational_risk_tier"]
    latest = (
        audits.where(F.col("internal_score").isNotNull())
        .groupBy(SYMBOL)
        .agg(F.max_by(F.struct(*cols), F.col(AUDIT_DATE)).alias("_a"))
        .select(SYMBOL, "_a.*")
    )
    named = latest.join(assets.select(SYMBOL, "company_name"), SYMBOL, "left")
    return named.select(SYMBOL, "company_name", *cols)


def pillar_divergence(audits: DataFrame) -> DataFrame:
    """Audits whose governance pillar or tier no longer agrees with the score."""
    internal = F.col("internal_score")
    governance = F.col("governance_score")
    divergent = internal.isNotNull() & governance.isNotNull() & (internal != governance)
    implied = risk_tier(internal)
    mismatch = internal.isNotNull() & ~F.col("operational_risk_tier").eqNullSafe(implied)
    out = audits.select(
        SYMBOL, AUDIT_DATE, "internal_score", "governance_score",
        (governance - internal).cast("decimal(6,2)").alias("difference"),
        divergent.alias("governance_divergent"),
        mismatch.alias("tier_mismatch"),
    )
    return out.where(F.col("governance_divergent") | F.col("tier_mismatch"))


def audits_without_bar(bars: DataFrame, audits: DataFrame) -> DataFrame:
    """Audits with no bar of the same symbol on exactly that date."""
    bar_keys = bars.select(SYMBOL, F.col("trading_date").alias(AUDIT_DATE))
    missing = audits.join(bar_keys, KEY, "left_anti")
    return missing.select(
        SYMBOL, AUDIT_DATE,
        ((F.dayofweek(AUDIT_DATE) + 5) % 7 + 1).cast("int").alias("iso_weekday"),
        "internal_score", "operational_risk_tier",
    )


def audit_coverage(bars: DataFrame, audits: DataFrame) -> DataFrame:
    """Per symbol with bars: bars, audited bars, scored bars, last dates."""
    side = audits.select(
        SYMBOL, F.col(AUDIT_DATE).alias("trading_date"), F.lit(True).alias("_audited"),
        F.col("internal_score").isNotNull().alias("_scored"),
    )
    joined = bars.select(SYMBOL, "trading_date").join(side, [SYMBOL, "trading_date"], "left")
    return joined.groupBy(SYMBOL).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("_audited"), 1)).alias("audited_bars"),
        F.count(F.when(F.col("_scored"), 1)).alias("scored_bars"),
        F.max("trading_date").alias("last_bar_date"),
        F.max(F.when(F.col("_audited"), F.col("trading_date"))).alias("last_audited_date"),
    )

