"""ESG scoring expressions.

A score is a base score plus an adjustment, clamped to 0..100 and rounded
half up to two places; the environmental and social pillars add their own
uplift and cap at 100; the governance pillar equals the score. All arithmetic
stays in exact decimals. ``least``/``greatest`` skip NULLs in Spark, so each
expression guards NULL inputs explicitly: a NULL input gives a NULL score,
never the best tier.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import SCORE, TIER_1, TIER_2, TIER_3

DEFAULT_BASE_SCORE = Decimal("75.00")
SCORE_FLOOR = Decimal("0")
SCORE_CEILING = Decimal("100")
TIER_1_MIN = Decimal("80")
TIER_2_MIN = Decimal("50")


def effective_base(base_score: Column, default: Decimal = DEFAULT_BASE_SCORE) -> Column:
    """The symbol's base score, or the default when it has none."""
    return F.coalesce(base_score, F.lit(default).cast(SCORE))


def bounded_score(base: Column, adjustment: Column) -> Column:
    """``base + adjustment`` clamped to 0..100 and rounded half up to 2 places."""
    raw = base + adjustment
    clamped = (
        F.when(raw.isNull(), F.lit(None))
        .when(raw < F.lit(SCORE_FLOOR), F.lit(SCORE_FLOOR))
        .when(raw > F.lit(SCORE_CEILING), F.lit(SCORE_CEILING))
        .otherwise(raw)
    )
    return F.round(clamped, 2).cast(SCORE)


def pillar_score(score: Column, uplift: Column) -> Column:
    """``min(100, score + uplift)`` rounded half up to 2 places; NULL stays NULL."""
    raw = score + uplift
    capped = F.when(raw > F.lit(SCORE_CEILING), F.lit(SCORE_CEILING)).otherwise(raw)
    return F.round(capped, 2).cast(SCORE)


def risk_tier(score: Column) -> Column:
    """Tier label implied by a score; NULL for a NULL score."""
    return (
        F.when(score >= F.lit(TIER_1_MIN), F.lit(TIER_1))
        .when(score >= F.lit(TIER_2_MIN), F.lit(TIER_2))
        .when(score.isNotNull(), F.lit(TIER_3))
    )
