"""Volatility and compliance-flag expressions.

Volatility is the coefficient of variation of the close over a trailing frame
of rows: ``stddev / mean * 100``, and 0 when the mean is 0. The threshold test
is decided exactly on the decimal closes, not on doubles: with the closes as
integer ticks ``u = close * 10^4`` and, over the frame, ``n = count(u)``,
``S = sum(u)``, ``Q = sum(u*u)``, a volatility above ``T = a/b`` (with mean
> 0) is equivalent to ``10^4 * b^2 * n * (n*Q - S^2) > a^2 * (n - 1) * S^2``.
Everything stays in integer ``DECIMAL(38,0)`` arithmetic, which holds the
products for frames up to several hundred rows of ``DECIMAL(12,4)`` closes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_UNIT = 10_000
TICKS = "decimal(12,0)"
WIDE = "decimal(38,0)"


def close_ticks(price: Column) -> Column:
    """A ``DECIMAL(12,4)`` price as an exact integer number of 1/10^4 ticks."""
    return (price * F.lit(TICKS_PER_UNIT)).cast(TICKS)


def as_fraction(value) -> tuple[int, int]:
    """An exact ``(numerator, denominator)`` for a decimal threshold."""
    return Decimal(str(value)).as_integer_ratio()


def volatility_percentage(stddev: Column, tick_sum: Column, mean: Column) -> Column:
    """0 when the mean is 0, else ``stddev / mean * 100`` (NULL if either is NULL)."""
    return F.when(tick_sum == 0, F.lit(0.0)).otherwise(stddev / mean * F.lit(100.0))


def volatility_exceeds(n: Column, tick_sum: Column, tick_sq_sum: Column, threshold) -> Column:
    """Exact ``volatility_percentage > threshold``; never NULL.

    ``n``, ``tick_sum`` and ``tick_sq_sum`` are the count, sum and sum of
    squares of the frame's non-NULL closes in ticks.
    """
    a, b = as_fraction(threshold)
    t_negative = F.lit(a < 0)
    nd = n.cast(WIDE)
    s = tick_sum.cast(WIDE)
    q = tick_sq_sum.cast(WIDE)
    spread = F.lit(TICKS_PER_UNIT * b * b).cast(WIDE) * nd * (nd * q - s * s)
    bound = F.lit(a * a).cast(WIDE) * (nd - F.lit(1)).cast(WIDE) * (s * s)
    test = (
        F.when(n.isNull() | (n == 0), F.lit(False))
        .when(s == 0, t_negative)
        .when(n < 2, F.lit(False))
        .when(s > 0, t_negative | (spread > bound))
        .otherwise(t_negative & (spread < bound))
    )
    return F.coalesce(test, F.lit(False))


def violation_flag(volatile: Column, score: Column, min_score) -> Column:
    """1 when volatile and ``score < min_score`` (both strict), else 0; never NULL."""
    hit = volatile & (score < F.lit(Decimal(str(min_score))))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")
