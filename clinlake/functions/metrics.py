"""Report arithmetic: percentages and the weighted operational risk score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 × n ÷ d`` in double precision, unrounded; null when d is null or 0."""
    return F.try_divide(F.lit(100.0) * _col(numerator).cast("double"), _col(denominator).cast("double"))


def pct(numerator: Column | str, denominator: Column | str, digits: int = 1) -> Column:
    """Percentage rounded to ``digits`` decimals, halves away from zero.

    Null when the denominator is null or zero, so an empty site or study
    shows no rate rather than an error or a misleading zero.
    """
    return F.round(ratio_pct(numerator, denominator), digits)


def pct_half_even(numerator: Column | str, denominator: Column | str, digits: int = 1) -> Column:
    """Percentage rounded to ``digits`` decimals with halves to even."""
    return F.bround(ratio_pct(numerator, denominator), digits)


def zero_if_null(c: Column | str) -> Column:
    """Fill a missing count (from an outer join) with 0."""
    return F.coalesce(_col(c), F.lit(0))


def risk_score(
    overdue_rate: Column,
    screen_failure_rate: Column,
    deviation_rate: Column,
    weights: tuple[float, float, float] = (0.5, 0.3, 0.2),
    digits: int = 1,
) -> Column:
    """Weighted sum of three unrounded rates, each 0 when undefined, then rounded.

    The terms are added in the order given so that floating-point sums are
    reproducible; the score has no cap.
    """
    wa, wb, wc = weights
    total = (
        F.lit(float(wa)) * F.coalesce(overdue_rate, F.lit(0.0))
        + F.lit(float(wb)) * F.coalesce(screen_failure_rate, F.lit(0.0))
        + F.lit(float(wc)) * F.coalesce(deviation_rate, F.lit(0.0))
    )
    return F.round(total, digits)
