"""Exact decimal ratios.

Money is ``decimal(10,2)``; sums are ``decimal(20,2)``.  Ratios divide decimals
of modest precision so that Spark keeps 18 or more fractional digits before the
final half-away-from-zero rounding, which makes the rounded result exact.
A zero denominator gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(numerator, denominator, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    The numerator is a decimal with at most 2 places (money or a count); the
    denominator is a count.
    """
    num = _col(numerator).cast("decimal(20,2)")
    den = _col(denominator).cast("decimal(18,0)")
    return F.round(F.try_divide(num, den), scale)


def percent(numerator, denominator, scale: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero; null on a zero denominator."""
    num = (_col(numerator).cast("decimal(18,0)") * F.lit(100).cast("decimal(3,0)")).cast("decimal(20,0)")
    den = _col(denominator).cast("decimal(18,0)")
    return F.round(F.try_divide(num, den), scale).cast(f"decimal(10,{scale})")
