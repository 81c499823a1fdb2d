"""Numeric helpers shared by the operators."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact(value) -> Column:
    """A decimal literal built from the value's text, never from binary floating point."""
    return F.lit(Decimal(str(value)))


def price_decimal(col: Column, precision: int = 8, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` places and store as ``decimal(precision, scale)``.

    Values that do not fit become NULL instead of failing the job.
    """
    return F.round(col, scale).try_cast(f"decimal({precision},{scale})")


def fits_price(col: Column, precision: int = 8, scale: int = 2) -> Column:
    """True when ``col`` rounded to ``scale`` places fits ``decimal(precision, scale)``."""
    limit = 10.0 ** (precision - scale)
    return F.abs(F.round(col, scale)) < F.lit(limit)


def pct_change(new: Column, old: Column) -> Column:
    """``(new / old - 1) * 100``; NULL when ``old`` is 0 or either side is NULL."""
    return (F.try_divide(new, old) - 1.0) * 100.0


def ols_slope_weights(k: int) -> list[float]:
    """Least-squares slope weights for ``k`` equally spaced points, oldest first.

    ``slope = sum(w[i] * y[i])`` with ``w[i] = (i - mean) / sum((j - mean)^2)``.
    """
    if k < 2:
        raise ValueError("a slope needs at least two points")
    mean = (k - 1) / 2.0
    denom = sum((j - mean) ** 2 for j in range(k))
    return [(i - mean) / denom for i in range(k)]
