"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast import defaults as D


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c, low: float = D.CLIP_LOW, high: float = D.CLIP_HIGH) -> Column:
    """Clamp to [low, high]; null stays null (``least``/``greatest`` would not)."""
    c = _col(c)
    return (F.when(c < F.lit(low), F.lit(float(low)))
            .when(c > F.lit(high), F.lit(float(high)))
            .otherwise(c.cast("double")))


def finite_or_zero(c) -> Column:
    """Null, NaN and positive or negative infinity become 0."""
    c = _col(c)
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c.cast("double"))


def ratio_or_zero(numerator, denominator) -> Column:
    """``numerator / denominator`` with a zero or null divisor giving 0."""
    return F.coalesce(F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")),
                      F.lit(0.0))
