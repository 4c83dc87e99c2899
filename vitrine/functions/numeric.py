"""Numeric column helpers: rounding, safe division and locale numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int = 0) -> Column:
    """Round half away from zero to ``digits`` decimals.

    Spark's ``round`` uses HALF_UP on the decimal form of the value, which is
    rounding half away from zero for both signs.  All reports use this one
    helper so the rule is stated once.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, digits)


def pct(num: Column, den: Column, digits: int = 1) -> Column:
    """``num / den * 100`` rounded half away from zero; null when ``den`` is 0 or null."""
    return round_half_away(F.try_divide(num * F.lit(100.0), den.cast("double")), digits)


def growth_pct(cur: Column, prev: Column, digits: int = 2) -> Column:
    """Percent change with a signed denominator; null if the base is null or 0."""
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        round_half_away((cur - prev) / prev.cast("double") * 100.0, digits))


def nan_to_null(col: Column | str) -> Column:
    """NaN compares above every number in Spark; treat it as missing instead."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
