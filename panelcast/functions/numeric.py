"""Numeric helpers that behave the same under ANSI and legacy settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """NaN becomes SQL null; Spark otherwise treats NaN as a value (NaN >= 4 is true)."""
    return F.nanvl(value, F.lit(None).cast("double"))


def decimal_number(text: Column) -> Column:
    """Text such as ``74.5``, ``-5`` or ``1e3`` as a number; null for all else, also ``NaN``, ``Infinity`` and ``5d``."""
    text = F.trim(text)
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even, scale back (what pandas does, unlike Spark's half-up round)."""
    scale = float(10 ** decimals)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null, as an aggregate.

    Null with fewer than two pairs or zero variance on either side (never an error).
    """
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
