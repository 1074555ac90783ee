"""Identifier normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number_text(value: Column) -> Column:
    """Render an id stored as a float (12345.0) as whole-number text ('12345').

    Works for numeric and text input; NaN, null and non-numbers give null.
    """
    as_double = value.try_cast("double")
    finite = as_double.isNotNull() & ~F.isnan(as_double)
    return F.when(finite, as_double.try_cast("long").cast("string"))
