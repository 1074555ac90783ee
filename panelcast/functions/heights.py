"""Height text to inches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.numeric import decimal_number

_FEET_INCHES = r"^\s*(\d+)\s*-\s*(\d+)\s*$"


def height_inches(text: Column) -> Column:
    """Convert a height such as ``6-3`` to inches (75).

    Exactly two integers around one hyphen, with optional white space, read as
    feet and inches; anything else is read as a plain decimal number after
    trimming ('75', '74.5', '-5'), or null when it is not one ('6-3.5', 6'3").
    """
    is_feet_inches = text.rlike(_FEET_INCHES)
    feet = F.regexp_extract(text, _FEET_INCHES, 1).try_cast("double")
    inches = F.regexp_extract(text, _FEET_INCHES, 2).try_cast("double")
    return F.when(is_feet_inches, feet * 12 + inches).otherwise(
        decimal_number(text)
    )
