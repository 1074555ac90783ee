"""Date parsing and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.numeric import round_half_even
from panelcast.spec import AGE_ANCHOR_DAY, AGE_ANCHOR_MONTH, DAYS_PER_YEAR


def strict_date(text: Column) -> Column:
    """Parse text in exact ``YYYY-MM-DD`` form; anything else, or an impossible date, gives null."""
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def age_at_period(birth_date: Column, period: Column, decimals: int = 1) -> Column:
    """Age in years at 1 September of ``period``: days / 365.25, rounded half to even."""
    anchor = F.make_date(period, F.lit(AGE_ANCHOR_MONTH), F.lit(AGE_ANCHOR_DAY))
    days = F.datediff(anchor, strict_date(birth_date))
    return round_half_even(days / F.lit(DAYS_PER_YEAR), decimals)
