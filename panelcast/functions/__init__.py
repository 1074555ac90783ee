"""Column expressions: pure ``Column -> Column`` building blocks, all JVM-side."""

from panelcast.functions.dates import age_at_period, strict_date
from panelcast.functions.heights import height_inches
from panelcast.functions.ids import whole_number_text
from panelcast.functions.names import name_key
from panelcast.functions.numeric import (
    nan_to_null,
    pearson,
    round_half_even,
)

__all__ = [
    "age_at_period", "strict_date", "height_inches", "whole_number_text", "name_key",
    "nan_to_null", "pearson", "round_half_even",
]
