"""Column expressions shared by every job. All of them stay inside the JVM."""

from cartlytics.functions.features import (
    day_name,
    first_order_flag,
    local_weekday_label,
    order_type_label,
    reordered_flag,
    time_category,
)
from cartlytics.functions.rounding import rate_pct, round_half_even
from cartlytics.functions.text import STRIP_CHARS, is_blank_after_strip, strip

__all__ = [
    "STRIP_CHARS",
    "day_name",
    "first_order_flag",
    "is_blank_after_strip",
    "local_weekday_label",
    "order_type_label",
    "rate_pct",
    "reordered_flag",
    "round_half_even",
    "strip",
    "time_category",
]
