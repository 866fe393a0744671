"""Rounding used by every rate and mean on the dashboard.

Values are scaled by 10**digits, rounded to the nearest integer with halves to
even, and scaled back, all in double. ``rint`` is the IEEE round-half-even
primitive, so 22.25 at one digit gives 22.2 and 0.125 at two digits gives 0.12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double column to ``digits`` decimals, halves to even."""
    scale = float(10**digits)
    return F.rint(value.cast("double") * F.lit(scale)) / F.lit(scale)


def rate_pct(numerator: Column, denominator: Column, digits: int) -> Column:
    """``numerator * 100 / denominator`` rounded to ``digits``; null when the denominator is 0."""
    ratio = numerator.cast("double") * F.lit(100.0) / F.when(denominator != 0, denominator.cast("double"))
    return round_half_even(ratio, digits)


def ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """True division rounded to ``digits``; null when the denominator is 0."""
    value = numerator.cast("double") / F.when(denominator != 0, denominator.cast("double"))
    return round_half_even(value, digits)
