"""Derived order and line features, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names by order_dow, 0 through 6; the week starts on Saturday.
DAY_NAMES = ["Saturday", "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]

# Indonesian day labels by order_dow, 0 through 6, for the local weekday report;
# this labelling starts on Sunday (Minggu).
LOCAL_DAY_LABELS = ["Minggu", "Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu"]

UNKNOWN = "unknown"


def _label_by_index(index: Column, labels: list[str]) -> Column:
    """Label for an integer index in [0, len(labels)); null outside it."""
    in_range = index.isNotNull() & (index >= 0) & (index < len(labels))
    return F.when(in_range, F.get(F.array(*[F.lit(x) for x in labels]), index.cast("int")))


def day_name(dow: Column) -> Column:
    """Saturday .. Friday for 0 .. 6, ``unknown`` for anything else."""
    return F.coalesce(_label_by_index(dow, DAY_NAMES), F.lit(UNKNOWN))


def local_weekday_label(dow: Column) -> Column:
    """Minggu .. Sabtu for 0 .. 6, null for anything else."""
    return _label_by_index(dow, LOCAL_DAY_LABELS)


def time_category(hour: Column) -> Column:
    """morning [5,12), afternoon [12,17), evening [17,21), night otherwise."""
    return (
        F.when((hour >= 5) & (hour < 12), F.lit("morning"))
        .when((hour >= 12) & (hour < 17), F.lit("afternoon"))
        .when((hour >= 17) & (hour < 21), F.lit("evening"))
        .otherwise(F.lit("night"))
    )


def first_order_flag(gap_days: Column) -> Column:
    """1 when the (imputed) gap is exactly 0, so a same-day repeat counts as first."""
    return F.when(gap_days == 0, F.lit(1)).otherwise(F.lit(0)).cast("smallint")


def reordered_flag(reordered: Column) -> Column:
    """1 only when ``reordered`` is exactly 1; a stored 2 gives 0."""
    return F.when(reordered == 1, F.lit(1)).otherwise(F.lit(0)).cast("smallint")


def order_type_label(is_first_order: Column) -> Column:
    """``First Order`` for flag 1, ``Repeat Order`` for anything else."""
    return F.when(is_first_order == 1, F.lit("First Order")).otherwise(F.lit("Repeat Order"))
