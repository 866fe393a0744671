"""Equal rows merged into one that knows how often it was stored.

A question that needs only some columns of a table gets the same answer from the
distinct values of those columns, as long as every count, sum and mean weighs them
by ``times_stored``. The functions here do that for merged rows and count plain
rows once, so one definition of a question serves both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMES_STORED = "times_stored"


def row_count(rows: DataFrame) -> Column:
    """Aggregate: how many stored rows ``rows`` stands for."""
    return F.sum(TIMES_STORED) if TIMES_STORED in rows.columns else F.count(F.lit(1))


def row_sum(rows: DataFrame, column: str) -> Column:
    """Aggregate: the sum of an integer column over the stored rows."""
    return F.sum(F.col(column) * F.col(TIMES_STORED)) if TIMES_STORED in rows.columns else F.sum(column)


def row_mean(rows: DataFrame, column: str) -> Column:
    """Aggregate: the mean of an integer column over the stored rows, nulls left out."""
    if TIMES_STORED not in rows.columns:
        return F.avg(column)
    return row_sum(rows, column).cast("double") / F.sum(F.when(F.col(column).isNotNull(), F.col(TIMES_STORED)))


def merge_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """The distinct values of ``columns`` with ``times_stored``; merged rows can be merged further."""
    return rows.groupBy(*columns).agg(row_count(rows).alias(TIMES_STORED))
