"""Order-to-line join without materialising pairs.

Several dashboard questions are defined over the inner join of the orders
table with its lines on ``order_id``, where repeated rows on either side
multiply the pairs. Joining raw rows would be quadratic on a hot id: missing
ids are stored as order 0 and twice-staged orders repeat, so one key can hold
a large share of both tables.

Each side is therefore first reduced to one row per ``order_id`` (and per the
attributes the question groups by) with row counts and sums. Partial
aggregation does most of that reduction before the shuffle. The join then
matches at most a handful of rows per id, and every pair statistic follows
from the counts: the number of pairs of an order is ``n_order_rows *
n_line_rows``, and a line sum over pairs is ``n_order_rows * line_sum``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlytics.operators.merged_rows import row_count


def order_rows_by(orders: DataFrame, *attributes: str | Column) -> DataFrame:
    """One row per (order_id, attributes) with ``n_order_rows``."""
    return orders.groupBy("order_id", *attributes).agg(row_count(orders).alias("n_order_rows"))


def line_rows_by(lines: DataFrame, *attributes: str | Column, sums: dict[str, Column] | None = None) -> DataFrame:
    """One row per (order_id, attributes) with ``n_line_rows`` and named line sums."""
    extra = [expr.alias(name) for name, expr in (sums or {}).items()]
    return lines.groupBy("order_id", *attributes).agg(row_count(lines).alias("n_line_rows"), *extra)


def join_counts(order_side: DataFrame, line_side: DataFrame, how: str = "inner") -> DataFrame:
    """Join the two reduced sides on ``order_id`` and add ``n_pairs``."""
    joined = order_side.join(line_side, "order_id", how)
    return joined.withColumn("n_pairs", F.col("n_order_rows") * F.col("n_line_rows"))
