"""Publish every dashboard question of one load together.

The snapshot is one long table: one row per result row of every question,
with the question's name, the row's position in the question's order, and
the row as JSON. Writing it as one dataset makes the set appear at once (the
writer commits all files or none), so a dashboard never mixes questions from
two loads. Each question is small (bounded by weekdays, hours, departments
or a top-k), so the positions are numbered on the question results only.

The questions share their scans. Each table is reduced once to merged rows per order,
stored in buckets of the order id so that no question shuffles before it joins them, and
once to merged rows without order ids, whose number is bounded by the catalogue and
the calendar. Only questions about users or about several distinct ids read a table itself:
each is scanned three times at most.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlytics.operators.merged_rows import merge_rows
from cartlytics.plans import baskets, dashboard
from cartlytics.sinks.bucketed import store_bucketed

#: Orders without their ids: what questions that count rows group by.
ORDER_KINDS = [
    "order_dow", "order_day_name", "order_hour_of_day", "order_time_category",
    "is_first_order", "days_since_prior_order", "total_products",
]
LINES_PER_ORDER = ["order_id", "department", "is_reordered"]
LINE_KINDS = ["product_name", "department", "aisle", "add_to_cart_order", "reordered", "is_reordered"]

#: Answered from the orders table itself.
ORDERS_QUESTIONS = {
    "overview_metrics": dashboard.overview_metrics,
    "top_users": dashboard.top_users,
}
#: Answered from merged orders without ids.
ORDER_KIND_QUESTIONS = {
    "first_vs_repeat": dashboard.first_vs_repeat,
    "order_interval_buckets": dashboard.order_interval_buckets,
    "orders_per_local_weekday": dashboard.orders_per_local_weekday,
    "orders_per_hour": dashboard.orders_per_hour,
    "basket_size_histogram": dashboard.basket_size_histogram,
    "busiest_days": dashboard.busiest_days,
    "orders_per_time_category": dashboard.orders_per_time_category,
}
#: Answered from merged orders with their ids.
DISTINCT_ORDER_QUESTIONS = {
    "orders_per_day": dashboard.orders_per_day,
    "peak_hours_first_seven": dashboard.peak_hours_first_seven,
    "peak_hour_per_day": dashboard.peak_hour_per_day,
}
#: Answered from the lines table itself.
LINES_QUESTIONS = {"department_profile": dashboard.department_profile}
#: Answered from merged lines without order ids.
LINE_KIND_QUESTIONS = {
    "top_products": dashboard.top_products,
    "department_sales": dashboard.department_sales,
    "department_reorder_rate": dashboard.department_reorder_rate,
    "department_cart_position": dashboard.department_cart_position,
    "first_in_cart_products": dashboard.first_in_cart_products,
    "top_products_with_reorders": dashboard.top_products_with_reorders,
    "top_aisles": dashboard.top_aisles,
    "department_raw_reorder_rate": dashboard.department_raw_reorder_rate,
    "department_reorder_summary": dashboard.department_reorder_summary,
}
#: Answered from merged lines with their order ids.
LINES_PER_ORDER_QUESTIONS = {"top_departments": dashboard.top_departments}
#: Answered from both tables' merged rows with order ids.
JOINED_QUESTIONS = {
    "basket_size_by_day": baskets.basket_size_by_day,
    "basket_size_by_time": baskets.basket_size_by_time,
    "first_vs_repeat_basket": baskets.first_vs_repeat_basket,
    "loyalty_funnel": baskets.loyalty_funnel,
    "first_order_departments": baskets.first_order_departments,
}


def _as_rows(name: str, result: DataFrame) -> DataFrame:
    row = F.to_json(F.struct(*[F.col(c) for c in result.columns]))
    # Positions follow the question's own order; monotonically increasing ids
    # of a sorted result are in that order.
    ordered = result.select(F.monotonically_increasing_id().alias("_pos"), row.alias("row"))
    position = F.row_number().over(Window.orderBy("_pos"))
    return ordered.select(F.lit(name).alias("question"), position.cast("int").alias("position"), "row")


@dataclass(frozen=True)
class SharedRows:
    """Merged rows of one load that many questions are answered from."""

    orders: DataFrame
    order_kinds: DataFrame
    lines: DataFrame
    line_kinds: DataFrame


def share_rows(orders: DataFrame, lines: DataFrame, name: str, location: str) -> SharedRows:
    """Reduce both tables and store the result under ``location``.

    The rows per order become the new catalog tables ``<name>_orders`` and ``<name>_lines``.
    """
    per_order = store_bucketed(merge_rows(orders, "order_id", *ORDER_KINDS), "order_id", f"{name}_orders", f"{location}/orders")
    per_line = store_bucketed(merge_rows(lines, *LINES_PER_ORDER), "order_id", f"{name}_lines", f"{location}/lines")
    kinds = {"order_kinds": merge_rows(per_order, *ORDER_KINDS), "line_kinds": merge_rows(lines, *LINE_KINDS)}
    for folder, rows in kinds.items():
        rows.write.parquet(f"{location}/{folder}")
    read = orders.sparkSession.read
    return SharedRows(per_order, read.parquet(f"{location}/order_kinds"), per_line, read.parquet(f"{location}/line_kinds"))


def dashboard_snapshot(orders: DataFrame, lines: DataFrame, shared: SharedRows, published_at: dt.datetime | None = None) -> DataFrame:
    """Every dashboard question over one load, as (published_at, question, position, row).

    ``shared`` comes from :func:`share_rows` over the same two tables.
    """
    at = published_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    asked = [
        (ORDERS_QUESTIONS, [orders]),
        (ORDER_KIND_QUESTIONS, [shared.order_kinds]),
        (DISTINCT_ORDER_QUESTIONS, [shared.orders]),
        (LINES_QUESTIONS, [lines]),
        (LINE_KIND_QUESTIONS, [shared.line_kinds]),
        (LINES_PER_ORDER_QUESTIONS, [shared.lines]),
        (JOINED_QUESTIONS, [shared.orders, shared.lines]),
    ]
    parts = [_as_rows(name, question(*rows)) for questions, rows in asked for name, question in questions.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select(F.lit(at).cast("timestamp").alias("published_at"), "question", "position", "row")


def publish_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write one snapshot as a single dataset, partitioned by question."""
    snapshot.write.mode("overwrite").partitionBy("question").parquet(path)
