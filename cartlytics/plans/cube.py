"""One table behind a filterable dashboard: every measure for every choice of dimensions.

Measures are defined over all pairs of an order row and one of its lines. Both tables are
scanned once for the counts and once for the users, and each is reduced per order before
they are joined. The join is a merge join, never a broadcast: it brings each order's rows
together, and subtotals are formed right there. So the sixteen choices of dimensions
multiply no shuffle, and only finished counts travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlytics.functions.features import order_type_label
from cartlytics.functions.rounding import rate_pct, ratio
from cartlytics.operators.order_lines import join_counts, line_rows_by, order_rows_by
from cartlytics.operators.spread import spread_by

ORDER_DIMENSIONS = ["order_day_name", "order_time_category", "order_type"]
DIMENSIONS = [*ORDER_DIMENSIONS, "department"]


def _for_every_subset(rows: DataFrame) -> DataFrame:
    """Each row once per subset of the dimensions, those outside the subset null; ``subset`` tells them apart."""
    subsets = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DIMENSIONS) - 1)))
    others = [c for c in rows.columns if c not in DIMENSIONS]
    chosen = (F.when(F.getbit("subset", F.lit(i)) == 1, F.col(d)).alias(d) for i, d in enumerate(DIMENSIONS))
    return rows.withColumn("subset", subsets).select(*others, "subset", *chosen)


def dashboard_cube(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, users, items, basket size and reorder rate by weekday, time of day, order type and department.

    One row per combination of values that occurs, for each of the 16 subsets of the four
    dimensions. Orders and users count once per row, items once per pair.
    """
    group = ["subset", *DIMENSIONS]
    typed = orders.withColumn("order_type", order_type_label(F.col("is_first_order")))
    by_department = line_rows_by(lines, "department", sums={"reordered": F.sum("is_reordered")})
    sales = join_counts(spread_by(order_rows_by(typed, *ORDER_DIMENSIONS), "order_id").hint("merge"), by_department).select(
        "order_id", *DIMENSIONS, "n_pairs", (F.col("n_order_rows") * F.col("reordered")).alias("reordered")
    )
    per_order = _for_every_subset(sales).groupBy("order_id", *group).agg(F.sum("n_pairs").alias("items"), F.sum("reordered").alias("reordered"))
    counts = per_order.groupBy(*group).agg(
        F.count(F.lit(1)).alias("orders"), F.lit(0).cast("bigint").alias("users"), F.sum("items").alias("items"), F.sum("reordered").alias("reordered")
    )
    buyers = (
        typed.select("order_id", "user_id", *ORDER_DIMENSIONS)
        .distinct()
        .join(lines.select("order_id", "department").distinct().hint("merge"), "order_id")
        .select("user_id", *DIMENSIONS)
        .distinct()
    )
    # What is left of a user is a few hundred rows at most, so a busy one weighs no more than others.
    per_user = _for_every_subset(spread_by(buyers, "user_id")).distinct()
    none = F.lit(0).cast("bigint")
    users = per_user.groupBy(*group).agg(none.alias("orders"), F.count(F.lit(1)).alias("users"), none.alias("items"), none.alias("reordered"))
    both = counts.unionByName(users).groupBy(*group).agg(*(F.sum(c).alias(c) for c in ("orders", "users", "items", "reordered")))
    return both.select(
        *DIMENSIONS,
        F.col("orders").alias("total_orders"),
        F.col("users").alias("total_users"),
        F.col("items").alias("total_items"),
        ratio(F.col("items"), F.col("orders"), 2).alias("avg_basket_size"),
        rate_pct(F.col("reordered"), F.col("items"), 2).alias("reorder_rate_pct"),
    )


DASHBOARD_CUBE_SQL = """
WITH pairs AS (
  SELECT o.order_id, o.user_id, o.order_day_name, o.order_time_category, p.department, p.is_reordered,
         CASE WHEN o.is_first_order = 1 THEN 'First Order' ELSE 'Repeat Order' END AS order_type
  FROM basket_orders o JOIN order_products p ON o.order_id = p.order_id)
SELECT order_day_name, order_time_category, order_type, department,
       COUNT(DISTINCT order_id) AS total_orders, COUNT(DISTINCT user_id) AS total_users, COUNT(*) AS total_items,
       round_even(COUNT(*)::DOUBLE / COUNT(DISTINCT order_id), 2) AS avg_basket_size,
       round_even(SUM(is_reordered)::DOUBLE * 100 / COUNT(*), 2) AS reorder_rate_pct
FROM pairs GROUP BY CUBE (order_day_name, order_time_category, order_type, department)
"""
