"""Dashboard questions over orders joined to their lines.

All of them are defined on the inner join of ``basket_orders`` and
``order_products`` on ``order_id``: orders without lines vanish, and repeated
rows on either side multiply the pairs. They are computed from per-order
counts (see :mod:`cartlytics.operators.order_lines`) so that no pair is ever
materialised and a hot order id costs one row per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlytics.functions.features import order_type_label
from cartlytics.functions.rounding import rate_pct, ratio
from cartlytics.operators.merged_rows import row_count, row_sum
from cartlytics.operators.order_lines import join_counts, line_rows_by, order_rows_by

def _reordered_sum(lines: DataFrame) -> dict:
    return {"line_reordered": row_sum(lines, "is_reordered")}


def basket_size_by_day(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Joined lines per distinct order for each (weekday, day name), in weekday order."""
    j = join_counts(order_rows_by(orders, "order_dow", "order_day_name"), line_rows_by(lines))
    return (
        j.groupBy("order_dow", "order_day_name")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("n_pairs").alias("total_items"))
        .select(
            "order_dow",
            F.col("order_day_name").alias("day_name"),
            "total_orders",
            "total_items",
            ratio(F.col("total_items"), F.col("total_orders"), 2).alias("avg_basket_size"),
        )
        .orderBy("order_dow", "day_name")
    )


BASKET_SIZE_BY_DAY_SQL = """
SELECT o.order_dow, o.order_day_name AS day_name, COUNT(DISTINCT o.order_id) AS total_orders,
       COUNT(*) AS total_items,
       round_even(CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT o.order_id) * 100, 0) / 100 AS avg_basket_size
FROM basket_orders o JOIN order_products p ON o.order_id = p.order_id
GROUP BY o.order_dow, o.order_day_name
ORDER BY o.order_dow, day_name
"""


def basket_size_by_time(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Joined lines per distinct order for each time category, largest first."""
    j = join_counts(order_rows_by(orders, "order_time_category"), line_rows_by(lines))
    return (
        j.groupBy("order_time_category")
        .agg(ratio(F.sum("n_pairs"), F.count(F.lit(1)), 2).alias("avg_basket_size"))
        .select(F.col("order_time_category").alias("time_category"), "avg_basket_size")
        .orderBy(F.col("avg_basket_size").desc(), "time_category")
    )


BASKET_SIZE_BY_TIME_SQL = """
SELECT o.order_time_category AS time_category,
       round_even(CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT o.order_id) * 100, 0) / 100 AS avg_basket_size
FROM basket_orders o JOIN order_products p ON o.order_id = p.order_id
GROUP BY o.order_time_category
ORDER BY avg_basket_size DESC, time_category
"""


def first_vs_repeat_basket(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct orders, joined basket size and reorder rate of first versus repeat orders."""
    j = join_counts(order_rows_by(orders, "is_first_order"), line_rows_by(lines, sums=_reordered_sum(lines)))
    g = j.groupBy("is_first_order").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("n_pairs").alias("pairs"),
        F.sum(F.col("n_order_rows") * F.col("line_reordered")).alias("reordered_pairs"),
    )
    return g.select(
        order_type_label(F.col("is_first_order")).alias("order_type"),
        "total_orders",
        ratio(F.col("pairs"), F.col("total_orders"), 2).alias("avg_basket_size"),
        rate_pct(F.col("reordered_pairs"), F.col("pairs"), 2).alias("reorder_rate_pct"),
    )


FIRST_VS_REPEAT_BASKET_SQL = """
SELECT CASE WHEN o.is_first_order = 1 THEN 'First Order' ELSE 'Repeat Order' END AS order_type,
       COUNT(DISTINCT o.order_id) AS total_orders,
       round_even(CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT o.order_id) * 100, 0) / 100 AS avg_basket_size,
       round_even(CAST(SUM(p.is_reordered) AS DOUBLE) * 100 / COUNT(*) * 100, 0) / 100 AS reorder_rate_pct
FROM basket_orders o JOIN order_products p ON o.order_id = p.order_id
GROUP BY o.is_first_order
"""


FUNNEL_STEPS = ["Total Orders", "Repeat Orders", "Repeat + Reordered Item", "High Loyalty (reorder >50%)"]


def loyalty_funnel(orders: DataFrame, lines: DataFrame, loyalty_threshold_pct: float = 50.0) -> DataFrame:
    """Four-step funnel of distinct orders, always four rows in this order:

    1. every order id;
    2. ids with a repeat row (``is_first_order`` 0);
    3. of those, ids with a line flagged ``is_reordered`` 1;
    4. of those with lines, ids whose reorder rate over joined pairs, rounded to a
       whole percent first, is above the threshold (51 of 101 rounds to 50: out).

    One pass per table: each side is reduced to one row per order id, joined
    once, and the four counts are taken in one global aggregate.
    """
    per_order = orders.groupBy("order_id").agg(
        F.max(F.when(F.col("is_first_order") == 0, 1).otherwise(0)).alias("is_repeat")
    )
    per_lines = lines.groupBy("order_id").agg(
        row_count(lines).alias("n_lines"),
        row_sum(lines, "is_reordered").alias("reordered"),
        F.max(F.when(F.col("is_reordered") == 1, 1).otherwise(0)).alias("has_reordered"),
    )
    j = per_order.join(per_lines, "order_id", "left")
    repeat = F.col("is_repeat") == 1
    loyal = repeat & (rate_pct(F.col("reordered"), F.col("n_lines"), 0) > F.lit(loyalty_threshold_pct))
    counts = j.agg(
        F.count(F.lit(1)).alias("s0"),
        F.count(F.when(repeat, 1)).alias("s1"),
        F.count(F.when(repeat & (F.col("has_reordered") == 1), 1)).alias("s2"),
        F.count(F.when(loyal, 1)).alias("s3"),
    )
    stacked = ", ".join(f"{i}, '{name}', s{i}" for i, name in enumerate(FUNNEL_STEPS))
    return (
        counts.selectExpr(f"stack({len(FUNNEL_STEPS)}, {stacked}) AS (step, funnel_step, total)")
        .orderBy("step")
        .select("funnel_step", F.col("total").cast("bigint"))
    )


LOYALTY_FUNNEL_SQL = """
SELECT 'Total Orders' AS funnel_step, (SELECT COUNT(DISTINCT order_id) FROM basket_orders) AS total
UNION ALL
SELECT 'Repeat Orders', (SELECT COUNT(DISTINCT order_id) FROM basket_orders WHERE is_first_order = 0)
UNION ALL
SELECT 'Repeat + Reordered Item',
       (SELECT COUNT(DISTINCT o.order_id) FROM basket_orders o JOIN order_products p ON o.order_id = p.order_id
        WHERE o.is_first_order = 0 AND p.is_reordered = 1)
UNION ALL
SELECT 'High Loyalty (reorder >50%)',
       (SELECT COUNT(*) FROM (
          SELECT o.order_id,
                 round_even(CAST(SUM(p.is_reordered) AS DOUBLE) * 100 / COUNT(*), 0) AS rr
          FROM basket_orders o JOIN order_products p ON o.order_id = p.order_id
          WHERE o.is_first_order = 0
          GROUP BY o.order_id) t
        WHERE rr > 50)
"""


def first_order_departments(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Joined lines per department within first orders, largest first."""
    firsts = order_rows_by(orders.where(F.col("is_first_order") == 1))
    j = join_counts(firsts, line_rows_by(lines, "department"))
    return (
        j.groupBy("department")
        .agg(F.sum("n_pairs").alias("total_items"))
        .orderBy(F.col("total_items").desc(), "department")
    )


FIRST_ORDER_DEPARTMENTS_SQL = """
SELECT p.department, COUNT(*) AS total_items
FROM basket_orders o JOIN order_products p ON o.order_id = p.order_id
WHERE o.is_first_order = 1
GROUP BY p.department ORDER BY total_items DESC, p.department
"""


def time_category_department_mix(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of each department in the joined lines of each time of day. The share
    window runs over the aggregated cells (time categories x departments) only."""
    j = join_counts(order_rows_by(orders, "order_time_category"), line_rows_by(lines, "department"))
    cells = j.groupBy("order_time_category", "department").agg(F.sum("n_pairs").alias("n_lines"))
    per_time = F.sum("n_lines").over(Window.partitionBy("order_time_category"))
    return cells.select(
        F.col("order_time_category").alias("time_category"),
        "department",
        "n_lines",
        rate_pct(F.col("n_lines"), per_time, 2).alias("share_pct"),
    ).orderBy("time_category", F.col("n_lines").desc(), "department")


TIME_CATEGORY_DEPARTMENT_MIX_SQL = """
SELECT time_category, department, n_lines,
       round_even(CAST(n_lines AS DOUBLE) * 100 / SUM(n_lines) OVER (PARTITION BY time_category) * 100, 0) / 100
         AS share_pct
FROM (
  SELECT o.order_time_category AS time_category, p.department, COUNT(*) AS n_lines
  FROM basket_orders o JOIN order_products p ON o.order_id = p.order_id
  GROUP BY ALL
)
"""


def weekday_reorder_rate(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of joined lines flagged ``is_reordered`` for each (weekday, day name)."""
    j = join_counts(order_rows_by(orders, "order_dow", "order_day_name"), line_rows_by(lines, sums=_reordered_sum(lines)))
    g = j.groupBy("order_dow", "order_day_name").agg(
        F.sum("n_pairs").alias("n_lines"),
        F.sum(F.col("n_order_rows") * F.col("line_reordered")).alias("reordered_pairs"),
    )
    return g.select(
        "order_dow",
        F.col("order_day_name").alias("day_name"),
        "n_lines",
        rate_pct(F.col("reordered_pairs"), F.col("n_lines"), 2).alias("reorder_rate_pct"),
    ).orderBy("order_dow", "day_name")


WEEKDAY_REORDER_RATE_SQL = """
SELECT o.order_dow, o.order_day_name AS day_name, COUNT(*) AS n_lines,
       round_even(CAST(SUM(p.is_reordered) AS DOUBLE) * 100 / COUNT(*) * 100, 0) / 100 AS reorder_rate_pct
FROM basket_orders o JOIN order_products p ON o.order_id = p.order_id
GROUP BY o.order_dow, o.order_day_name ORDER BY o.order_dow, day_name
"""


def basket_consistency_check(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order id found in either table: its order rows, its line rows, its largest
    stored basket size, and ``ok`` when it occurs once and the size matches."""
    per_order = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows"), F.max("total_products").alias("total_products")
    )
    per_lines = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_rows"))
    j = per_order.join(per_lines, "order_id", "full_outer")
    order_rows = F.coalesce(F.col("order_rows"), F.lit(0)).cast("bigint")
    line_rows = F.coalesce(F.col("line_rows"), F.lit(0)).cast("bigint")
    ok = (order_rows == 1) & (line_rows == F.col("total_products"))
    return j.select(
        "order_id",
        order_rows.alias("order_rows"),
        line_rows.alias("line_rows"),
        "total_products",
        F.when(ok, F.lit("ok")).otherwise(F.lit("mismatch")).alias("status"),
    )


BASKET_CONSISTENCY_CHECK_SQL = """
WITH o AS (SELECT order_id, COUNT(*) AS order_rows, MAX(total_products) AS total_products
           FROM basket_orders GROUP BY order_id),
     p AS (SELECT order_id, COUNT(*) AS line_rows FROM order_products GROUP BY order_id)
SELECT COALESCE(o.order_id, p.order_id) AS order_id,
       COALESCE(o.order_rows, 0) AS order_rows,
       COALESCE(p.line_rows, 0) AS line_rows,
       o.total_products,
       CASE WHEN COALESCE(o.order_rows, 0) = 1 AND COALESCE(p.line_rows, 0) = o.total_products
            THEN 'ok' ELSE 'mismatch' END AS status
FROM o FULL OUTER JOIN p ON o.order_id = p.order_id
"""



def product_reorder_interval(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: how many joined lines were reorders, and the mean days since
    the prior order over those lines (2 decimals): how soon a staple comes back.
    Pairs are counted as in the other joined reports, from per-order counts."""
    order_side = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_order_rows"), F.sum("days_since_prior_order").alias("gap_sum")
    )
    reorders = line_rows_by(lines.where(F.col("is_reordered") == 1), "product_id")
    j = order_side.join(reorders, "order_id")
    return (
        j.groupBy("product_id")
        .agg(
            F.sum(F.col("n_order_rows") * F.col("n_line_rows")).alias("n_reorders"),
            F.sum(F.col("gap_sum") * F.col("n_line_rows")).alias("gap_total"),
        )
        .select("product_id", "n_reorders", ratio(F.col("gap_total"), F.col("n_reorders"), 2).alias("avg_days_between"))
        .orderBy("avg_days_between", "product_id")
    )


PRODUCT_REORDER_INTERVAL_SQL = """
SELECT p.product_id, COUNT(*) AS n_reorders,
       round_even(SUM(CAST(o.days_since_prior_order AS DOUBLE)) / COUNT(*) * 100, 0) / 100 AS avg_days_between
FROM basket_orders o JOIN order_products p ON o.order_id = p.order_id
WHERE p.is_reordered = 1
GROUP BY p.product_id ORDER BY avg_days_between, p.product_id
"""


def department_hour_heatmap(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Joined lines per (department, hour of day): each department's demand curve."""
    j = join_counts(order_rows_by(orders, "order_hour_of_day"), line_rows_by(lines, "department"))
    return (
        j.groupBy("department", "order_hour_of_day")
        .agg(F.sum("n_pairs").alias("n_lines"))
        .orderBy("department", "order_hour_of_day")
    )


DEPARTMENT_HOUR_HEATMAP_SQL = """
SELECT p.department, o.order_hour_of_day, COUNT(*) AS n_lines
FROM basket_orders o JOIN order_products p ON o.order_id = p.order_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


def repeat_purchase_cycle(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (user, product) bought in at least two distinct orders: purchases
    and the median number of orders between consecutive purchases (by order
    number), to time reminders. Ids 0 (missing) are left out.

    The consecutive gaps come from a window per (user, product); its size is
    the number of the user's orders holding the product, bounded by the
    user's history rather than by the table."""
    numbers = orders.where(F.col("order_id") != 0).groupBy("order_id").agg(F.min("order_number").alias("order_number"))
    bought = (
        lines.where((F.col("user_id") != 0) & (F.col("order_id") != 0) & (F.col("product_id") != 0))
        .select("user_id", "product_id", "order_id")
        .distinct()
        .join(numbers, "order_id")
    )
    w = Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id")
    gaps = bought.select(
        "user_id", "product_id", (F.col("order_number") - F.lag("order_number").over(w)).alias("gap")
    )
    return (
        gaps.groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n_purchases"), F.percentile("gap", 0.5).alias("median_orders_between"))
        .where(F.col("n_purchases") >= 2)
        .select("user_id", "product_id", F.col("n_purchases").cast("bigint"), "median_orders_between")
    )


REPEAT_PURCHASE_CYCLE_SQL = """
WITH n AS (SELECT order_id, MIN(order_number) AS order_number FROM basket_orders WHERE order_id <> 0 GROUP BY 1),
b AS (
  SELECT p.user_id, p.product_id, p.order_id, n.order_number
  FROM (SELECT DISTINCT user_id, product_id, order_id FROM order_products
        WHERE user_id <> 0 AND order_id <> 0 AND product_id <> 0) p
  JOIN n ON n.order_id = p.order_id
),
g AS (
  SELECT user_id, product_id,
         order_number - LAG(order_number) OVER (PARTITION BY user_id, product_id ORDER BY order_number, order_id) AS gap
  FROM b
)
SELECT user_id, product_id, COUNT(*) AS n_purchases, quantile_cont(gap, 0.5) AS median_orders_between
FROM g GROUP BY user_id, product_id HAVING COUNT(*) >= 2
"""


def aisle_reorder_interval(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per aisle: joined lines flagged ``is_reordered`` and the median days since
    the prior order over them, to plan restocking. The median is exact and
    pair-free: each (order row gap, aisle) combination enters ``percentile``
    once, weighted by its number of pairs."""
    gaps = orders.groupBy("order_id", "days_since_prior_order").agg(F.count(F.lit(1)).alias("n_order_rows"))
    reorders = line_rows_by(lines.where(F.col("is_reordered") == 1), "aisle_id", "aisle")
    j = gaps.join(reorders, "order_id").withColumn("n_pairs", F.col("n_order_rows") * F.col("n_line_rows"))
    return (
        j.groupBy("aisle_id", "aisle")
        .agg(
            F.sum("n_pairs").alias("n_reorders"),
            F.percentile(F.col("days_since_prior_order").cast("double"), 0.5, F.col("n_pairs")).alias("median_days"),
        )
        .orderBy("median_days", "aisle_id", "aisle")
    )


AISLE_REORDER_INTERVAL_SQL = """
SELECT p.aisle_id, p.aisle, COUNT(*) AS n_reorders,
       quantile_cont(CAST(o.days_since_prior_order AS DOUBLE), 0.5) AS median_days
FROM basket_orders o JOIN order_products p ON o.order_id = p.order_id
WHERE p.is_reordered = 1
GROUP BY p.aisle_id, p.aisle ORDER BY median_days, p.aisle_id, p.aisle
"""
