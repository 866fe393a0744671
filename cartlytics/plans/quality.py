"""Checks an operator runs on the served tables after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlytics.functions.text import DUCKDB_STRIP_CHARS, strip
from cartlytics.operators.spread import spread_by
from cartlytics.schemas import ORDERS_COLUMNS


def table_row_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Row count of each served table, repeated rows included."""
    o = orders.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("basket_orders").alias("table_name"), "n_rows")
    p = lines.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("order_products").alias("table_name"), "n_rows")
    return o.unionByName(p)


TABLE_ROW_COUNTS_SQL = """
SELECT 'basket_orders' AS table_name, COUNT(*) AS n_rows FROM basket_orders
UNION ALL
SELECT 'order_products', COUNT(*) FROM order_products
"""


def preview_rows(orders: DataFrame, n: int = 5, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` orders in storage order (user, order, then every other column),
    whole rows or only ``columns``; planned as a top-n heap per partition, not a
    full sort."""
    sort_keys = ["user_id", "order_id"] + [c for c in ORDERS_COLUMNS if c not in ("user_id", "order_id")]
    return orders.select(*ORDERS_COLUMNS).orderBy(*sort_keys).limit(n).select(*(columns or ORDERS_COLUMNS))


PREVIEW_ROWS_SQL = """
SELECT order_id, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order, eval_set,
       total_products, order_day_name, is_first_order, order_time_category, ingested_at
FROM basket_orders
ORDER BY user_id, order_id, order_number, order_dow, order_hour_of_day, days_since_prior_order, eval_set,
         total_products, order_day_name, is_first_order, order_time_category, ingested_at
LIMIT 5
"""


def dedupe_basket_orders(orders: DataFrame) -> DataFrame:
    """Each distinct orders row once. Rows that differ in any column are all kept.
    The distinct is a hash aggregate on all columns, combined map-side first, so a
    file staged many times collapses before the shuffle."""
    return orders.select(*ORDERS_COLUMNS).distinct()


DEDUPE_BASKET_ORDERS_SQL = """
SELECT DISTINCT order_id, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order,
       eval_set, total_products, order_day_name, is_first_order, order_time_category, ingested_at
FROM basket_orders
"""


def _check_counts(df: DataFrame, table: str, checks: dict[str, object]) -> DataFrame:
    """Count rows per check in one pass.

    Rows are dealt and grouped on all columns first; every check is a function of the columns, so it is constant
    within a group and its count is the sum of group sizes where it holds.
    ``repeated_rows`` is rows minus distinct rows, the sum of (size - 1).
    """
    exact = [c for c, kind in df.dtypes if kind not in ("float", "double")]
    groups = spread_by(df, *exact).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [
        F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint").alias(name)
        for name, cond in checks.items()
    ]
    aggs.append(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"))
    totals = groups.agg(*aggs)
    names = list(checks) + ["repeated_rows"]
    stacked = ", ".join(f"'{table}', '{name}', `{name}`" for name in names)
    return totals.selectExpr(f"stack({len(names)}, {stacked}) AS (table_name, check_name, n_rows)")


def table_quality_report(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Counts of defaulted, out-of-range and repeated values, one row per check."""
    c = F.col
    order_checks = {
        "zero_order_id": c("order_id") == 0,
        "zero_user_id": c("user_id") == 0,
        "unknown_day_name": c("order_day_name") == "unknown",
        "unknown_time_category": c("order_time_category") == "unknown",
        "dow_out_of_range": ~c("order_dow").between(0, 6),
        "hour_out_of_range": ~c("order_hour_of_day").between(0, 23),
    }
    name = c("product_name")
    line_checks = {
        "zero_product_id": c("product_id") == 0,
        "unknown_department": c("department") == "unknown",
        "unknown_aisle": c("aisle") == "unknown",
        "padded_or_blank_name": (name != strip(name)) | (strip(name) == ""),
        "reordered_not_binary": ~c("reordered").isin(0, 1),
        "zero_cart_position": c("add_to_cart_order") == 0,
    }
    return _check_counts(orders, "basket_orders", order_checks).unionByName(
        _check_counts(lines, "order_products", line_checks)
    )


_DUCK_STRIP = DUCKDB_STRIP_CHARS

TABLE_QUALITY_REPORT_SQL = f"""
SELECT 'basket_orders' AS table_name, check_name, n_rows FROM (
  SELECT
    COUNT(*) FILTER (WHERE order_id = 0) AS zero_order_id,
    COUNT(*) FILTER (WHERE user_id = 0) AS zero_user_id,
    COUNT(*) FILTER (WHERE order_day_name = 'unknown') AS unknown_day_name,
    COUNT(*) FILTER (WHERE order_time_category = 'unknown') AS unknown_time_category,
    COUNT(*) FILTER (WHERE order_dow NOT BETWEEN 0 AND 6) AS dow_out_of_range,
    COUNT(*) FILTER (WHERE order_hour_of_day NOT BETWEEN 0 AND 23) AS hour_out_of_range,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM basket_orders)) AS repeated_rows
  FROM basket_orders
) UNPIVOT (n_rows FOR check_name IN (zero_order_id, zero_user_id, unknown_day_name, unknown_time_category,
                                     dow_out_of_range, hour_out_of_range, repeated_rows))
UNION ALL
SELECT 'order_products', check_name, n_rows FROM (
  SELECT
    COUNT(*) FILTER (WHERE product_id = 0) AS zero_product_id,
    COUNT(*) FILTER (WHERE department = 'unknown') AS unknown_department,
    COUNT(*) FILTER (WHERE aisle = 'unknown') AS unknown_aisle,
    COUNT(*) FILTER (WHERE product_name <> trim(product_name, {_DUCK_STRIP})
                        OR trim(product_name, {_DUCK_STRIP}) = '') AS padded_or_blank_name,
    COUNT(*) FILTER (WHERE reordered NOT IN (0, 1)) AS reordered_not_binary,
    COUNT(*) FILTER (WHERE add_to_cart_order = 0) AS zero_cart_position,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_products)) AS repeated_rows
  FROM order_products
) UNPIVOT (n_rows FOR check_name IN (zero_product_id, unknown_department, unknown_aisle, padded_or_blank_name,
                                     reordered_not_binary, zero_cart_position, repeated_rows))
"""
