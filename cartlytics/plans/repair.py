"""Repair served orders that were loaded without cleaning.

Cleaning gives every order a time of day, so an order row whose time of day is
``unknown`` skipped it. Its features are derived now, its lines are cleaned, and its
basket size is counted from them. Everything else stays as it is, apart from
repeated rows, which are kept once. A repaired table has nothing left to repair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlytics.functions.features import UNKNOWN, day_name, first_order_flag, reordered_flag, time_category
from cartlytics.functions.text import DUCKDB_STRIP_CHARS, strip, text_or
from cartlytics.operators.spread import spread_by


def _uncleaned() -> Column:
    return F.col("order_time_category") == UNKNOWN


def repair_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The whole table of lines, those of uncleaned orders repaired, with the flag ``repaired``.

    Lines of such orders are dropped if they have no product name.
    """
    ids = orders.where(_uncleaned()).select("order_id").distinct().withColumn("repaired", F.lit(True))
    marked = lines.join(ids, "order_id", "left").withColumn("repaired", F.coalesce("repaired", F.lit(False)))
    clean = {
        "product_name": strip(F.col("product_name")),
        "aisle": text_or(strip(F.col("aisle")), UNKNOWN),
        "department": text_or(strip(F.col("department")), UNKNOWN),
        "is_reordered": reordered_flag(F.col("reordered")),
    }
    columns = [F.when(F.col("repaired"), clean[c]).otherwise(F.col(c)).alias(c) if c in clean else F.col(c) for c in lines.columns]
    named = ~F.col("repaired") | ~F.col("product_name").isin("", UNKNOWN)
    return spread_by(marked.select(*columns, "repaired").where(named), "order_id", "user_id", "product_id").distinct()


def repair_orders(orders: DataFrame, repaired_lines: DataFrame) -> DataFrame:
    """The whole orders table, uncleaned rows repaired by the result of :func:`repair_lines`.

    Order id 0 stands for missing ids, so its lines tell nothing about any one basket and its
    stored size stays.
    """
    sizes = repaired_lines.where("repaired AND order_id <> 0").groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    counted = F.when(F.col("order_id") == 0, F.col("total_products")).otherwise(F.coalesce("n_lines", F.lit(0)))
    derived = {
        "order_day_name": day_name(F.col("order_dow")),
        "is_first_order": first_order_flag(F.col("days_since_prior_order")),
        "order_time_category": time_category(F.col("order_hour_of_day")),
        "total_products": counted,
    }
    columns = [F.when(_uncleaned(), derived[c]).otherwise(F.col(c)).alias(c) if c in derived else F.col(c) for c in orders.columns]
    return spread_by(orders.join(sizes, "order_id", "left").select(*columns), "order_id", "user_id", "order_number").distinct()


REPAIRED_ORDERS_SQL = f"""
WITH bad AS (SELECT DISTINCT order_id FROM basket_orders WHERE order_time_category = 'unknown'),
fixed AS (
  SELECT DISTINCT order_id, user_id, product_id, trim(product_name, {DUCKDB_STRIP_CHARS}) AS name, aisle_id,
         COALESCE(NULLIF(trim(aisle, {DUCKDB_STRIP_CHARS}), ''), 'unknown') AS aisle, department_id,
         COALESCE(NULLIF(trim(department, {DUCKDB_STRIP_CHARS}), ''), 'unknown') AS department, add_to_cart_order, reordered, ingested_at
  FROM order_products WHERE order_id IN (FROM bad) AND trim(product_name, {DUCKDB_STRIP_CHARS}) NOT IN ('', 'unknown')),
sizes AS (SELECT order_id, COUNT(*) AS n FROM fixed GROUP BY order_id)
SELECT DISTINCT * REPLACE (
  CASE WHEN order_time_category <> 'unknown' OR order_id = 0 THEN total_products
       ELSE COALESCE((SELECT n FROM sizes s WHERE s.order_id = o.order_id), 0) END AS total_products,
  CASE WHEN order_time_category <> 'unknown' THEN order_day_name
       WHEN order_dow BETWEEN 0 AND 6 THEN
         (['Saturday', 'Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday'])[order_dow + 1]
       ELSE 'unknown' END AS order_day_name,
  CASE WHEN order_time_category <> 'unknown' THEN is_first_order
       WHEN days_since_prior_order = 0 THEN 1 ELSE 0 END AS is_first_order,
  CASE WHEN order_time_category <> 'unknown' THEN order_time_category
       WHEN order_hour_of_day BETWEEN 5 AND 11 THEN 'morning' WHEN order_hour_of_day BETWEEN 12 AND 16 THEN 'afternoon'
       WHEN order_hour_of_day BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS order_time_category)
FROM basket_orders o
"""
