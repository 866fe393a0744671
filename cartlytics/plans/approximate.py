"""Approximate dashboard numbers for very large tables.

Every task summarises its rows before the shuffle:

* distinct counts: HyperLogLog++ (``approx_count_distinct``) at 1 % relative
  standard deviation, well inside a 5 % error budget;
* quantiles: Greenwald-Khanna (``percentile_approx``) with accuracy 10 000,
  a rank error of at most 0.01 % of the rows;
* heavy hitters: a plain count per product, combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_distinct_users_by_day(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users and orders per day name."""
    return (
        orders.groupBy("order_day_name")
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_est"),
            F.approx_count_distinct("order_id", rsd).cast("bigint").alias("orders_est"),
        )
        .orderBy("order_day_name")
    )


def approx_basket_size_quantiles(
    orders: DataFrame, quantiles: list[float] | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the stored basket size over order rows."""
    qs = quantiles or QUANTILES
    values = F.percentile_approx("total_products", [float(q) for q in qs], accuracy)
    return orders.agg(values.alias("v")).select(
        F.posexplode("v").alias("i", "total_products")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("total_products").cast("bigint").alias("total_products"),
    )


def approx_top_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Every product id holding at least ``share`` of all lines, with its count.

    The counts are exact: partial counts per task leave one row per product and task
    to shuffle, whatever the number of lines.
    """
    n_lines = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines_est"))
    return counts.where(F.col("n_lines_est") >= F.lit(share) * n_lines).orderBy(F.col("n_lines_est").desc(), "product_id")
