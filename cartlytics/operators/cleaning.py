"""Cleaning and enriching raw orders into the staged nested form.

A clean order keeps 11 scalars (ids, weekday, hour, gap, eval set and the
derived basket size, day name, first-order flag and time category) and an
array of clean products. Products whose stripped name is empty are dropped;
names are stripped; missing aisles and departments become ``unknown`` and are
then stripped (so a blank aisle ends as ""). Everything is one projection with
higher-order array functions: no shuffle and no Python.

This module handles the feed, where every scalar is text. JSON payloads
(API bodies and lake files) are handled in :mod:`cartlytics.operators.payloads`
with the same feature rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlytics.functions.convert import gap_from_text, int_from_text, int_text_is_bad
from cartlytics.functions.features import day_name, first_order_flag, reordered_flag, time_category
from cartlytics.functions.text import is_blank_after_strip, strip, text_or
from cartlytics.schemas import (
    CLEAN_ORDER_SCALARS,
    CLEAN_PRODUCT_SCHEMA,
    ORDER_INT_FIELDS,
    PRODUCT_INT_FIELDS,
    RAW_PRODUCT_TEXT_SCHEMA,
)


def empty_array(element: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element))


def converted_order_columns(
    ints: dict[str, Column], gap: Column, eval_set: Column, products: Column
) -> list[Column]:
    """Converted raw values as columns: order integers, the gap in double
    (``_gap``), the eval set and the cleaned product array. Features are added
    by :func:`with_order_features` in a second projection, so that the product
    array and the gap are computed once even though several features read them."""
    return [
        ints["order_id"].alias("order_id"),
        ints["user_id"].alias("user_id"),
        ints["order_number"].alias("order_number"),
        ints["order_dow"].alias("order_dow"),
        ints["order_hour_of_day"].alias("order_hour_of_day"),
        gap.alias("_gap"),
        eval_set.alias("eval_set"),
        products.alias("products"),
    ]


def with_order_features(converted: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, the 11 clean scalars and ``products``."""
    gap = F.col("_gap")
    return converted.select(
        *keep,
        "order_id",
        "user_id",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        gap.cast("float").alias("days_since_prior_order"),
        "eval_set",
        F.size("products").cast("bigint").alias("total_products"),
        day_name(F.col("order_dow")).alias("order_day_name"),
        first_order_flag(gap).alias("is_first_order"),
        time_category(F.col("order_hour_of_day")).alias("order_time_category"),
        "products",
    )


def clean_product(
    ints: dict[str, Column], name: Column, aisle: Column, department: Column
) -> Column:
    """One clean product struct from converted integers and raw texts."""
    reordered = ints["reordered"]
    return F.struct(
        ints["product_id"].alias("product_id"),
        strip(name).alias("product_name"),
        ints["aisle_id"].alias("aisle_id"),
        strip(text_or(aisle, "unknown")).alias("aisle"),
        ints["department_id"].alias("department_id"),
        strip(text_or(department, "unknown")).alias("department"),
        ints["add_to_cart_order"].alias("add_to_cart_order"),
        reordered.alias("reordered"),
        reordered_flag(reordered).alias("is_reordered"),
    )


# ----------------------------------------------------------------- text feed


def _feed_products(products: Column) -> Column:
    raw = F.coalesce(products, empty_array(RAW_PRODUCT_TEXT_SCHEMA))
    kept = F.filter(raw, lambda p: ~is_blank_after_strip(p["product_name"]))
    cleaned = F.transform(
        kept,
        lambda p: clean_product(
            {f: int_from_text(p[f], t, checked=True) for f, t in PRODUCT_INT_FIELDS.items()},
            p["product_name"],
            p["aisle"],
            p["department"],
        ),
    )
    return cleaned.cast(T.ArrayType(CLEAN_PRODUCT_SCHEMA))


def _order_bad_values() -> Column:
    """Unconvertible order scalars of one feed row: the integers, and the gap
    when it is present but not decimal number text ("" included)."""
    total = F.lit(0)
    for f, t in ORDER_INT_FIELDS.items():
        total = total + int_text_is_bad(F.col(f), t).cast("int")
    gap = F.col("days_since_prior_order")
    return total + (gap.isNotNull() & gap_from_text(gap).isNull()).cast("int")


def _product_bad_values(p: Column) -> Column:
    total = F.lit(0)
    for f, t in PRODUCT_INT_FIELDS.items():
        total = total + int_text_is_bad(p[f], t).cast("int")
    return F.when(p.isNull(), F.lit(0)).otherwise(total)


def feed_row_is_bad() -> Column:
    """Whether a feed row holds any value that the cleaning rules cannot convert."""
    products = F.coalesce("products", empty_array(RAW_PRODUCT_TEXT_SCHEMA))
    return (_order_bad_values() > 0) | F.exists(products, lambda p: _product_bad_values(p) > 0)


def clean_feed_rows(feed: DataFrame, checked: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Clean every feed row. With ``checked=True`` the rows are known to come from
    valid batches and the integer patterns are not re-tested. The columns ``keep``
    are carried along."""
    ints = {f: int_from_text(F.col(f), t, checked=checked) for f, t in ORDER_INT_FIELDS.items()}
    gap = gap_from_text(F.col("days_since_prior_order"))
    eval_set = text_or(F.col("eval_set"), "prior")
    cols = converted_order_columns(ints, gap, eval_set, _feed_products(F.col("products")))
    carried = ["batch_id", "received_at", *(keep or [])]
    return with_order_features(feed.select(*carried, *cols), carried)


def feed_batch_stats(feed: DataFrame) -> DataFrame:
    """Per feed batch: rows as stored, unconvertible values and first arrival.

    The check is flat: each row is exploded into its product elements (an order
    without products keeps one row) and every value is tested with plain,
    code-generated column expressions; the order scalars and the row itself
    count on the first element only. The sums per batch are partial
    aggregates, so a hot batch is reduced map-side."""
    exploded = feed.select(
        "batch_id",
        "received_at",
        _order_bad_values().alias("order_bad"),
        F.posexplode_outer("products").alias("pos", "p"),
    )
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    return (
        exploded.select(
            "batch_id",
            "received_at",
            F.when(first, 1).otherwise(0).alias("row"),
            (F.when(first, F.col("order_bad")).otherwise(0) + _product_bad_values(F.col("p"))).alias("bad"),
        )
        .groupBy("batch_id")
        .agg(
            F.sum("row").cast("bigint").alias("n_rows"),
            F.sum("bad").cast("bigint").alias("n_bad_values"),
            F.min("received_at").alias("first_received_at"),
        )
    )


def quarantine_feed_batches(feed: DataFrame) -> DataFrame:
    """Feed batches holding any value the cleaning rules cannot convert, with the
    batch's rows as stored and its count of bad values."""
    return (
        feed_batch_stats(feed)
        .where(F.col("n_bad_values") > 0)
        .select("batch_id", "n_rows", "n_bad_values")
    )


def clean_feed_orders(feed: DataFrame) -> DataFrame:
    """Clean and enrich every row of a valid batch; rows of quarantined batches
    are held back, not failed. The quarantine list joins back as an anti-join:
    adaptive execution broadcasts it when its runtime size is small and keeps a
    shuffle join (with skew splitting) otherwise."""
    bad = quarantine_feed_batches(feed).select("batch_id")
    valid = feed.join(bad, "batch_id", "left_anti")
    return clean_feed_rows(valid, checked=True)


def latest_version_per_order(clean: DataFrame) -> DataFrame:
    """One row per order id other than 0: the version with the latest
    ``received_at``, then the larger ``batch_id``; identical copies are one.

    A max over a struct led by (received_at, batch_id) is a partial aggregate,
    so an order sent thousands of times is reduced map-side; the remaining
    columns in the struct break exact ties deterministically.
    """
    scalars = [c for c in CLEAN_ORDER_SCALARS if c != "order_id"]
    version = F.struct(F.col("received_at"), F.col("batch_id"), *[F.col(c) for c in scalars])
    latest = (
        clean.where(F.col("order_id") != 0)
        .groupBy("order_id")
        .agg(F.max(version).alias("v"))
    )
    return latest.select(
        "order_id", *[F.col(f"v.{c}").alias(c) for c in scalars], F.col("v.batch_id"), F.col("v.received_at")
    )


UPSERT_COLUMNS = CLEAN_ORDER_SCALARS + ["batch_id", "received_at"]
