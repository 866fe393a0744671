"""Schemas of the served tables, the staged nested order and the raw feed."""

from __future__ import annotations

from pyspark.sql import types as T

# Served table `orders`: one row per loaded order.
ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("order_number", T.LongType(), False),
        T.StructField("order_dow", T.ShortType(), False),
        T.StructField("order_hour_of_day", T.ShortType(), False),
        T.StructField("days_since_prior_order", T.FloatType(), False),
        T.StructField("eval_set", T.StringType(), False),
        T.StructField("total_products", T.LongType(), False),
        T.StructField("order_day_name", T.StringType(), False),
        T.StructField("is_first_order", T.ShortType(), False),
        T.StructField("order_time_category", T.StringType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

# Served table `order_products`: one row per basket line, names denormalised.
ORDER_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("product_name", T.StringType(), False),
        T.StructField("aisle_id", T.LongType(), False),
        T.StructField("aisle", T.StringType(), False),
        T.StructField("department_id", T.LongType(), False),
        T.StructField("department", T.StringType(), False),
        T.StructField("add_to_cart_order", T.LongType(), False),
        T.StructField("reordered", T.ShortType(), False),
        T.StructField("is_reordered", T.ShortType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

ORDERS_COLUMNS = [f.name for f in ORDERS_SCHEMA.fields]
ORDER_PRODUCTS_COLUMNS = [f.name for f in ORDER_PRODUCTS_SCHEMA.fields]

# A cleaned product inside a staged order.
CLEAN_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.LongType()),
        T.StructField("aisle", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("add_to_cart_order", T.LongType()),
        T.StructField("reordered", T.ShortType()),
        T.StructField("is_reordered", T.ShortType()),
    ]
)

# Order scalars of a cleaned order, in staged order.
CLEAN_ORDER_SCALARS = [
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "eval_set",
    "total_products",
    "order_day_name",
    "is_first_order",
    "order_time_category",
]

# Integer fields of a raw order and of a raw product, with their stored types.
ORDER_INT_FIELDS = {
    "order_id": "bigint",
    "user_id": "bigint",
    "order_number": "bigint",
    "order_dow": "smallint",
    "order_hour_of_day": "smallint",
}
PRODUCT_INT_FIELDS = {
    "product_id": "bigint",
    "aisle_id": "bigint",
    "department_id": "bigint",
    "add_to_cart_order": "bigint",
    "reordered": "smallint",
}

# Raw feed rows: every order field arrives as text.
RAW_PRODUCT_TEXT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in [
            "product_id",
            "product_name",
            "aisle_id",
            "aisle",
            "department_id",
            "department",
            "add_to_cart_order",
            "reordered",
        ]
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("order_number", T.StringType()),
        T.StructField("order_dow", T.StringType()),
        T.StructField("order_hour_of_day", T.StringType()),
        T.StructField("days_since_prior_order", T.StringType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("products", T.ArrayType(RAW_PRODUCT_TEXT_SCHEMA)),
    ]
)

LAKE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)
