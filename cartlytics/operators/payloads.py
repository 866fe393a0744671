"""JSON payloads: API responses and staged lake files.

Bodies and file contents are parsed once into Spark ``VARIANT`` values, and
each order element is cast once into a struct of variant fields (each
product element likewise). The JSON type of every scalar stays visible, so
the conversion rules can treat a number, a quoted number and a boolean
differently (see :mod:`cartlytics.functions.convert`); a JSON null stays
distinguishable from an absent key; an element that is not an object comes
out null. Validation of every order and product runs as higher-order
functions inside the row of its response or file: no explode and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlytics.functions.convert import (
    gap_from_json,
    int_from_json,
    json_field,
    json_is_missing,
    json_type,
    text_from_json,
)
from cartlytics.functions.text import is_blank_after_strip, text_or
from cartlytics.operators.cleaning import clean_product, converted_order_columns, with_order_features
from cartlytics.operators.spread import spread_by
from cartlytics.schemas import CLEAN_PRODUCT_SCHEMA, ORDER_INT_FIELDS, PRODUCT_INT_FIELDS

# Keys read from an order object and from a product object.
ORDER_KEYS = [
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
    "products",
]
PRODUCT_KEYS = [
    "product_id",
    "product_name",
    "aisle_id",
    "aisle",
    "department_id",
    "department",
    "add_to_cart_order",
    "reordered",
    "is_reordered",
]


def _struct_of_variants(keys: list[str]) -> str:
    return "struct<" + ", ".join(f"`{k}`: variant" for k in keys) + ">"


ORDER_FIELDS = _struct_of_variants(ORDER_KEYS)
PRODUCT_FIELDS = _struct_of_variants(PRODUCT_KEYS)


def _is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def _is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def _keep_last_of_repeated_keys(df: DataFrame) -> None:
    """Let the session's JSON parser accept an object that repeats a key, with the last value."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _sum(arr: Column, value) -> Column:
    return F.aggregate(arr, F.lit(0), lambda acc, x: acc + value(x))


def _orders_of(array_variant: Column) -> Column:
    """An ``array<variant>`` of orders as an array of order field structs
    (null elements for non-objects); null stays null."""
    arr = F.try_variant_get(array_variant, "$", "array<variant>")
    return F.transform(arr, lambda o: F.try_variant_get(o, "$", ORDER_FIELDS))


def _products_of(order: Column) -> Column:
    """The order's products as product field structs (null elements for
    non-objects); empty when the key is absent, null or not an array."""
    arr = F.try_variant_get(order["products"], "$", f"array<{PRODUCT_FIELDS}>")
    return F.coalesce(arr, F.array().cast(f"array<{PRODUCT_FIELDS}>"))


def _products_shape_bad(order: Column) -> Column:
    products = order["products"]
    return ~json_is_missing(products) & ~_is_array(products)


def _int_bad_count(fields: Column, names: dict[str, str]) -> Column:
    total = F.lit(0)
    for f, t in names.items():
        total = total + int_from_json(fields[f], t).isNull().cast("int")
    return total


# --------------------------------------------------------------- API responses

# Outcome of one API call, first that applies.
API_OUTCOMES = ["no_response", "http_error", "not_json", "not_object", "bad_orders", "bad_products", "bad_value", "ok"]


def _api_name(p: Column) -> Column:
    return text_from_json(p["product_name"])


def _api_kept(p: Column) -> Column:
    return p.isNotNull() & ~is_blank_after_strip(_api_name(p))


def _api_product_bad(p: Column) -> Column:
    """Unconvertible values of one product element. Only kept products are
    converted, so a nameless product never fails its order; a name that is
    neither text nor missing cannot be stripped and fails."""
    name = p["product_name"]
    bad_name = ~json_is_missing(name) & (json_type(name) != F.lit("STRING"))
    return (
        F.when(p.isNull(), F.lit(1))
        .when(bad_name, F.lit(1))
        .when(_api_kept(p), _int_bad_count(p, PRODUCT_INT_FIELDS))
        .otherwise(F.lit(0))
    )


def _api_order_bad(o: Column) -> Column:
    """Unconvertible values of one order element, products included."""
    gap_bad = gap_from_json(o["days_since_prior_order"]).isNull().cast("int")
    total = (
        _int_bad_count(o, ORDER_INT_FIELDS)
        + gap_bad
        + _products_shape_bad(o).cast("int")
        + _sum(_products_of(o), _api_product_bad)
    )
    return F.when(o.isNull(), F.lit(1)).otherwise(total)


def parse_api_responses(responses: DataFrame) -> DataFrame:
    """Classify every API response and keep its orders.

    Columns: ``response_id``, ``fetched_at``, ``outcome``, ``n_received`` (order
    elements in the body), ``n_orders`` (orders a successful run stages, else
    0) and ``orders`` (order field structs, null unless the outcome is ``ok``).

    Bodies compress so well that few tasks read them all, and reading them as JSON takes
    far longer than moving them. So they are dealt over all tasks first.
    """
    _keep_last_of_repeated_keys(responses)
    status = F.col("status_code")
    v = F.col("_v")
    orders_v = json_field(v, "orders")
    orders = F.col("_orders")
    null_products = _sum(
        orders, lambda o: F.when(F.coalesce(F.is_variant_null(o["products"]), F.lit(False)), 1).otherwise(0)
    )
    bad_values = _sum(orders, _api_order_bad)
    outcome = (
        F.when(status.isNull(), F.lit("no_response"))
        .when((status < 200) | (status > 299), F.lit("http_error"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~_is_object(v), F.lit("not_object"))
        .when(orders_v.isNotNull() & ~_is_array(orders_v), F.lit("bad_orders"))
        .when(null_products > 0, F.lit("bad_products"))
        .when(bad_values > 0, F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    parsed = spread_by(responses.select("response_id", "fetched_at", "status_code", "body"), "response_id").select(
        "response_id", "fetched_at", "status_code", F.try_parse_json("body").alias("_v")
    )
    empty = F.array().cast(f"array<{ORDER_FIELDS}>")
    with_orders = parsed.withColumn("_orders", F.coalesce(_orders_of(orders_v), empty))
    result = with_orders.withColumn("outcome", outcome)
    ok = F.col("outcome") == F.lit("ok")
    return result.select(
        "response_id",
        "fetched_at",
        "outcome",
        F.size("_orders").cast("bigint").alias("n_received"),
        F.when(ok, F.size("_orders")).otherwise(F.lit(0)).cast("bigint").alias("n_orders"),
        F.when(ok, F.col("_orders")).alias("orders"),
    )


def profile_api_fields(responses: DataFrame) -> DataFrame:
    """Every field that the API sends, and the JSON types of its values.

    Covers successful responses whose body is a JSON object. ``level`` is ``envelope`` (the
    body), ``order`` or ``product``; ``n_values`` counts the level's objects by the type of the
    field's value. Objects without a field that others have count as ``absent``.
    """
    _keep_last_of_repeated_keys(responses)
    none = F.array().cast("array<variant>")
    members = lambda v, name: F.filter(F.coalesce(F.try_variant_get(v, f"$.{name}", "array<variant>"), none), _is_object)
    bodies = (
        spread_by(responses.where(F.col("status_code").between(200, 299)).select("response_id", "body"), "response_id")
        .select(F.try_parse_json("body").alias("body"))
        .where(_is_object(F.col("body")))
        .withColumn("orders", members(F.col("body"), "orders"))
        .withColumn("products", F.flatten(F.transform("orders", lambda o: members(o, "products"))))
    )
    levels = F.create_map(
        F.lit("envelope"), F.array("body"), F.lit("order"), F.col("orders"), F.lit("product"), F.col("products")
    )
    objects = bodies.select(F.explode(levels).alias("level", "objects")).select("level", F.explode("objects").alias("object"))
    # One entry without a name stands for the object itself.
    entries = F.map_entries(F.try_variant_get("object", "$", "map<string, variant>"))
    named = F.transform(entries, lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("kind")))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("").alias("kind")))
    kind = F.col("kind")
    json_kind = (
        F.when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .otherwise("number")
    )
    counts = (
        objects.select("level", F.inline(F.concat(itself, named)))
        .groupBy("level", "field", json_kind.alias("json_type"))
        .agg(F.count(F.lit(1)).alias("n_values"))
    )
    fields = counts.groupBy("level", "field").agg(
        F.sum("n_values").alias("n_present"), F.collect_list(F.struct("json_type", "n_values")).alias("types")
    )
    n_objects = F.max(F.when(F.col("field").isNull(), F.col("n_present"))).over(Window.partitionBy("level"))
    absent = F.array(F.struct(F.lit("absent").alias("json_type"), (F.col("n_objects") - F.col("n_present")).alias("n_values")))
    return (
        fields.withColumn("n_objects", n_objects)
        .where(F.col("field").isNotNull())
        .select("level", "field", F.inline(F.concat("types", absent)))
        .where(F.col("n_values") > 0)
    )


def _api_products_clean(o: Column) -> Column:
    kept = F.filter(_products_of(o), _api_kept)
    cleaned = F.transform(
        kept,
        lambda p: clean_product(
            {f: int_from_json(p[f], t) for f, t in PRODUCT_INT_FIELDS.items()},
            _api_name(p),
            text_from_json(p["aisle"]),
            text_from_json(p["department"]),
        ),
    )
    return cleaned.cast(T.ArrayType(CLEAN_PRODUCT_SCHEMA))


def clean_api_orders(parsed: DataFrame) -> DataFrame:
    """One clean nested order per order element of every successful response,
    with ``response_id``, ``fetched_at`` and the element's ``position``."""
    exploded = parsed.where(F.col("outcome") == "ok").select(
        "response_id", "fetched_at", F.posexplode("orders").alias("position", "o")
    )
    o = F.col("o")
    ints = {f: int_from_json(o[f], t) for f, t in ORDER_INT_FIELDS.items()}
    gap = gap_from_json(o["days_since_prior_order"])
    eval_set = text_or(text_from_json(o["eval_set"]), "prior")
    cols = converted_order_columns(ints, gap, eval_set, _api_products_clean(o))
    keep = ["response_id", "fetched_at", "position"]
    return with_order_features(exploded.select(*keep, *cols), keep)


# ------------------------------------------------------------------ lake files

LAKE_SHAPES = ["array", "envelope", "invalid"]
LAKE_ORDER_INTS = dict(ORDER_INT_FIELDS, total_products="bigint", is_first_order="smallint")
LAKE_PRODUCT_INTS = dict(PRODUCT_INT_FIELDS, is_reordered="smallint")


def _lake_gap(v: Column) -> Column:
    """Gap as the loader reads it: absent, null, "", 0 and false give 0.0."""
    return gap_from_json(v, falsy_is_zero=True)


def _lake_text(v: Column, default: str) -> Column:
    return text_or(text_from_json(v), default)


def _lake_order_bad(o: Column) -> Column:
    def product_bad(p):
        return F.when(p.isNull(), F.lit(1)).otherwise(_int_bad_count(p, LAKE_PRODUCT_INTS))

    total = (
        _int_bad_count(o, LAKE_ORDER_INTS)
        + _lake_gap(o["days_since_prior_order"]).isNull().cast("int")
        + _products_shape_bad(o).cast("int")
        + _sum(_products_of(o), product_bad)
    )
    return F.when(o.isNull(), F.lit(1)).otherwise(total)


def parse_lake_files(lake: DataFrame) -> DataFrame:
    """Shape and orders of every lake file.

    ``shape`` is ``array`` (a JSON array of orders), ``envelope`` (an object
    whose ``orders`` key, absent meaning none, holds the array) or ``invalid``.
    Columns: ``file_path``, ``modified_at``, ``content``, ``shape``, ``orders``
    (order field structs), ``n_orders``, ``n_lines`` and ``n_bad_values``
    (values a load cannot convert). A product array that is null counts as
    empty.
    """
    _keep_last_of_repeated_keys(lake)
    v = F.col("_v")
    orders_key = json_field(v, "orders")
    shape = (
        F.when(_is_array(v), F.lit("array"))
        .when(_is_object(v) & (orders_key.isNull() | _is_array(orders_key)), F.lit("envelope"))
        .otherwise(F.lit("invalid"))
    )
    empty = F.array().cast(f"array<{ORDER_FIELDS}>")
    orders = (
        F.when(F.col("shape") == "array", _orders_of(v))
        .when(F.col("shape") == "envelope", F.coalesce(_orders_of(orders_key), empty))
        .otherwise(empty)
    )
    parsed = (
        lake.select("file_path", "modified_at", "content", F.try_parse_json(F.col("content")).alias("_v"))
        .withColumn("shape", shape)
        .withColumn("orders", orders)
    )
    return parsed.select(
        "file_path",
        "modified_at",
        "content",
        "shape",
        "orders",
        F.size("orders").cast("bigint").alias("n_orders"),
        _sum(F.col("orders"), lambda o: F.size(_products_of(o))).cast("bigint").alias("n_lines"),
        _sum(F.col("orders"), _lake_order_bad).cast("bigint").alias("n_bad_values"),
    )


def lake_order_rows(parsed: DataFrame, load_time: Column) -> DataFrame:
    """One orders-table row per staged order element: values with defaults only,
    never recomputed; text kept unstripped."""
    o = F.col("o")
    return parsed.select(F.explode("orders").alias("o")).select(
        int_from_json(o["order_id"], "bigint").alias("order_id"),
        int_from_json(o["user_id"], "bigint").alias("user_id"),
        int_from_json(o["order_number"], "bigint").alias("order_number"),
        int_from_json(o["order_dow"], "smallint").alias("order_dow"),
        int_from_json(o["order_hour_of_day"], "smallint").alias("order_hour_of_day"),
        _lake_gap(o["days_since_prior_order"]).cast("float").alias("days_since_prior_order"),
        _lake_text(o["eval_set"], "prior").alias("eval_set"),
        int_from_json(o["total_products"], "bigint").alias("total_products"),
        _lake_text(o["order_day_name"], "unknown").alias("order_day_name"),
        int_from_json(o["is_first_order"], "smallint").alias("is_first_order"),
        _lake_text(o["order_time_category"], "unknown").alias("order_time_category"),
        load_time.alias("ingested_at"),
    )


def lake_line_rows(parsed: DataFrame, load_time: Column) -> DataFrame:
    """One order_products row per product element of every staged order, carrying
    the parent's converted ids; ``is_reordered`` is read, never derived."""
    o = F.col("o")
    with_lines = parsed.select(F.explode("orders").alias("o")).select(
        int_from_json(o["order_id"], "bigint").alias("order_id"),
        int_from_json(o["user_id"], "bigint").alias("user_id"),
        F.explode(_products_of(o)).alias("p"),
    )
    p = F.col("p")
    return with_lines.select(
        "order_id",
        "user_id",
        int_from_json(p["product_id"], "bigint").alias("product_id"),
        _lake_text(p["product_name"], "unknown").alias("product_name"),
        int_from_json(p["aisle_id"], "bigint").alias("aisle_id"),
        _lake_text(p["aisle"], "unknown").alias("aisle"),
        int_from_json(p["department_id"], "bigint").alias("department_id"),
        _lake_text(p["department"], "unknown").alias("department"),
        int_from_json(p["add_to_cart_order"], "bigint").alias("add_to_cart_order"),
        int_from_json(p["reordered"], "smallint").alias("reordered"),
        int_from_json(p["is_reordered"], "smallint").alias("is_reordered"),
        load_time.alias("ingested_at"),
    )
