"""Single pipeline steps as jobs over a folder of tables.

Each job applies one cleaning, feature, parsing or storage rule to the given
data and shows its input next to its output, so that a data team can inspect
what one rule does to real rows (which values it defaults, which it rejects,
which products it drops) without running the whole pipeline. Every job takes
``(spark, tables_dir)`` like :mod:`cartlytics.jobs`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.functions.convert import gap_from_text, int_from_text
from cartlytics.functions.features import day_name, first_order_flag, reordered_flag, time_category
from cartlytics.functions.text import is_blank_after_strip, strip, text_or
from cartlytics.operators import cleaning, flatten, payloads
from cartlytics.plans import ingest
from cartlytics.schemas import ORDER_INT_FIELDS, PRODUCT_INT_FIELDS, RAW_PRODUCT_TEXT_SCHEMA
from cartlytics.session import work_dir
from cartlytics.sinks.warehouse import Warehouse
from cartlytics.sources.tables import read_api_responses, read_lake_files, read_order_feed


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_feed(spark, tables_dir)


def _feed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir).select("batch_id", "order_id", F.posexplode("products").alias("position", "p"))


# ------------------------------------------------------------ order scalars


def clean_impute_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap as received and as cleaned: null becomes 0.0, decimal text its
    value, anything else null (unconvertible)."""
    gap = F.col("days_since_prior_order")
    return _feed(spark, tables_dir).select(
        "batch_id", "order_id", gap.alias("raw_gap"), gap_from_text(gap).cast("float").alias("days_since_prior_order")
    )


def clean_order_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order integers as received and as cleaned (null or "" become 0; signed
    digits with edge white space their value; anything else null)."""
    raw = [F.col(f).alias(f"raw_{f}") for f in ORDER_INT_FIELDS]
    clean = [int_from_text(F.col(f), t).alias(f) for f, t in ORDER_INT_FIELDS.items()]
    return _feed(spark, tables_dir).select("batch_id", *raw, *clean)


def clean_eval_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evaluation split as received and as cleaned: null or "" become prior,
    anything else is kept as it is."""
    return _feed(spark, tables_dir).select(
        "batch_id", "order_id", F.col("eval_set").alias("raw_eval_set"), text_or(F.col("eval_set"), "prior").alias("eval_set")
    )


def feat_day_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday text, weekday number and day name (0 Saturday .. 6 Friday, else unknown)."""
    dow = int_from_text(F.col("order_dow"), "smallint")
    return _feed(spark, tables_dir).select(
        "batch_id", "order_id", F.col("order_dow").alias("raw_order_dow"), dow.alias("order_dow"),
        day_name(dow).alias("order_day_name"),
    )


def feat_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap text, cleaned gap and the first-order flag (1 when the gap is 0)."""
    gap = gap_from_text(F.col("days_since_prior_order"))
    return _feed(spark, tables_dir).select(
        "batch_id", "order_id", F.col("days_since_prior_order").alias("raw_gap"),
        gap.cast("float").alias("days_since_prior_order"), first_order_flag(gap).alias("is_first_order"),
    )


def feat_time_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour text, hour and time of day (morning, afternoon, evening, night)."""
    hour = int_from_text(F.col("order_hour_of_day"), "smallint")
    return _feed(spark, tables_dir).select(
        "batch_id", "order_id", F.col("order_hour_of_day").alias("raw_hour"), hour.alias("order_hour_of_day"),
        time_category(hour).alias("order_time_category"),
    )


def feat_total_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products received and basket size after dropping nameless products."""
    products = F.coalesce(F.col("products"), cleaning.empty_array(RAW_PRODUCT_TEXT_SCHEMA))
    kept = F.filter(products, lambda p: ~is_blank_after_strip(p["product_name"]))
    return _feed(spark, tables_dir).select(
        "batch_id",
        "order_id",
        F.size(products).cast("bigint").alias("products_received"),
        F.size(kept).cast("bigint").alias("total_products"),
    )


# ---------------------------------------------------------------- products


def clean_drop_nameless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product element with its name and whether cleaning keeps it (a
    name that is null, empty or white space only drops the product)."""
    return _feed_products(spark, tables_dir).select(
        "batch_id", "order_id", "position", F.col("p.product_name").alias("raw_product_name"),
        (~is_blank_after_strip(F.col("p.product_name"))).alias("kept"),
    )


def clean_product_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, aisle and department of every kept product, as received and as
    cleaned (stripped; missing aisle and department become unknown first)."""
    p = F.col("p")
    return (
        _feed_products(spark, tables_dir)
        .where(~is_blank_after_strip(p["product_name"]))
        .select(
            "batch_id", "order_id", "position",
            p["product_name"].alias("raw_product_name"), strip(p["product_name"]).alias("product_name"),
            p["aisle"].alias("raw_aisle"), strip(text_or(p["aisle"], "unknown")).alias("aisle"),
            p["department"].alias("raw_department"), strip(text_or(p["department"], "unknown")).alias("department"),
        )
    )


def clean_product_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product integers of every element, as received and as cleaned."""
    p = F.col("p")
    raw = [p[f].alias(f"raw_{f}") for f in PRODUCT_INT_FIELDS]
    clean = [int_from_text(p[f], t).alias(f) for f, t in PRODUCT_INT_FIELDS.items()]
    return _feed_products(spark, tables_dir).select("batch_id", "order_id", "position", *raw, *clean)


def feat_is_reordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reorder value as received, as an integer, and the flag (1 only for 1)."""
    p = F.col("p")
    reordered = int_from_text(p["reordered"], "smallint")
    return _feed_products(spark, tables_dir).select(
        "batch_id", "order_id", "position", p["reordered"].alias("raw_reordered"), reordered.alias("reordered"),
        reordered_flag(reordered).alias("is_reordered"),
    )


# ------------------------------------------------------------ flatten, stamp


def _clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_feed_orders(_feed(spark, tables_dir))


def flatten_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders-table rows of every valid feed order, with one load time."""
    return flatten.to_orders(_clean_feed(spark, tables_dir), ingest.load_time_now())


def flatten_order_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_products rows of every kept product of every valid feed order."""
    return flatten.to_order_products(_clean_feed(spark, tables_dir), ingest.load_time_now())


def stamp_ingested_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tables of one load carry one load time: per table, its distinct
    load times and rows."""
    clean = _clean_feed(spark, tables_dir).checkpoint()
    when = ingest.load_time_now()
    o = flatten.to_orders(clean, when).groupBy("ingested_at").agg(F.count(F.lit(1)).alias("n_rows"))
    p = flatten.to_order_products(clean, when).groupBy("ingested_at").agg(F.count(F.lit(1)).alias("n_rows"))
    return o.select(F.lit("orders").alias("table_name"), "ingested_at", "n_rows").unionByName(
        p.select(F.lit("order_products").alias("table_name"), "ingested_at", "n_rows")
    )


# ---------------------------------------------------------- parse and store


def src_unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order element of every successful API response, as JSON."""
    parsed = payloads.parse_api_responses(read_api_responses(spark, tables_dir))
    return parsed.where(F.col("outcome") == "ok").select(
        "response_id", F.posexplode("orders").alias("position", "o")
    ).select("response_id", "position", F.to_json("o").alias("order_json"))


def src_array_or_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order element of every lake file, bare array or envelope, as JSON."""
    parsed = payloads.parse_lake_files(read_lake_files(spark, tables_dir))
    return parsed.select("file_path", "shape", F.posexplode("orders").alias("position", "o")).select(
        "file_path", "shape", "position", F.to_json("o").alias("order_json")
    )


def sink_stage_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every successful API run into a fresh lake folder and profile the
    staged files as a load would read them."""
    lake = work_dir(spark, "staged")
    ingest.fetch_and_stage(spark, read_api_responses(spark, tables_dir), lake)
    staged = ingest.read_lake_dir(spark, lake)
    return ingest.inspect_lake_files(staged).select(
        F.regexp_extract("file_path", r"([^/]+)$", 1).alias("file_name"), "shape", "n_orders", "n_lines"
    )


def sink_sorted_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the lake into a fresh warehouse and show how the orders table is
    laid out: per stored file, its rows and its first and last (user, order)."""
    wh = Warehouse(database=f"served_{uuid.uuid4().hex[:10]}", location=work_dir(spark, "warehouse"))
    ingest.load_lake(spark, read_lake_files(spark, tables_dir), wh)
    key = F.struct("user_id", "order_id")
    return (
        spark.table(wh.stored(wh.orders))
        .select(F.col("_metadata.file_name").alias("file_name"), key.alias("k"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("k").alias("first"), F.max("k").alias("last"))
        .select(
            "file_name", "n_rows",
            F.col("first.user_id").alias("first_user_id"), F.col("first.order_id").alias("first_order_id"),
            F.col("last.user_id").alias("last_user_id"), F.col("last.order_id").alias("last_order_id"),
        )
        .orderBy("first_user_id", "first_order_id")
    )

