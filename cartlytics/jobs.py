"""Named reports as jobs over a folder of tables.

Every function here takes a ``SparkSession`` and the folder holding the
tables (one ``<name>.parquet`` each) and returns the report as a lazy
DataFrame. They are thin: reading is in :mod:`cartlytics.sources`, the logic
in :mod:`cartlytics.plans`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartlytics.operators import payloads
from cartlytics.plans import approximate, baskets, catalogue, cube, dashboard, habits, history, ingest, mining, models, quality, repair, runs, snapshot
from cartlytics.schemas import CLEAN_ORDER_SCALARS
from cartlytics.session import work_dir
from cartlytics.sinks.warehouse import Warehouse, describe_tables, ensure_tables, full_refresh
from cartlytics.streaming import feed as feed_streams
from cartlytics.streaming import live_sales
from cartlytics.sources.tables import (
    ORDER_FEED_TABLE,
    read_api_responses,
    read_lake_files,
    read_order_feed,
    read_order_products,
    read_orders,
)


def _o(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_orders(spark, tables_dir)


def _p(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_products(spark, tables_dir)


# Orders table.
def orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.orders_per_day(_o(spark, tables_dir))


def first_vs_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.first_vs_repeat(_o(spark, tables_dir))


def peak_hours_first_seven(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.peak_hours_first_seven(_o(spark, tables_dir))


def peak_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.peak_hour_per_day(_o(spark, tables_dir))


def order_interval_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.order_interval_buckets(_o(spark, tables_dir))


def overview_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.overview_metrics(_o(spark, tables_dir))


def orders_per_local_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.orders_per_local_weekday(_o(spark, tables_dir))


def orders_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.orders_per_hour(_o(spark, tables_dir))


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.basket_size_histogram(_o(spark, tables_dir))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.top_users(_o(spark, tables_dir))


def user_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.user_order_summary(_o(spark, tables_dir))


def busiest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.busiest_days(_o(spark, tables_dir))


def orders_per_time_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.orders_per_time_category(_o(spark, tables_dir))


def hour_weekday_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.hour_weekday_heatmap(_o(spark, tables_dir))


def orders_by_eval_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.orders_by_eval_set(_o(spark, tables_dir))


# Lines table.
def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.top_products(_p(spark, tables_dir))


def department_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.department_sales(_p(spark, tables_dir))


def department_reorder_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.department_reorder_rate(_p(spark, tables_dir))


def department_reorder_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.department_reorder_summary(_p(spark, tables_dir))


def department_raw_reorder_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.department_raw_reorder_rate(_p(spark, tables_dir))


def department_cart_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.department_cart_position(_p(spark, tables_dir))


def first_in_cart_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.first_in_cart_products(_p(spark, tables_dir))


def department_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.department_profile(_p(spark, tables_dir))


def top_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.top_departments(_p(spark, tables_dir))


def top_products_with_reorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.top_products_with_reorders(_p(spark, tables_dir))


def top_aisles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.top_aisles(_p(spark, tables_dir))


def department_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.department_scorecard(_p(spark, tables_dir))


def product_reorder_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.product_reorder_rates(_p(spark, tables_dir))


def aisle_reorder_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.aisle_reorder_rates(_p(spark, tables_dir))


def user_product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.user_product_history(_p(spark, tables_dir))


# Orders joined to lines.
def basket_size_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_size_by_day(_o(spark, tables_dir), _p(spark, tables_dir))


def basket_size_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_size_by_time(_o(spark, tables_dir), _p(spark, tables_dir))


def first_vs_repeat_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.first_vs_repeat_basket(_o(spark, tables_dir), _p(spark, tables_dir))


def loyalty_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.loyalty_funnel(_o(spark, tables_dir), _p(spark, tables_dir))


def first_order_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.first_order_departments(_o(spark, tables_dir), _p(spark, tables_dir))


def time_category_department_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.time_category_department_mix(_o(spark, tables_dir), _p(spark, tables_dir))


def weekday_reorder_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.weekday_reorder_rate(_o(spark, tables_dir), _p(spark, tables_dir))


def basket_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_consistency_check(_o(spark, tables_dir), _p(spark, tables_dir))


# Checks after a load.
def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_row_counts(_o(spark, tables_dir), _p(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.preview_rows(_o(spark, tables_dir))


def dedupe_basket_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_basket_orders(_o(spark, tables_dir))


def table_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_quality_report(_o(spark, tables_dir), _p(spark, tables_dir))


# Approximate numbers.
def approx_distinct_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_users_by_day(_o(spark, tables_dir))


def approx_basket_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_basket_size_quantiles(_o(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_top_products(_p(spark, tables_dir))


# Fetch task over recorded API responses.
def validate_api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.validate_api_responses(read_api_responses(spark, tables_dir))


def fetch_clean_stage_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the orders of every successful response, stage each run as one JSON
    batch under a fresh folder of the session's checkpoint storage, and return
    the clean orders (materialised once, then staged from that copy). The folder
    ``run_report`` beside the batches tells how many orders each run received and
    cleaned."""
    responses = read_api_responses(spark, tables_dir)
    parsed = payloads.parse_api_responses(responses).checkpoint()
    clean = payloads.clean_api_orders(parsed).checkpoint()
    root = work_dir(spark, "fetch")
    ingest.stage_batches(spark, parsed, clean, f"{root}/lake")
    ingest.fetch_run_report(parsed).write.parquet(f"{root}/run_report")
    return clean.select("response_id", *CLEAN_ORDER_SCALARS, "products")


def profile_api_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.profile_api_fields(read_api_responses(spark, tables_dir))


def refresh_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every recorded API call into a fresh lake and warehouse; return the report of all runs."""
    root = work_dir(spark, "refresh_runs")
    wh = Warehouse(database=f"served_{uuid.uuid4().hex[:10]}", location=f"{root}/warehouse")
    return history.refresh_run_history(spark, read_api_responses(spark, tables_dir), f"{root}/lake", wh)


def fetch_runs_with_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the recorded API answers as runs with one retry each; stage what they obtain in a fresh lake."""
    return runs.fetch_runs_with_retry(spark, read_api_responses(spark, tables_dir), f"{work_dir(spark, 'runs')}/lake")


# Raw order feed.
def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.order_version_history(read_order_feed(spark, tables_dir))


def quarantine_feed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.quarantine_feed_batches(read_order_feed(spark, tables_dir))


def clean_feed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.clean_feed_orders(read_order_feed(spark, tables_dir))


def upsert_feed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into a fresh keyed table and return the table."""
    table = f"latest_orders_{uuid.uuid4().hex[:10]}"
    return ingest.upsert_feed_orders(spark, read_order_feed(spark, tables_dir), table, work_dir(spark, table))


# Load task over the pending lake files.
def inspect_lake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.inspect_lake_files(read_lake_files(spark, tables_dir))


def _load_all_lake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(database=f"served_{uuid.uuid4().hex[:10]}", location=work_dir(spark, "warehouse"))
    metrics = ingest.load_lake(spark, read_lake_files(spark, tables_dir), wh)
    return wh, metrics


def load_lake_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every lake file into a fresh warehouse; return the orders table."""
    wh, _ = _load_all_lake_files(spark, tables_dir)
    return spark.table(wh.orders)


def load_lake_order_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every lake file into a fresh warehouse; return the order_products table."""
    wh, _ = _load_all_lake_files(spark, tables_dir)
    return spark.table(wh.order_products)


def load_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every lake file into a fresh warehouse; return the run's metrics."""
    _, metrics = _load_all_lake_files(spark, tables_dir)
    return ingest.metrics_frame(spark, metrics)


# Streams over the raw order feed, read as a file stream of the feed table.
def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_streams.read_feed_stream(spark, tables_dir, file_glob=f"{ORDER_FEED_TABLE}.parquet")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_orders_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed to the end; return rows and distinct orders per ten-minute window."""
    root = work_dir(spark, "orders_per_window")
    _drain(feed_streams.start_orders_per_window(_feed_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return feed_streams.orders_per_window(spark, f"{root}/out")


def stream_dedup_feed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed to the end; return the first arrival of every order id."""
    root = work_dir(spark, "first_arrivals")
    _drain(feed_streams.start_first_arrivals(_feed_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return feed_streams.first_arrivals(spark, f"{root}/out")


def stream_department_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed to the end; return the line count per department."""
    root = work_dir(spark, "department_totals")
    _drain(feed_streams.start_department_totals(_feed_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return feed_streams.department_totals(spark, f"{root}/out")


def stream_refresh_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh stream over the whole feed; return the served orders table."""
    root = work_dir(spark, "refresh")
    wh = Warehouse(database=f"served_{uuid.uuid4().hex[:10]}", location=f"{root}/warehouse")
    ensure_tables(spark, wh)
    feed = _feed_stream(spark, tables_dir)
    _drain(feed_streams.start_refresh(spark, feed, f"{root}/state", wh, f"{root}/checkpoint", {"availableNow": True}))
    return spark.table(wh.orders)


def stream_live_department_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed to the end; return the orders and lines of every department."""
    root = work_dir(spark, "live_sales")
    _drain(live_sales.start_live_sales(_feed_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return live_sales.live_sales(spark, f"{root}/out")


# Both served tables.
def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cube.dashboard_cube(_o(spark, tables_dir), _p(spark, tables_dir))


def repair_served_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair both tables, write them into a fresh warehouse together, and return the orders table."""
    orders = _o(spark, tables_dir)
    lines = repair.repair_lines(orders, _p(spark, tables_dir)).checkpoint()
    wh = Warehouse(database=f"served_{uuid.uuid4().hex[:10]}", location=work_dir(spark, "warehouse"))
    full_refresh(spark, wh, repair.repair_orders(orders, lines), lines, count_rows=False)
    return spark.table(wh.orders)


def next_basket_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return habits.next_basket_training_set(_o(spark, tables_dir), _p(spark, tables_dir))


def product_substitutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return habits.product_substitutes(_o(spark, tables_dir), _p(spark, tables_dir))


# Market-basket mining.
def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.product_pair_counts(_p(spark, tables_dir))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.association_rules(_p(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.frequent_itemsets(_p(spark, tables_dir))


# Models.
def reorder_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = models.reorder_probability_model(_o(spark, tables_dir), _p(spark, tables_dir))
    return scored.select("order_id", "product_id", "reorder_probability")


def next_basket_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.next_basket_products(_o(spark, tables_dir), _p(spark, tables_dir))


def recommend_new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.recommend_new_products(_o(spark, tables_dir), _p(spark, tables_dir))


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.user_segments(_o(spark, tables_dir), _p(spark, tables_dir))


# Publishing.
def build_product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write product, aisle and department tables to a fresh folder; return the products."""
    return catalogue.build_product_catalogue(spark, _p(spark, tables_dir), work_dir(spark, "catalogue"))


def dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute every dashboard question, publish them as one dataset in a fresh
    folder, and return what was published."""
    path, name = work_dir(spark, "dashboard_snapshot"), f"shared_{uuid.uuid4().hex[:10]}"
    orders, lines = _o(spark, tables_dir), _p(spark, tables_dir)
    shared = snapshot.share_rows(orders, lines, name, work_dir(spark, name))
    snapshot.publish_snapshot(snapshot.dashboard_snapshot(orders, lines, shared), path)
    for table in (f"{name}_orders", f"{name}_lines"):
        spark.sql(f"DROP TABLE {table}")
    return spark.read.parquet(path).select("published_at", "question", "position", "row")


def describe_served_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every lake file into a fresh warehouse and describe its two tables:
    one row per column with its type, nullability and comment."""
    wh, _ = _load_all_lake_files(spark, tables_dir)
    return describe_tables(spark, wh)


# Further reports.
def product_reorder_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.product_reorder_interval(_o(spark, tables_dir), _p(spark, tables_dir))


def department_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.department_hour_heatmap(_o(spark, tables_dir), _p(spark, tables_dir))


def user_retention_by_order_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.user_retention_by_order_number(_o(spark, tables_dir))


def aisle_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.aisle_pair_counts(_p(spark, tables_dir))


def stream_batch_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed to the end; return every batch's rows, bad values, first
    arrival and whether it is quarantined."""
    root = work_dir(spark, "batch_quality")
    _drain(feed_streams.start_batch_quality(_feed_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return feed_streams.batch_quality(spark, f"{root}/out")


def early_cart_department_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.early_cart_department_mix(_p(spark, tables_dir))


def repeat_purchase_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.repeat_purchase_cycle(_o(spark, tables_dir), _p(spark, tables_dir))


def aisle_reorder_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.aisle_reorder_interval(_o(spark, tables_dir), _p(spark, tables_dir))
