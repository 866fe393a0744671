"""The two tasks of the pipeline, as Spark jobs.

**Fetch** (``fetch_clean_stage_orders``): classify every API response, clean
and enrich the orders of the successful ones, and stage each successful run
as one JSON batch named ``orders_<yyyyMMdd_HHmmss>`` after its fetch time.
A non-2xx, unparsable or unconvertible response is a failed run that stages
nothing; it never fails the job.

**Load** (``load_lake``): read every pending lake file, check them all, and
replace both served tables with one row per staged order and one per staged
product, sharing one load time. Nothing is deduplicated: content staged twice
loads twice. No files leaves the tables unchanged; any unreadable file fails
the load before a table is touched.

The raw order feed has its own cleaner with a quarantine of batches that
hold unconvertible values, and an upsert that keeps the latest version of
each order.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.operators import cleaning, payloads
from cartlytics.schemas import CLEAN_ORDER_SCALARS
from cartlytics.sinks import files as files_io
from cartlytics.sinks.warehouse import Warehouse, ensure_tables, full_refresh

log = logging.getLogger(__name__)

STAGE_PREFIX = "orders_"
STAGE_TIME_FORMAT = "yyyyMMdd_HHmmss"


# ----------------------------------------------------------------------- fetch


def validate_api_responses(responses: DataFrame) -> DataFrame:
    """Outcome of every API response and the number of orders its run stages."""
    return payloads.parse_api_responses(responses).select("response_id", "outcome", "n_orders")


def fetch_clean_stage_orders(responses: DataFrame) -> DataFrame:
    """Clean nested orders of every successful response, one row per order element."""
    clean = payloads.clean_api_orders(payloads.parse_api_responses(responses))
    return clean.select("response_id", *CLEAN_ORDER_SCALARS, "products")


def fetch_run_report(parsed: DataFrame) -> DataFrame:
    """Per API call (from :func:`payloads.parse_api_responses`): its outcome,
    the orders received in the body and the orders cleaned; a failed run
    cleans none."""
    return parsed.select(
        "response_id",
        "fetched_at",
        "outcome",
        F.col("n_received").alias("orders_received"),
        F.col("n_orders").alias("orders_cleaned"),
    )


def batch_name(fetched_at: Column) -> Column:
    """``orders_<yyyyMMdd_HHmmss>`` of a fetch time."""
    return F.concat(F.lit(STAGE_PREFIX), F.date_format(fetched_at, STAGE_TIME_FORMAT))


def stage_batches(spark: SparkSession, parsed: DataFrame, clean: DataFrame, lake_dir: str) -> list[str]:
    """Stage every successful run as one UTF-8 JSON file
    ``<lake_dir>/orders_<yyyyMMdd_HHmmss>.json`` holding the array of its clean
    orders, in body order (a run without orders stages ``[]``). Returns the
    staged paths.

    One run is one API body, so its array is bounded by the body's size; the
    runs are written in parallel into a hidden staging folder (invisible to
    lake readers) and then moved into place. Two runs fetched in the same
    second get the response id appended to the name.
    """
    order_json = F.to_json(F.struct(*CLEAN_ORDER_SCALARS, "products"))
    arrays = clean.groupBy("response_id").agg(
        F.array_sort(F.collect_list(F.struct("position", order_json.alias("json")))).alias("items")
    )
    runs = parsed.where(F.col("outcome") == "ok").select("response_id", batch_name(F.col("fetched_at")).alias("batch"))
    files = runs.join(arrays, "response_id", "left").select(
        "batch",
        "response_id",
        F.concat(
            F.lit("["),
            F.coalesce(F.array_join(F.transform("items", lambda x: x["json"]), ",\n"), F.lit("")),
            F.lit("]"),
        ).alias("value"),
    )
    staging = f"{lake_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    # Nobody reads the staging folder, so each task puts its own files there; the driver would do so one by one.
    write = files.repartition("response_id").write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    write.partitionBy("batch", "response_id").text(staging)
    written = sorted(files_io.matching(spark, f"{staging}/batch=*/response_id=*/*.txt"))
    by_batch: dict[str, list[tuple[str, str]]] = {}
    for path in written:
        batch = re.search(r"batch=([^/]+)", path).group(1)
        response = re.search(r"response_id=([^/]+)", path).group(1)
        by_batch.setdefault(batch, []).append((response, path))
    moves = []
    for batch, items in sorted(by_batch.items()):
        for response, path in items:
            name = batch if len(items) == 1 else f"{batch}_{response}"
            moves.append((path, f"{lake_dir.rstrip('/')}/{name}.json"))
    files_io.move_all(spark, moves, lake_dir)
    return [target for _, target in moves]


def fetch_and_stage(spark: SparkSession, responses: DataFrame, lake_dir: str) -> DataFrame:
    """Run the fetch task: stage the clean orders of every successful run and
    return the per-run report (orders received and cleaned)."""
    parsed = payloads.parse_api_responses(responses).checkpoint()
    stage_batches(spark, parsed, payloads.clean_api_orders(parsed), lake_dir)
    return fetch_run_report(parsed)


# ------------------------------------------------------------------------ feed


def quarantine_feed_batches(feed: DataFrame) -> DataFrame:
    return cleaning.quarantine_feed_batches(feed)


def clean_feed_orders(feed: DataFrame) -> DataFrame:
    return cleaning.clean_feed_orders(feed)


LATEST_ORDERS_DDL = """
  order_id BIGINT, user_id BIGINT, order_number BIGINT, order_dow SMALLINT, order_hour_of_day SMALLINT,
  days_since_prior_order FLOAT, eval_set STRING, total_products BIGINT, order_day_name STRING,
  is_first_order SMALLINT, order_time_category STRING, batch_id BIGINT, received_at TIMESTAMP, id_bucket INT
"""
# The keyed table is stored in this many partitions by a hash of the order id.
ID_BUCKETS = 64


def upsert_feed_orders(spark: SparkSession, feed: DataFrame, table: str, location: str) -> DataFrame:
    """Merge the latest clean version of every feed order into the keyed table
    ``table`` stored at ``location`` (created when missing): new ids are
    inserted, changed ones replaced. Re-running with the same feed changes
    nothing.

    The table is partitioned by a hash of the order id. Only the partitions that hold
    an order of the feed are read, merged and overwritten; the others keep their files.
    The merged rows are checkpointed to reliable storage first, so the overwrite never
    reads the files it replaces. As a partition grows, more tasks write it, each one file of
    the session's advisory partition size.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({LATEST_ORDERS_DDL}) USING parquet "
        f"PARTITIONED BY (id_bucket) LOCATION '{location}'"
    )
    if files_io.exists(spark, location):
        spark.catalog.recoverPartitions(table)
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(ID_BUCKETS)).cast("int")
    updates = cleaning.clean_feed_orders(feed).select(*cleaning.UPSERT_COLUMNS).checkpoint()
    touched = [r[0] for r in updates.select(bucket).distinct().collect()]
    current = spark.table(table).where(F.col("id_bucket").isin(touched)).select(*cleaning.UPSERT_COLUMNS)
    merged = cleaning.latest_version_per_order(current.unionByName(updates)).select(*cleaning.UPSERT_COLUMNS)
    stored = merged.withColumn("id_bucket", bucket).checkpoint().hint("rebalance", "id_bucket")
    overwrite = stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    overwrite.partitionBy("id_bucket").parquet(location)
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.table(table).drop("id_bucket")


# ------------------------------------------------------------------------ lake


def inspect_lake_files(lake: DataFrame) -> DataFrame:
    """Per lake file: its shape, its orders and lines, and the earliest earlier file
    (by modification time, then path) with byte-identical content.

    Copies are found by grouping on a SHA-256 digest and length of the content:
    the earliest copy per digest is a partial aggregate (``min`` over a struct),
    joined back on the digest, so a content staged many times never lands in
    one task as a group.
    """
    parsed = payloads.parse_lake_files(lake)
    keyed = parsed.select(
        "file_path",
        "modified_at",
        "shape",
        "n_orders",
        "n_lines",
        F.sha2(F.col("content"), 256).alias("digest"),
        F.length("content").alias("length"),
    )
    first = keyed.groupBy("digest", "length").agg(
        F.min(F.struct("modified_at", "file_path")).alias("first")
    )
    j = keyed.join(first, ["digest", "length"])
    is_first = F.col("first.file_path") == F.col("file_path")
    return j.select(
        "file_path",
        "shape",
        F.when(F.col("shape") == "invalid", F.lit(0)).otherwise(F.col("n_orders")).cast("bigint").alias("n_orders"),
        F.when(F.col("shape") == "invalid", F.lit(0)).otherwise(F.col("n_lines")).cast("bigint").alias("n_lines"),
        F.when(~is_first, F.col("first.file_path")).alias("duplicate_of"),
    )


class LakeLoadError(RuntimeError):
    """A lake file is not loadable; no table was changed."""


@dataclass(frozen=True)
class LakeBatch:
    """One checked, materialised load batch: both tables' rows and the metrics."""

    orders: DataFrame
    lines: DataFrame
    files: DataFrame
    files_found: int
    orders_read: int
    lines_read: int


def load_time_now() -> dt.datetime:
    """The load time: now, in whole seconds."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def prepare_lake_batch(lake: DataFrame, load_time: dt.datetime) -> LakeBatch:
    """Parse and check every lake file, then materialise both tables' rows.

    The check is one aggregate over all files (shape and unconvertible
    values). If any file is unreadable, :class:`LakeLoadError` is raised
    before anything is written. The rows are checkpointed so both table
    writes read one batch and the raw files are parsed once.
    """
    parsed = payloads.parse_lake_files(lake).cache()
    try:
        stats = parsed.agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum(F.when(F.col("shape") == "invalid", 1)), F.lit(0)).alias("invalid"),
            F.coalesce(F.sum("n_bad_values"), F.lit(0)).alias("bad"),
            F.coalesce(F.sum("n_orders"), F.lit(0)).alias("orders"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).alias("lines"),
        ).first()
        if stats["invalid"] or stats["bad"]:
            raise LakeLoadError(
                f"{stats['invalid']} unreadable file(s) and {stats['bad']} unconvertible value(s); nothing loaded"
            )
        ts = F.lit(load_time).cast("timestamp")
        orders = payloads.lake_order_rows(parsed, ts).checkpoint()
        lines = payloads.lake_line_rows(parsed, ts).checkpoint()
        # Per-file counts, recomputed from the input only where a caller logs them.
        files = payloads.parse_lake_files(lake).select("file_path", "n_orders", "n_lines")
    finally:
        parsed.unpersist()
    return LakeBatch(orders, lines, files, int(stats["files"]), int(stats["orders"]), int(stats["lines"]))


def load_lake(
    spark: SparkSession, lake: DataFrame, wh: Warehouse, load_time: dt.datetime | None = None
) -> dict[str, int]:
    """Run the load task over the pending lake files in ``lake`` (one row per
    file: ``file_path``, ``modified_at``, ``content``) and return its metrics.

    The database and both tables are created if absent. No files: the tables are
    left unchanged. Otherwise both tables are replaced from the same files with
    one load time.
    """
    ensure_tables(spark, wh)
    if lake.isEmpty():
        log.warning("no lake files found; %s and %s stay as they are", wh.orders, wh.order_products)
        return {"files_found": 0, "orders_read": 0, "orders_written": 0, "lines_written": 0}
    batch = prepare_lake_batch(lake, load_time or load_time_now())
    written = full_refresh(spark, wh, batch.orders, batch.lines)
    return {
        "files_found": batch.files_found,
        "orders_read": batch.orders_read,
        "orders_written": written["orders_written"],
        "lines_written": written["lines_written"],
    }


def load_lake_dir(
    spark: SparkSession, lake_dir: str, wh: Warehouse, archive_dir: str | None = None, load_time: dt.datetime | None = None
) -> dict[str, int]:
    """Run the load task over the files pending in ``lake_dir``. After both
    tables are written, the loaded files are moved under ``archive_dir``, keeping
    their path in the lake, so that the next load does not find them; a failed load
    moves nothing. The default archive is the folder ``_loaded`` of the lake, which
    readers skip."""
    lake = read_lake_dir(spark, lake_dir).cache()
    try:
        metrics = load_lake(spark, lake, wh, load_time)
        if metrics["files_found"]:
            paths = sorted(r["file_path"] for r in lake.select("file_path").collect())
            files_io.archive(spark, paths, lake_dir, archive_dir or f"{lake_dir.rstrip('/')}/_loaded")
    finally:
        lake.unpersist()
    return metrics


LOAD_METRICS = ["files_found", "orders_read", "orders_written", "lines_written"]


def metrics_frame(spark: SparkSession, metrics: dict[str, int]) -> DataFrame:
    """The load metrics as rows ``(metric, value)`` in reporting order."""
    rows = [(name, int(metrics[name])) for name in LOAD_METRICS]
    return spark.createDataFrame(rows, "metric string, value bigint")


def read_lake_dir(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pending lake files under ``lake_dir`` (all ``*.json`` files, at any depth)
    as rows ``(file_path, modified_at, size_bytes, content)``. A whole file is
    one row, so one file is read by one task."""
    files = (
        spark.read.format("text")
        .option("wholetext", True)
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", True)
        .load(lake_dir)
    )
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"),
    )

