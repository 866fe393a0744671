"""Consume staged lake files as a stream, loading each file exactly once.

The file stream source records every file it hands out in the query
checkpoint, so a file is offered to exactly one refresh, also across a stop
and restart; files are offered oldest first by modification time. Each
refresh replaces both served tables with the files it received and appends
one row per file to the load log. An unreadable file is logged as rejected with
its reason and left out; the other files of its refresh are loaded.

Files are acknowledged only after their refresh has committed, by moving them
into an archive folder at the start of the next micro-batch (or with
:func:`finish_archive` once the stream stops), as Spark's own source clean-up
does: a replayed micro-batch always finds its files. Rejected files stay in the
lake for inspection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlytics.operators import payloads
from cartlytics.plans import ingest
from cartlytics.sinks import changelog
from cartlytics.sinks import files as files_io
from cartlytics.sinks.warehouse import Warehouse, full_refresh

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?"  # a URI scheme, as Spark reports file paths
LOAD_LOG_SCHEMA = "file_path string, orders_loaded bigint, lines_loaded bigint"


def relative_path(file_path: Column, lake_dir: str) -> Column:
    """A file's path relative to the lake folder, whatever URI form the source uses."""
    root = files_io.without_scheme(lake_dir).rstrip("/") + "/"
    plain = F.regexp_replace(file_path, _SCHEME, "")
    return F.when(plain.startswith(root), F.substring(plain, len(root) + 1, 1 << 30)).otherwise(plain)


def read_lake_stream(spark: SparkSession, lake_dir: str, files_per_refresh: int | None = None) -> DataFrame:
    """Lake files under ``lake_dir`` as a stream of whole files, oldest first.
    By default a refresh takes every pending file, as the batch load does;
    ``files_per_refresh`` caps it. Columns: ``source_path`` (as the file
    system names it), ``file_path`` (relative to the lake), ``modified_at``,
    ``content``."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", True)
    )
    if files_per_refresh:
        reader = reader.option("maxFilesPerTrigger", files_per_refresh)
    files = reader.load(lake_dir)
    source = F.col("_metadata.file_path")
    return files.select(
        source.alias("source_path"),
        relative_path(source, lake_dir).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


PENDING_SCHEMA = "source_path string"


def _archive_committed(spark: SparkSession, pending_dir: str, epoch_id: int, lake_dir: str, archive_dir: str) -> None:
    """Archive the files loaded by micro-batch ``epoch_id``, which has committed.
    Files already moved are skipped, so repeating this is harmless."""
    folder = changelog.epoch_path(pending_dir, epoch_id)
    if epoch_id < 0 or not files_io.exists(spark, folder):
        return
    paths = [r["source_path"] for r in spark.read.parquet(folder).collect()]
    files_io.archive(spark, [p for p in paths if files_io.exists(spark, p)], lake_dir, archive_dir)


def _refresh_files(spark: SparkSession, wh: Warehouse, state_dir: str, lake_dir: str, archive_dir: str | None):
    log_dir, rejected_dir, pending_dir = f"{state_dir}/load_log", f"{state_dir}/rejected", f"{state_dir}/pending"

    def apply(files: DataFrame, epoch_id: int) -> None:
        # A micro-batch starts only after the previous one committed, so its logs can
        # be compacted and its files moved now: a replay of this batch needs neither.
        for log in (log_dir, rejected_dir):
            changelog.compact(spark, log, epoch_id, changelog.newest(["file_path"]))
        if archive_dir:
            _archive_committed(spark, pending_dir, epoch_id - 1, lake_dir, archive_dir)
        files = files.persist()
        try:
            reason = F.when(F.col("shape") == "invalid", "unreadable file").when(
                F.col("n_bad_values") > 0, F.concat(F.col("n_bad_values").cast("string"), F.lit(" unconvertible value(s)"))
            )
            judged = payloads.parse_lake_files(files).select("file_path", reason.alias("reason"))
            changelog.write_epoch(judged.where(F.col("reason").isNotNull()), epoch_id, rejected_dir)
            rejected = changelog.read_log(spark, rejected_dir).where(F.col(changelog.EPOCH) == epoch_id)
            good = files.join(rejected.select("file_path"), "file_path", "left_anti")
            if good.isEmpty():
                return
            batch = ingest.prepare_lake_batch(good, ingest.load_time_now())
            full_refresh(spark, wh, batch.orders, batch.lines, count_rows=False)
            log = batch.files.select(
                "file_path",
                F.col("n_orders").alias("orders_loaded"),
                F.col("n_lines").alias("lines_loaded"),
            )
            changelog.write_epoch(log, epoch_id, log_dir)
            changelog.write_epoch(good.select("source_path"), epoch_id, pending_dir)
        finally:
            files.unpersist()

    return apply


def finish_archive(spark: SparkSession, state_dir: str, lake_dir: str, archive_dir: str) -> None:
    """After the stream has stopped, archive every loaded file still in the lake
    (the last micro-batch's files are otherwise moved by the next run)."""
    pending = f"{state_dir}/pending"
    if not files_io.exists(spark, pending):
        return
    paths = [r["source_path"] for r in spark.read.parquet(pending).select("source_path").collect()]
    files_io.archive(spark, [p for p in paths if files_io.exists(spark, p)], lake_dir, archive_dir)


def start_lake_loader(
    spark: SparkSession,
    lake_dir: str,
    wh: Warehouse,
    state_dir: str,
    archive_dir: str | None = None,
    files_per_refresh: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start loading the lake as a stream. ``state_dir`` holds the checkpoint,
    the load log and the rejected-file log."""
    changelog.ensure_log(spark, f"{state_dir}/load_log", LOAD_LOG_SCHEMA)
    changelog.ensure_log(spark, f"{state_dir}/rejected", "file_path string, reason string")
    stream = read_lake_stream(spark, lake_dir, files_per_refresh)
    sink = _refresh_files(spark, wh, state_dir, lake_dir, archive_dir)
    return (
        stream.writeStream.queryName("lake_loader")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(sink)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def load_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per loaded file: orders and lines it contributed."""
    return changelog.latest(spark, f"{state_dir}/load_log", ["file_path"]).select(
        "file_path", "orders_loaded", "lines_loaded"
    )
