"""An idempotent changelog for streaming results, with snapshots.

Streaming queries write, per micro-batch, the rows of every key that changed.
``write_epoch`` stores those rows under a folder named after the micro-batch
(``epoch=<id>``) and overwrites that folder, so a micro-batch replayed after a
failure replaces its own output instead of adding to it: together with the query
checkpoint the result is exactly-once.

``compact`` merges what the log says so far into a snapshot every ``SNAPSHOT_EVERY``
micro-batches. Readers take the newest complete snapshot and the epochs since, so
reading costs the same after a thousand micro-batches as after ten. A snapshot
counts once Spark has marked its folder as finished, and no epoch is removed for it:
one that breaks off is ignored, and the log reads as before.

Rows of a key are merged either by taking the newest (``newest``) or by a rule of the
caller's, such as adding up counts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.sinks import files as files_io

EPOCH = "epoch"
#: Micro-batches between two snapshots: the most epochs that a reader has to merge.
SNAPSHOT_EVERY = 50
_SNAPSHOTS = "_snapshots"

#: Turns the rows of a log (with their ``epoch``) into one row per key, of the same columns.
Merge = Callable[[DataFrame], DataFrame]


def epoch_path(path: str, epoch_id: int) -> str:
    """Where one micro-batch's rows are stored."""
    return f"{path.rstrip('/')}/{EPOCH}={int(epoch_id)}"


def write_epoch(df: DataFrame, epoch_id: int, path: str) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(epoch_path(path, epoch_id))


def ensure_log(spark: SparkSession, path: str, schema: str) -> None:
    """Write an empty baseline epoch (-1) so that readers find the log before the
    first micro-batch; rewriting it on every start is harmless."""
    write_epoch(spark.createDataFrame([], schema), -1, path)


def _newest_snapshot(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The first epoch after the newest complete snapshot, and the snapshot's folder."""
    folders = files_io.list_folders(spark, f"{path.rstrip('/')}/{_SNAPSHOTS}")
    reaches = {folder: int(re.search(r"before=(\d+)-[^/]*$", folder).group(1)) for folder in folders}
    for folder in sorted(folders, key=reaches.__getitem__, reverse=True):
        if files_io.exists(spark, f"{folder}/_SUCCESS"):
            return reaches[folder], folder
    return -1, None


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot's rows and every row written since, with their ``epoch``."""
    start, snapshot = _newest_snapshot(spark, path)
    epochs = [f for f in files_io.list_folders(spark, path) if (m := re.search(rf"{EPOCH}=(-?\d+)$", f)) and int(m.group(1)) >= start]
    # The baseline has the columns of the log, also when nothing was written since the snapshot.
    recent = spark.read.option("basePath", path).parquet(*(epochs or [epoch_path(path, -1)]))
    return recent if snapshot is None else recent.unionByName(spark.read.parquet(snapshot))


def newest(keys: list[str]) -> Merge:
    """Keep the newest row of every key (``max_by`` over the epoch: a partial aggregate)."""

    def merge(log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in keys and c != EPOCH]
        rows = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("v"), F.max(EPOCH).alias(EPOCH))
        return rows.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values], EPOCH)

    return merge


def latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row of every key."""
    return newest(keys)(read_log(spark, path)).drop(EPOCH)


def compact(spark: SparkSession, path: str, epoch_id: int, merge: Merge) -> None:
    """When a snapshot is due, merge all epochs before ``epoch_id`` into one.

    To be called by micro-batch ``epoch_id`` before it writes: all earlier ones have
    committed by then and will not be replayed.
    """
    if epoch_id <= 0 or epoch_id % SNAPSHOT_EVERY or _newest_snapshot(spark, path)[0] >= epoch_id:
        return
    earlier = read_log(spark, path).where(F.col(EPOCH) < epoch_id)
    merge(earlier).write.parquet(f"{path.rstrip('/')}/{_SNAPSHOTS}/before={epoch_id}-{uuid.uuid4().hex[:8]}")
