"""Department sales that stay right while the feed streams in.

Every order counts once, in its latest version, and only if its feed batch is valid. Both
can change later: an order is sent again with other products, or a late row turns
a batch invalid after its orders were counted. Earlier totals are then corrected.

Two keyed states do this, one after the other. The first holds the orders of each feed
batch; it passes on new orders and takes them back when the batch turns
invalid. The second holds the versions of each order; when the current one
changes, it emits what that adds to each department and what it takes away. Rows can come
in any order. A micro-batch reads only its own rows and the state of the keys in them.

The changes go to a changelog, where they are added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from cartlytics.operators import cleaning
from cartlytics.sinks import changelog

VERSION = "received_at long, batch_id long, departments array<string>"
ORDER_CHANGES = f"order_id long, {VERSION}, change int"
DEPARTMENT_CHANGES = "department string, n_orders bigint, n_lines bigint"

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class BatchOrders(StatefulProcessor):
    """Per feed batch: passes on its orders, and takes them all back once a bad row arrives."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.invalid = handle.getValueState("invalid", "invalid boolean")
        self.held = handle.getListState("held", "order_id long, received_at long, departments array<string>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if self.invalid.exists():
            return
        spoilt = False
        new = []
        for row in rows:
            spoilt = spoilt or row.bad
            if not spoilt and row.order_id:
                new.append((row.order_id, row.received_at, row.departments))
        if spoilt:
            for order_id, received_at, departments in self.held.get():
                yield Row(order_id=order_id, received_at=received_at, batch_id=key[0], departments=departments, change=-1)
            self.held.clear()
            self.invalid.update((True,))
            return
        if new:
            self.held.appendList(new)
        for order_id, received_at, departments in new:
            yield Row(order_id=order_id, received_at=received_at, batch_id=key[0], departments=departments, change=1)

    def close(self) -> None:
        pass


class OrderVersions(StatefulProcessor):
    """Per order: keeps its valid versions and emits how a new current version changes each department."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.copies = handle.getMapState("copies", VERSION, "copies long")
        self.current = handle.getValueState("current", VERSION)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        changes: Counter = Counter()
        for row in rows:
            changes[row.received_at, row.batch_id, tuple(row.departments)] += row.change
        before = _version(self.current.get()) if self.current.exists() else None
        after = before
        for version, change in changes.items():
            stored = (*version[:2], list(version[2]))
            copies = change + (self.copies.getValue(stored)[0] if self.copies.containsKey(stored) else 0)
            if copies:
                self.copies.updateValue(stored, (copies,))
                after = version if after is None else max(after, version)
            else:
                self.copies.removeKey(stored)
        if before in changes and not self.copies.containsKey((*before[:2], list(before[2]))):
            after = max(map(_version, self.copies.keys()), default=None)
        if after == before:
            return
        if after is None:
            self.current.clear()
        else:
            self.current.update((*after[:2], list(after[2])))
        old, new = (Counter(version[2] if version else ()) for version in (before, after))
        for department in old.keys() | new.keys():
            orders = (department in new) - (department in old)
            yield Row(department=department, n_orders=orders, n_lines=new[department] - old[department])

    def close(self) -> None:
        pass


def _version(stored: tuple) -> tuple:
    return stored[0], stored[1], tuple(stored[2])


@contextmanager
def _rocksdb_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, which keyed state needs."""
    earlier = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, earlier) if earlier else spark.conf.unset(_PROVIDER)


def _order_rows(feed: DataFrame) -> DataFrame:
    """Each feed row as its order id, the departments of its kept products in order, and whether it is bad."""
    judged = feed.withColumn("bad", cleaning.feed_row_is_bad())
    department = lambda p: F.when(p["department"] == "", "unknown").otherwise(p["department"])
    return cleaning.clean_feed_rows(judged, checked=True, keep=["bad"]).select(
        "batch_id",
        F.unix_micros("received_at").alias("received_at"),
        "order_id",
        F.array_sort(F.transform("products", department)).alias("departments"),
        "bad",
    )


def added_up(log: DataFrame) -> DataFrame:
    """One row per department: the sum of its changes."""
    totals = (F.sum(name).alias(name) for name in ("n_orders", "n_lines"))
    return log.groupBy("department").agg(*totals, F.max(changelog.EPOCH).alias(changelog.EPOCH))


def start_live_sales(feed: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep orders and lines per department current in the changelog ``out_dir``.

    The current version of an order is the one with the latest ``received_at``, then the
    larger ``batch_id``, then the greater list of departments.
    """
    spark = feed.sparkSession
    changelog.ensure_log(spark, out_dir, DEPARTMENT_CHANGES)

    def sink(changes: DataFrame, epoch_id: int) -> None:
        changelog.compact(changes.sparkSession, out_dir, epoch_id, added_up)
        sums = changes.groupBy("department").agg(F.sum("n_orders").alias("n_orders"), F.sum("n_lines").alias("n_lines"))
        changelog.write_epoch(sums, epoch_id, out_dir)

    orders = _order_rows(feed).groupBy("batch_id").transformWithState(BatchOrders(), ORDER_CHANGES, "Append", "None")
    changes = orders.groupBy("order_id").transformWithState(OrderVersions(), DEPARTMENT_CHANGES, "Append", "None")
    with _rocksdb_state(spark):
        return (
            changes.writeStream.queryName("live_department_sales")
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(sink)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def live_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orders and lines of every department that a current version holds."""
    return added_up(changelog.read_log(spark, out_dir)).drop(changelog.EPOCH).where("n_orders > 0")
