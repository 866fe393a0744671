"""Streams over the feed end where the same report over the whole feed ends,
and a stop and restart neither loses nor repeats input."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cartlytics import jobs
from cartlytics.operators import cleaning
from cartlytics.sinks.warehouse import Warehouse
from cartlytics.streaming import lake as lake_stream
from tests.conftest import assert_same_rows, tables_dir


def _split_feed(folder, out_dir):
    os.makedirs(out_dir, exist_ok=True)
    con = duckdb.connect()
    src = os.path.join(folder, "order_feed.parquet")
    for part, cond in (("a", "batch_id % 2 = 0"), ("b", "batch_id % 2 = 1")):
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE {cond}) TO '{out_dir}/staging_{part}.tmp' (FORMAT parquet)")
    return con


# Lake files below are made up for the test.
def _write_lake_file(lake, rel, content, when):
    path = os.path.join(lake, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(content)
    ts = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (ts, ts))


def _orders(first_id, n, lines):
    return json.dumps([{"order_id": first_id + i, "user_id": 1, "products": [{"product_id": j} for j in range(lines)]} for i in range(n)])


def test_lake_stream_loads_each_file_once(spark, tmp_path):
    lake, state, archive = str(tmp_path / "lake"), str(tmp_path / "state"), str(tmp_path / "archive")
    wh = Warehouse("served_lake_stream_test", str(tmp_path / "wh"))
    t = dt.datetime(2026, 3, 5)
    _write_lake_file(lake, "s/orders_1.json", _orders(1, 2, 3), t)
    _write_lake_file(lake, "s/orders_2.json", _orders(10, 1, 2), t + dt.timedelta(minutes=10))
    q = lake_stream.start_lake_loader(spark, lake, wh, state, archive_dir=archive, files_per_refresh=1)
    q.awaitTermination()
    assert spark.table(wh.orders).count() == 1
    _write_lake_file(lake, "s/orders_3.json", _orders(20, 4, 1), t + dt.timedelta(minutes=20))
    _write_lake_file(lake, "s/orders_4.json", "{broken", t + dt.timedelta(minutes=30))
    for _ in range(2):
        q = lake_stream.start_lake_loader(spark, lake, wh, state, archive_dir=archive, files_per_refresh=1)
        q.awaitTermination()
    log = {r["file_path"]: (r["orders_loaded"], r["lines_loaded"]) for r in lake_stream.load_log(spark, state).collect()}
    assert log == {"s/orders_1.json": (2, 6), "s/orders_2.json": (1, 2), "s/orders_3.json": (4, 4)}
    assert sorted(os.listdir(os.path.join(lake, "s"))) == ["orders_4.json"]
    assert sorted(os.listdir(os.path.join(archive, "s"))) == ["orders_1.json", "orders_2.json", "orders_3.json"]
    assert sorted(r["order_id"] for r in spark.table(wh.orders).collect()) == [20, 21, 22, 23]


def test_batch_quality_stream_matches_batch_quarantine(spark):
    folder = tables_dir("sf0.1")
    got = jobs.stream_batch_quality(spark, folder)
    feed = spark.read.parquet(os.path.join(folder, "order_feed.parquet"))
    expected = cleaning.quarantine_feed_batches(feed)
    quarantined = got.where("quarantined").select("batch_id", "n_rows", "n_bad_values")
    assert_same_rows(quarantined.collect(), expected.collect())
    assert quarantined.count() > 0
    assert got.count() == feed.select("batch_id").distinct().count()


def _feed_file(path, rows):
    import pyarrow as pa
    import pyarrow.parquet as pq

    product = pa.struct([(k, pa.string()) for k in [
        "product_id", "product_name", "aisle_id", "aisle", "department_id", "department", "add_to_cart_order", "reordered"]])
    schema = pa.schema(
        [("batch_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC"))]
        + [(k, pa.string()) for k in [
            "order_id", "user_id", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order", "eval_set"]]
        + [("products", pa.list_(product))]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path + ".tmp")
    os.rename(path + ".tmp", path)


def _feed_row(batch, order_id, minute, hour="9"):
    # A made-up raw order.
    return {
        "batch_id": batch, "received_at": dt.datetime(2026, 3, 2, 12, minute, tzinfo=dt.timezone.utc),
        "order_id": order_id, "user_id": "1", "order_number": "2", "order_dow": "1", "order_hour_of_day": hour,
        "days_since_prior_order": "7", "eval_set": "prior",
        "products": [{"product_id": "1", "product_name": "Banana", "aisle_id": "1", "aisle": "fruit",
                      "department_id": "1", "department": "produce", "add_to_cart_order": "1", "reordered": "0"}],
    }


def test_batch_and_stream_loads_agree(spark, tmp_path):
    from cartlytics.plans import ingest

    folder = tables_dir("sf0.01")
    lake = str(tmp_path / "lake")
    rows = duckdb.connect().execute(
        f"SELECT file_path, content, epoch(modified_at) FROM read_parquet('{os.path.join(folder, 'lake_files.parquet')}')"
    ).fetchall()
    for rel, content, when in rows:
        _write_lake_file(lake, rel, content, dt.datetime.fromtimestamp(when, dt.timezone.utc).replace(tzinfo=None))
    batch_wh = Warehouse("served_batch_agree", str(tmp_path / "wh_batch"))
    stream_wh = Warehouse("served_stream_agree", str(tmp_path / "wh_stream"))
    q = lake_stream.start_lake_loader(spark, lake, stream_wh, str(tmp_path / "state"))
    q.awaitTermination()
    metrics = ingest.load_lake_dir(spark, lake, batch_wh)
    assert ingest.load_lake_dir(spark, lake, batch_wh)["files_found"] == 0
    assert metrics["files_found"] == len(rows)
    for table in ("orders", "order_products"):
        a = spark.table(f"{batch_wh.database}.{table}").drop("ingested_at")
        b = spark.table(f"{stream_wh.database}.{table}").drop("ingested_at")
        assert_same_rows(a.collect(), b.collect())
    log = lake_stream.load_log(spark, str(tmp_path / "state"))
    assert log.count() == len(rows)
    assert log.agg(F.sum("orders_loaded")).first()[0] == metrics["orders_written"]


def test_one_broken_file_does_not_hold_back_the_others(spark, tmp_path):
    # Made-up lake files; one is cut off on purpose.
    lake, state = str(tmp_path / "lake"), str(tmp_path / "state")
    wh = Warehouse("served_broken_file_test", str(tmp_path / "wh"))
    for i, text in enumerate([_orders(1, 1, 1), _orders(2, 1, 1), "{broken", _orders(3, 1, 1)]):
        _write_lake_file(lake, f"s/orders_{i}.json", text, dt.datetime(2026, 3, 5))
    for _ in range(2):
        lake_stream.start_lake_loader(spark, lake, wh, state).awaitTermination()
        assert {r["file_path"] for r in lake_stream.load_log(spark, state).collect()} == {
            "s/orders_0.json", "s/orders_1.json", "s/orders_3.json"
        }
    assert spark.table(wh.orders).count() == 3
