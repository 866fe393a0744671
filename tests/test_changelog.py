"""The changelog reads the same with and without snapshots, also when one broke off."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cartlytics.sinks import changelog


def test_reading_stays_flat_and_a_broken_snapshot_changes_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 4)
    log = str(tmp_path / "log")
    changelog.ensure_log(spark, log, "key long, value long")
    expected = {}
    for epoch in range(11):
        if epoch == 8:
            # A made-up snapshot that a crash left without its finishing mark.
            (tmp_path / "log" / "_snapshots" / "before=8-crashed").mkdir()
        changelog.compact(spark, log, epoch, changelog.newest(["key"]))
        rows = spark.range(epoch, epoch + 3).select((F.col("id") % 5).alias("key"), F.lit(epoch).cast("long").alias("value"))
        for _ in range(2):  # a replay replaces its own rows
            changelog.write_epoch(rows, epoch, log)
        expected |= {r.key: epoch for r in rows.collect()}
        assert {r.key: r.value for r in changelog.latest(spark, log, ["key"]).collect()} == expected
    read = changelog.read_log(spark, log)
    assert {r.epoch for r in read.where("epoch >= 8").select("epoch").distinct().collect()} == {8, 9, 10}
    assert read.where("epoch < 8").count() == 5
    assert len([f for f in os.listdir(tmp_path / "log" / "_snapshots") if f.startswith("before=8")]) == 2


def test_a_micro_batch_replayed_at_a_snapshot_makes_no_second_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 2)
    log = str(tmp_path / "log")
    changelog.ensure_log(spark, log, "key long")
    changelog.write_epoch(spark.range(3).toDF("key"), 1, log)
    for _ in range(2):
        changelog.compact(spark, log, 2, changelog.newest(["key"]))
    assert len(os.listdir(tmp_path / "log" / "_snapshots")) == 1
