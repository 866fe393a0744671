"""Both served tables change together, or not at all."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlytics.schemas import ORDER_PRODUCTS_SCHEMA, ORDERS_SCHEMA
from cartlytics.sinks import warehouse
from cartlytics.sinks.warehouse import Warehouse, ensure_tables, full_refresh

NOW = dt.datetime(2026, 3, 2)


def _load(spark, wh, load, n):
    """A made-up load whose rows carry its number as user id."""
    orders = [(i, load, 1, 1, 9, 0.0, "prior", 1, "Sunday", 1, "morning", NOW) for i in range(n)]
    lines = [(i, load, 1, "Apple", 1, "fruit", 1, "produce", 1, 0, 0, NOW) for i in range(n)]
    return full_refresh(
        spark, wh, spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(lines, ORDER_PRODUCTS_SCHEMA)
    )


def _served(spark, wh):
    """The loads that a reader of both tables sees."""
    one = lambda table: {r[0] for r in spark.table(table).select("user_id").distinct().collect()}
    return one(wh.orders), one(wh.order_products)


def test_readers_see_one_load_at_every_step(spark, tmp_path, monkeypatch):
    wh = Warehouse("served_switch_test", str(tmp_path / "wh"))
    ensure_tables(spark, wh)
    assert _served(spark, wh) == (set(), set())
    seen = []
    fill = warehouse._fill_slot

    def watched(*args):
        fill(*args)
        seen.append(_served(spark, wh))

    monkeypatch.setattr(warehouse, "_fill_slot", watched)
    for load in (1, 2, 3):
        assert _load(spark, wh, load, 4) == {"orders_written": 4, "lines_written": 4}
        seen.append(_served(spark, wh))
    assert seen == [(set(), set())] * 2 + [({1}, {1})] * 3 + [({2}, {2})] * 3 + [({3}, {3})]
    assert _load(spark, wh, 4, 0) == {"orders_written": 0, "lines_written": 0}


def test_a_load_that_breaks_off_changes_nothing(spark, tmp_path):
    wh = Warehouse("served_broken_load_test", str(tmp_path / "wh"))
    _load(spark, wh, 1, 3)
    good = spark.table(wh.orders).checkpoint()
    bad = spark.table(wh.order_products).checkpoint().withColumn("product_id", F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        full_refresh(spark, wh, good.withColumn("user_id", F.lit(2).cast("long")), bad)
    assert _served(spark, wh) == ({1}, {1})
    _load(spark, wh, 3, 3)
    assert _served(spark, wh) == ({3}, {3})


def test_an_empty_catalog_finds_the_current_load_again(spark, tmp_path):
    wh = Warehouse("served_first_session", str(tmp_path / "wh"))
    _load(spark, wh, 1, 3)
    _load(spark, wh, 2, 3)
    again = Warehouse("served_second_session", wh.location)
    ensure_tables(spark, again)
    assert _served(spark, again) == ({2}, {2})


def test_the_reader_s_plan_scans_one_slot(spark, tmp_path):
    wh = Warehouse("served_plan_test", str(tmp_path / "wh"))
    _load(spark, wh, 1, 3)
    plan = spark.table(wh.orders)._jdf.queryExecution().executedPlan().toString()
    assert "(slot" in plan.split("PartitionFilters:")[1].split("]")[0] and "Subquery" not in plan
