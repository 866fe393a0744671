"""Single-step jobs agree with the whole pipeline they are part of."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cartlytics import jobs, steps
from cartlytics.sinks.warehouse import clustered
from tests.conftest import tables_dir


def test_steps_agree_with_pipeline(spark):
    d = tables_dir("sf0.01")
    clean = jobs.clean_feed_orders(spark, d)
    assert steps.flatten_orders(spark, d).count() == clean.count()
    basket_total = clean.agg(F.sum("total_products")).first()[0]
    assert steps.flatten_order_products(spark, d).count() == basket_total
    kept = steps.clean_drop_nameless(spark, d).where("kept").count()
    assert kept == steps.clean_product_strings(spark, d).count()
    assert steps.feat_total_products(spark, d).agg(F.sum("total_products")).first()[0] >= basket_total
    stamps = steps.stamp_ingested_at(spark, d).collect()
    assert sorted(r["table_name"] for r in stamps) == ["order_products", "orders"]
    assert len({r["ingested_at"] for r in stamps}) == 1


def test_parse_steps_agree_with_reports(spark):
    d = tables_dir("sf0.01")
    staged_orders = jobs.validate_api_responses(spark, d).agg(F.sum("n_orders")).first()[0]
    assert steps.src_unwrap_envelope(spark, d).count() == staged_orders
    assert steps.sink_stage_json(spark, d).agg(F.sum("n_orders")).first()[0] == staged_orders
    lake_orders = jobs.inspect_lake_files(spark, d).agg(F.sum("n_orders")).first()[0]
    assert steps.src_array_or_envelope(spark, d).count() == lake_orders
    layout = steps.sink_sorted_layout(spark, d)
    assert layout.agg(F.sum("n_rows")).first()[0] == lake_orders
    ranges = [((r[2], r[3]), (r[4], r[5])) for r in layout.collect()]
    assert all(last <= first for (_, last), (first, _) in zip(ranges, ranges[1:]))


def test_stored_rows_are_sorted(spark, tmp_path):
    rows = spark.range(5000).select((F.col("id") * 37 % 101).alias("k"), "id")
    clustered(rows, ["k"], partitions=4).write.parquet(str(tmp_path / "t"))
    stored = [pq.read_table(f)["k"].to_pylist() for f in sorted((tmp_path / "t").glob("*.parquet"))]
    assert len(stored) == 4
    assert sum(stored, []) == sorted(sum(stored, []))


def test_feature_steps(spark):
    d = tables_dir("odd")
    names = {r["order_dow"]: r["order_day_name"] for r in steps.feat_day_name(spark, d).collect()}
    assert names.get(0) == "Saturday" and names.get(6) == "Friday"
    assert all(v == "unknown" for k, v in names.items() if k is not None and not 0 <= k <= 6)
    flags = steps.feat_is_reordered(spark, d).where(F.col("reordered") == 2).select("is_reordered").distinct().collect()
    assert [r[0] for r in flags] in ([], [0])
    firsts = steps.feat_first_order(spark, d).where(F.col("days_since_prior_order") == 0).select("is_first_order").distinct()
    assert [r[0] for r in firsts.collect()] == [1]
