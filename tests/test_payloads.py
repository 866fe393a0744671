"""API responses and lake files built by hand, including malformed ones.

Every body and file below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cartlytics.operators import payloads
from cartlytics.plans import ingest
from cartlytics.sinks.warehouse import Warehouse

T0 = dt.datetime(2026, 3, 4, 19, 40, 1)

GOOD_ORDER = {
    "order_id": 11,
    "user_id": "7",
    "order_number": 3.7,
    "order_dow": True,
    "order_hour_of_day": " 12 ",
    "days_since_prior_order": "14.0",
    "eval_set": "",
    "products": [
        {"product_id": 1, "product_name": "  Banana ", "aisle_id": "24", "aisle": None, "department": "", "reordered": 1},
        {"product_id": "x", "product_name": "   "},
        {"product_id": 2, "product_name": "Milk", "aisle": " milk ", "reordered": 2, "add_to_cart_order": -1.5},
    ],
}
FIRST_ORDER = {"order_id": 12, "user_id": 7, "order_hour_of_day": 0}

RESPONSES = [
    (1, 200, json.dumps({"orders": [GOOD_ORDER, FIRST_ORDER]})),
    (2, None, None),
    (3, 404, '{"detail": "Not Found"}'),
    (4, 200, "{not json"),
    (5, 200, json.dumps([GOOD_ORDER])),
    (6, 200, '{"orders": null}'),
    (7, 200, json.dumps({"orders": [{"order_id": 1, "products": None}]})),
    (8, 200, json.dumps({"orders": [{"order_id": "abc"}]})),
    (9, 200, json.dumps({"data": [GOOD_ORDER]})),
    (10, 200, '{"orders": []}'),
    (11, 200, json.dumps({"orders": [{"order_id": 5, "order_hour_of_day": "7.5"}]})),
    (12, 200, '{"orders": [{"order_id": 1}, 5]}'),
    (13, 503, "<html>busy</html>"),
]
EXPECTED_OUTCOMES = {
    1: ("ok", 2),
    2: ("no_response", 0),
    3: ("http_error", 0),
    4: ("not_json", 0),
    5: ("not_object", 0),
    6: ("bad_orders", 0),
    7: ("bad_products", 0),
    8: ("bad_value", 0),
    9: ("ok", 0),
    10: ("ok", 0),
    11: ("bad_value", 0),
    12: ("bad_value", 0),
    13: ("http_error", 0),
}


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(rid, f"https://api.example.test/orders?page={rid}", T0, status, "application/json", body) for rid, status, body in RESPONSES]
    return spark.createDataFrame(
        rows, "response_id long, endpoint string, fetched_at timestamp, status_code int, content_type string, body string"
    )


def test_api_outcomes(responses):
    got = {r["response_id"]: (r["outcome"], r["n_orders"]) for r in ingest.validate_api_responses(responses).collect()}
    assert got == EXPECTED_OUTCOMES


def test_api_clean_orders(responses):
    rows = {r["order_id"]: r for r in ingest.fetch_clean_stage_orders(responses).collect()}
    assert set(rows) == {11, 12}
    good = rows[11]
    assert (good["user_id"], good["order_number"], good["order_dow"], good["order_hour_of_day"]) == (7, 3, 1, 12)
    assert good["days_since_prior_order"] == 14.0 and good["eval_set"] == "prior"
    assert good["order_day_name"] == "Sunday" and good["order_time_category"] == "afternoon"
    assert good["total_products"] == 2
    banana, milk = good["products"]
    assert banana["product_name"] == "Banana" and banana["aisle"] == "unknown" and banana["department"] == "unknown"
    assert banana["aisle_id"] == 24 and banana["is_reordered"] == 1
    assert milk["aisle"] == "milk" and milk["reordered"] == 2 and milk["is_reordered"] == 0
    assert milk["add_to_cart_order"] == -1
    first = rows[12]
    assert first["is_first_order"] == 1 and first["order_time_category"] == "night" and first["total_products"] == 0


def test_fetch_and_stage_writes_one_batch_per_run(spark, responses, tmp_path):
    lake = str(tmp_path / "lake")
    report = {r["response_id"]: r for r in ingest.fetch_and_stage(spark, responses, lake).collect()}
    assert report[1]["orders_received"] == 2 and report[1]["orders_cleaned"] == 2
    assert report[8]["orders_received"] == 1 and report[8]["orders_cleaned"] == 0
    ok_runs = sorted(k for k, (outcome, _) in EXPECTED_OUTCOMES.items() if outcome == "ok")
    staged = sorted(p.name for p in (tmp_path / "lake").iterdir() if p.name.endswith(".json"))
    assert staged == sorted(f"orders_20260304_194001_{k}.json" for k in ok_runs)
    contents = {p.name: json.loads(p.read_text(encoding="utf-8")) for p in (tmp_path / "lake").glob("*.json")}
    assert [o["order_id"] for o in contents["orders_20260304_194001_1.json"]] == [11, 12]
    assert contents["orders_20260304_194001_10.json"] == []
    loaded = ingest.inspect_lake_files(ingest.read_lake_dir(spark, lake)).collect()
    assert sorted((r["shape"], r["n_orders"]) for r in loaded) == [("array", 0), ("array", 0), ("array", 2)]


# ------------------------------------------------------------------ lake files

CLEAN_STAGED = {
    "order_id": 60001,
    "user_id": 600,
    "order_number": 2,
    "order_dow": 0,
    "order_hour_of_day": 9,
    "days_since_prior_order": 7.0,
    "eval_set": "prior",
    "total_products": 1,
    "order_day_name": "Saturday",
    "is_first_order": 0,
    "order_time_category": "morning",
    "products": [
        {
            "product_id": 24,
            "product_name": "Banana",
            "aisle_id": 3,
            "aisle": "fruit",
            "department_id": 1,
            "department": "produce",
            "add_to_cart_order": 1,
            "reordered": 1,
            "is_reordered": 1,
        }
    ],
}
RAW_STAGED = {
    "order_id": "60002",
    "user_id": None,
    "order_hour_of_day": " 8 ",
    "days_since_prior_order": "",
    "products": [
        {"product_id": "5", "product_name": "  Soda ", "aisle": "", "reordered": "1"},
        {"product_name": None},
    ],
}
ARRAY_FILE = json.dumps([CLEAN_STAGED, RAW_STAGED], indent=2)
LAKE = [
    ("data_lake/a/orders_1.json", dt.datetime(2026, 3, 5, 1), ARRAY_FILE),
    ("data_lake/a/orders_2.json", dt.datetime(2026, 3, 5, 2), json.dumps({"orders": [CLEAN_STAGED]})),
    ("data_lake/a/orders_3.json", dt.datetime(2026, 3, 5, 3), "[]"),
    ("data_lake/a/orders_4.json", dt.datetime(2026, 3, 5, 4), "{}"),
    ("data_lake/b/orders_5.json", dt.datetime(2026, 3, 5, 5), ARRAY_FILE),
    ("data_lake/b/orders_0.json", dt.datetime(2026, 3, 5, 5), ARRAY_FILE),
]


def lake_frame(spark, rows):
    data = [(p, m, len(c.encode()), c) for p, m, c in rows]
    return spark.createDataFrame(data, "file_path string, modified_at timestamp, size_bytes long, content string")


def test_inspect_lake_files(spark):
    got = {r["file_path"]: tuple(r)[1:] for r in ingest.inspect_lake_files(lake_frame(spark, LAKE)).collect()}
    assert got["data_lake/a/orders_1.json"] == ("array", 2, 3, None)
    assert got["data_lake/a/orders_2.json"] == ("envelope", 1, 1, None)
    assert got["data_lake/a/orders_3.json"] == ("array", 0, 0, None)
    assert got["data_lake/a/orders_4.json"] == ("envelope", 0, 0, None)
    assert got["data_lake/b/orders_0.json"] == ("array", 2, 3, "data_lake/a/orders_1.json")
    assert got["data_lake/b/orders_5.json"] == ("array", 2, 3, "data_lake/a/orders_1.json")
    bad = lake_frame(spark, [("x.json", T0, "{broken"), ("y.json", T0, '"text"')])
    shapes = {r["file_path"]: (r["shape"], r["n_orders"]) for r in ingest.inspect_lake_files(bad).collect()}
    assert shapes == {"x.json": ("invalid", 0), "y.json": ("invalid", 0)}


def test_load_lake_defaults_and_metrics(spark, tmp_path):
    wh = Warehouse("served_load_test", str(tmp_path / "wh"))
    when = dt.datetime(2026, 3, 6, 10, 0, 0)
    metrics = ingest.load_lake(spark, lake_frame(spark, LAKE[:2]), wh, when)
    assert metrics == {"files_found": 2, "orders_read": 3, "orders_written": 3, "lines_written": 4}
    orders = {r["order_id"]: r for r in spark.table(wh.orders).collect()}
    raw = orders[60002]
    assert raw["user_id"] == 0 and raw["order_hour_of_day"] == 8 and raw["days_since_prior_order"] == 0.0
    assert raw["total_products"] == 0 and raw["order_day_name"] == "unknown" and raw["eval_set"] == "prior"
    assert {r["ingested_at"] for r in orders.values()} == {when}
    lines = spark.table(wh.order_products).collect()
    soda = [r for r in lines if r["product_id"] == 5][0]
    assert soda["product_name"] == "  Soda " and soda["aisle"] == "unknown" and soda["is_reordered"] == 0
    assert soda["reordered"] == 1 and soda["user_id"] == 0
    nameless = [r for r in lines if r["product_name"] == "unknown"]
    assert len(nameless) == 1 and nameless[0]["product_id"] == 0
    assert {r["ingested_at"] for r in lines} == {when}


def test_load_replaces_and_keeps_tables_on_no_files_or_bad_files(spark, tmp_path):
    wh = Warehouse("served_replace_test", str(tmp_path / "wh"))
    ingest.load_lake(spark, lake_frame(spark, LAKE[:1]), wh)
    ingest.load_lake(spark, lake_frame(spark, LAKE[1:2]), wh)
    assert [r["order_id"] for r in spark.table(wh.orders).collect()] == [60001]
    none = ingest.load_lake(spark, lake_frame(spark, []), wh)
    assert none["files_found"] == 0 and spark.table(wh.orders).count() == 1
    with pytest.raises(ingest.LakeLoadError):
        ingest.load_lake(spark, lake_frame(spark, LAKE[:1] + [("bad.json", T0, "{broken")]), wh)
    assert spark.table(wh.orders).count() == 1
    ingest.load_lake(spark, lake_frame(spark, LAKE[2:3]), wh)
    assert spark.table(wh.orders).count() == 0 and spark.table(wh.order_products).count() == 0


def test_twice_staged_content_loads_twice(spark, tmp_path):
    wh = Warehouse("served_twice_test", str(tmp_path / "wh"))
    metrics = ingest.load_lake(spark, lake_frame(spark, [LAKE[0], LAKE[4]]), wh)
    assert metrics["orders_written"] == 4 and metrics["lines_written"] == 6


def test_load_lake_dir_archives_only_after_success(spark, tmp_path):
    lake, archive = tmp_path / "lake", tmp_path / "archive"
    (lake / "s").mkdir(parents=True)
    (lake / "s" / "orders_1.json").write_text(ARRAY_FILE, encoding="utf-8")
    (lake / "orders_2.json").write_text(json.dumps({"orders": [CLEAN_STAGED]}), encoding="utf-8")
    wh = Warehouse("served_dir_test", str(tmp_path / "wh"))
    metrics = ingest.load_lake_dir(spark, str(lake), wh, str(archive))
    assert metrics["files_found"] == 2 and metrics["orders_written"] == 3
    assert sorted(p.relative_to(archive).as_posix() for p in archive.rglob("*.json")) == ["orders_2.json", "s/orders_1.json"]
    assert not list(lake.rglob("*.json"))
    (lake / "bad.json").write_text("{broken", encoding="utf-8")  # made-up malformed file
    with pytest.raises(ingest.LakeLoadError):
        ingest.load_lake_dir(spark, str(lake), wh, str(archive))
    assert (lake / "bad.json").exists() and spark.table(wh.orders).count() == 3


def test_responses_of_one_file_are_parsed_by_many_tasks(spark):
    columns = "response_id long, fetched_at timestamp, status_code int, body string"
    responses = spark.createDataFrame([(i, None, 200, '{"orders": []}') for i in range(20)], columns).coalesce(1)
    parsed = payloads.parse_api_responses(responses)
    assert parsed.select(F.spark_partition_id()).distinct().count() > 1
    assert parsed.where("outcome = 'ok'").count() == 20
