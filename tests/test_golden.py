"""Six made-up raw orders taken through the whole pipeline (API body -> clean ->
stage -> load -> reports), against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cartlytics.plans import baskets, dashboard, ingest
from cartlytics.sinks.warehouse import Warehouse


def p(pid, name, aisle_id, aisle, dept_id, dept, cart, reordered):
    return {
        "product_id": pid,
        "product_name": name,
        "aisle_id": aisle_id,
        "aisle": aisle,
        "department_id": dept_id,
        "department": dept,
        "add_to_cart_order": cart,
        "reordered": reordered,
    }


BANANA = ("Banana", 24, "fresh fruits", 4, "produce")
ORDERS = [
    {"order_id": 101, "user_id": 1, "order_number": 1, "order_dow": 0, "order_hour_of_day": 5,
     "days_since_prior_order": None, "eval_set": "prior",
     "products": [p(1, *BANANA, 1, 0), p(2, "  Whole Milk\t", 84, " milk ", 16, "dairy eggs", 2, 0)]},
    {"order_id": 102, "user_id": 1, "order_number": 2, "order_dow": 0, "order_hour_of_day": 12,
     "days_since_prior_order": 7, "eval_set": "train",
     "products": [p(2, "Whole Milk", 84, "milk", 16, "dairy eggs", 1, 1), p(1, *BANANA, 2, 1),
                  p(3, "Spinach", 123, "greens", 4, "produce", 3, 0)]},
    {"order_id": 103, "user_id": 1, "order_number": 3, "order_dow": 1, "order_hour_of_day": 17,
     "days_since_prior_order": 0, "eval_set": "",
     "products": [p(1, *BANANA, 1, 1), p(9, "   ", 1, "misc", 1, "other", 2, 1)]},
    {"order_id": 104, "user_id": 2, "order_number": 5, "order_dow": 6, "order_hour_of_day": 21,
     "days_since_prior_order": 14, "eval_set": None,
     "products": [p(4, "Tea", None, None, None, None, 1, 2), p(1, *BANANA, 2, 1)]},
    {"order_id": 105, "user_id": 2, "order_number": 6, "order_dow": "9", "order_hour_of_day": None,
     "days_since_prior_order": "30.5", "eval_set": "test"},
    {"order_id": 106, "user_id": 3, "order_number": 2, "order_dow": 0, "order_hour_of_day": 12,
     "days_since_prior_order": 30, "eval_set": "prior",
     "products": [p(5, "Soda", 77, "   ", 7, "beverages", 2, 0)]},
]


@pytest.fixture(scope="module")
def served(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    body = json.dumps({"orders": ORDERS})
    responses = spark.createDataFrame(
        [(1, "https://api.example.test/orders", dt.datetime(2026, 3, 2, 10, 0, 0), 200, "application/json", body)],
        "response_id long, endpoint string, fetched_at timestamp, status_code int, content_type string, body string",
    )
    lake = str(root / "lake")
    report = ingest.fetch_and_stage(spark, responses, lake).first()
    assert (report["outcome"], report["orders_received"], report["orders_cleaned"]) == ("ok", 6, 6)
    wh = Warehouse("served_golden", str(root / "wh"))
    metrics = ingest.load_lake(spark, ingest.read_lake_dir(spark, lake), wh)
    assert metrics == {"files_found": 1, "orders_read": 6, "orders_written": 6, "lines_written": 9}
    return spark.table(wh.orders), spark.table(wh.order_products)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_served_tables(served):
    orders, lines = served
    got = {r["order_id"]: r for r in orders.collect()}
    expect = {
        101: (0.0, "prior", 2, "Saturday", 1, "morning"),
        102: (7.0, "train", 3, "Saturday", 0, "afternoon"),
        103: (0.0, "prior", 1, "Sunday", 1, "evening"),
        104: (14.0, "prior", 2, "Friday", 0, "night"),
        105: (30.5, "test", 0, "unknown", 0, "night"),
        106: (30.0, "prior", 1, "Saturday", 0, "afternoon"),
    }
    for oid, values in expect.items():
        r = got[oid]
        assert (r["days_since_prior_order"], r["eval_set"], r["total_products"], r["order_day_name"],
                r["is_first_order"], r["order_time_category"]) == values
    tea = [r for r in lines.collect() if r["product_name"] == "Tea"][0]
    assert (tea["aisle"], tea["department"], tea["aisle_id"], tea["department_id"], tea["is_reordered"]) == (
        "unknown", "unknown", 0, 0, 0)
    soda = [r for r in lines.collect() if r["product_name"] == "Soda"][0]
    assert soda["aisle"] == "unknown"
    assert 9 not in {r["product_id"] for r in lines.collect()}


def test_reports(served):
    orders, lines = served
    assert rows(dashboard.department_reorder_rate(lines)) == [
        ("produce", 5, 3, 60.0), ("dairy eggs", 2, 1, 50.0), ("beverages", 1, 0, 0.0), ("unknown", 1, 0, 0.0)]
    assert sorted(rows(dashboard.first_vs_repeat(orders))) == [("First Order", 2), ("Repeat Order", 4)]
    six = [("Saturday", 12, 2), ("Saturday", 5, 1), ("Sunday", 17, 1), ("Friday", 21, 1), ("unknown", 0, 1)]
    assert rows(dashboard.peak_hours_first_seven(orders)) == six
    assert rows(dashboard.peak_hour_per_day(orders)) == [r for r in six if r != ("Saturday", 5, 1)]
    assert rows(dashboard.department_cart_position(lines)) == [
        ("unknown", 1, 1.0), ("dairy eggs", 2, 1.5), ("produce", 5, 1.8), ("beverages", 1, 2.0)]
    assert rows(baskets.basket_size_by_day(orders, lines)) == [
        (0, "Saturday", 3, 6, 2.0), (1, "Sunday", 1, 1, 1.0), (6, "Friday", 1, 2, 2.0)]
    assert sorted(rows(baskets.first_vs_repeat_basket(orders, lines))) == [
        ("First Order", 2, 1.5, 33.33), ("Repeat Order", 3, 2.0, 50.0)]
    assert [t for _, t in rows(baskets.loyalty_funnel(orders, lines))] == [6, 4, 2, 1]
    assert rows(dashboard.order_interval_buckets(orders)) == [
        ("First order", 2), ("1-7 hari", 1), ("8-14 hari", 1), ("15-30 hari", 1), ("30+ hari", 1)]
    assert rows(dashboard.department_profile(lines)) == [
        (1, "produce", 5, 60.0, 4, 2), (2, "dairy eggs", 2, 50.0, 2, 1), (3, "beverages", 1, 0.0, 1, 1),
        (4, "unknown", 1, 0.0, 1, 1)]
    assert rows(dashboard.overview_metrics(orders)) == [(6, 3, 6, 1.5)]
    assert rows(dashboard.orders_per_local_weekday(orders)) == [
        ("Minggu", 0, 3), ("Senin", 1, 1), ("Sabtu", 6, 1), (None, 9, 1)]
    assert rows(dashboard.department_raw_reorder_rate(lines)) == [
        ("unknown", 1, 2, 200.0), ("produce", 5, 3, 60.0), ("dairy eggs", 2, 1, 50.0), ("beverages", 1, 0, 0.0)]
    assert rows(dashboard.top_users(orders)) == [(1, 3, 3, 2.3, 6), (2, 2, 6, 22.2, 2), (3, 1, 2, 30.0, 1)]


def test_staged_twice_doubles_rows_not_ids(spark, served, tmp_path):
    orders, lines = served
    twice_o, twice_p = orders.unionByName(orders), lines.unionByName(lines)
    assert rows(dashboard.overview_metrics(twice_o)) == [(6, 3, 12, 1.5)]
    saturday = rows(baskets.basket_size_by_day(twice_o, twice_p))[0]
    assert saturday == (0, "Saturday", 3, 24, 8.0)
