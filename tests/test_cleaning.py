"""Cleaning rules on small hand-built rows, checked against a plain Python
statement of the same rules.

All orders, products and bodies below are made up for the tests; several are
deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cartlytics.functions.text import STRIP_CHARS
from cartlytics.operators import cleaning
from cartlytics.plans import ingest
from cartlytics.schemas import FEED_SCHEMA

DAYS = ["Saturday", "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]


# ------------------------------------------------------------- plain Python rules


def py_int(text):
    if text is None or text == "":
        return 0, True
    s = text.strip(STRIP_CHARS)
    if re.fullmatch(r"[+-]?[0-9]+", s):
        return int(s), True
    return None, False


def py_gap(text):
    if text is None:
        return 0.0, True
    s = text.strip(STRIP_CHARS)
    if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", s):
        return float(s), True
    return None, False


def py_time_category(hour):
    if 5 <= hour < 12:
        return "morning"
    if 12 <= hour < 17:
        return "afternoon"
    if 17 <= hour < 21:
        return "evening"
    return "night"


def py_clean(row):
    """(bad value count, clean tuple) of one feed row."""
    bad = 0
    ints = {}
    for f in ["order_id", "user_id", "order_number", "order_dow", "order_hour_of_day"]:
        v, ok = py_int(row[f])
        bad += not ok
        ints[f] = v
    gap, ok = py_gap(row["days_since_prior_order"])
    bad += not ok
    products = []
    for p in row["products"] or []:
        pints = {}
        for f in ["product_id", "aisle_id", "department_id", "add_to_cart_order", "reordered"]:
            v, ok = py_int(p[f])
            bad += not ok
            pints[f] = v
        name = p["product_name"]
        if name is None or name.strip(STRIP_CHARS) == "":
            continue
        products.append(
            (
                pints["product_id"],
                name.strip(STRIP_CHARS),
                pints["aisle_id"],
                (p["aisle"] or "unknown").strip(STRIP_CHARS),
                pints["department_id"],
                (p["department"] or "unknown").strip(STRIP_CHARS),
                pints["add_to_cart_order"],
                pints["reordered"],
                1 if pints["reordered"] == 1 else 0,
            )
        )
    if bad:
        return bad, None
    dow = ints["order_dow"]
    clean = (
        row["batch_id"],
        ints["order_id"],
        ints["user_id"],
        ints["order_number"],
        dow,
        ints["order_hour_of_day"],
        gap,
        row["eval_set"] or "prior",
        len(products),
        DAYS[dow] if 0 <= dow <= 6 else "unknown",
        1 if gap == 0 else 0,
        py_time_category(ints["order_hour_of_day"]),
        products,
    )
    return bad, clean


# ------------------------------------------------------------------ made-up feed

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def product(pid, name, aisle_id="1", aisle="misc", dept_id="1", dept="other", cart="1", reordered="0"):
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


def order(batch, oid, uid="7", num="2", dow="0", hour="12", gap="7", eval_set="prior", products=None, minutes=0):
    return {
        "batch_id": batch,
        "received_at": T0 + dt.timedelta(minutes=minutes),
        "order_id": oid,
        "user_id": uid,
        "order_number": num,
        "order_dow": dow,
        "order_hour_of_day": hour,
        "days_since_prior_order": gap,
        "eval_set": eval_set,
        "products": products,
    }


FEED_ROWS = [
    # batch 1: valid, with every kind of defaulting
    order(1, "101", gap=None, hour="5", products=[product("1", "Banana"), product("2", "  Whole Milk\t", aisle=" milk ")]),
    order(1, " 102 ", dow=" 6 ", hour="21", gap=" 7.5 ", eval_set="", products=[product("3", "Tea", aisle=None, dept="", reordered="2")]),
    order(1, "", uid=None, num="", dow="9", hour="", gap="0", eval_set=None, products=None),
    order(1, "+104", products=[]),
    order(1, "105", products=[product("9", "　 "), product("5", "Soda", aisle="   ", dept="\x1cdrinks\x1f")]),
    order(1, "106", dow="-1", hour="17", gap="30", eval_set=" Prior", products=[product(None, "Kale", None, None, None, None, None, None)]),
    # batch 2: an order number that is not an integer
    order(2, "201", num="twelve", products=[product("1", "Banana")]),
    # batch 3: a blank gap and a fractional weekday
    order(3, "301", gap="", products=[product("1", "Banana")]),
    order(3, "302", dow="5.0"),
    # batch 4: a bad integer inside a nameless product still counts
    order(4, "401", products=[product("n/a", "   ")]),
    # batch 5: delivered twice, identical rows
    order(5, "501", products=[product("24", "Banana", reordered="1")]),
    order(5, "501", products=[product("24", "Banana", reordered="1")]),
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED_ROWS, FEED_SCHEMA)


def _spark_clean_rows(df):
    out = []
    for r in df.collect():
        products = [tuple(p) for p in r["products"]]
        out.append(
            (
                r["batch_id"],
                r["order_id"],
                r["user_id"],
                r["order_number"],
                r["order_dow"],
                r["order_hour_of_day"],
                float(r["days_since_prior_order"]),
                r["eval_set"],
                r["total_products"],
                r["order_day_name"],
                r["is_first_order"],
                r["order_time_category"],
                products,
            )
        )
    return out


def test_quarantine_matches_python_rules(feed):
    expected = {}
    for row in FEED_ROWS:
        bad, _ = py_clean(row)
        n, b = expected.get(row["batch_id"], (0, 0))
        expected[row["batch_id"]] = (n + 1, b + bad)
    expected = sorted((k, n, b) for k, (n, b) in expected.items() if b > 0)
    got = sorted(tuple(r) for r in cleaning.quarantine_feed_batches(feed).collect())
    assert got == expected
    assert [k for k, _, _ in got] == [2, 3, 4]


def test_clean_feed_matches_python_rules(feed):
    bad_batches = {r["batch_id"] for r in FEED_ROWS if py_clean(r)[0]}
    expected = [py_clean(r)[1] for r in FEED_ROWS if r["batch_id"] not in bad_batches]
    got = _spark_clean_rows(cleaning.clean_feed_orders(feed))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_clean_feed_odd_values(feed):
    rows = {r["order_id"]: r for r in cleaning.clean_feed_orders(feed).collect() if r["batch_id"] == 1}
    assert rows[102]["order_day_name"] == "Friday" and rows[102]["eval_set"] == "prior"
    assert rows[102]["products"][0]["aisle"] == "unknown" and rows[102]["products"][0]["is_reordered"] == 0
    assert rows[0]["order_day_name"] == "unknown" and rows[0]["is_first_order"] == 1
    assert rows[0]["total_products"] == 0 and rows[0]["order_time_category"] == "night"
    assert rows[104]["total_products"] == 0
    soda = rows[105]["products"]
    assert len(soda) == 1 and soda[0]["aisle"] == "" and soda[0]["department"] == "drinks"
    assert rows[106]["order_day_name"] == "unknown" and rows[106]["eval_set"] == " Prior"


def test_upsert_keeps_latest_and_is_idempotent(spark, tmp_path, feed):
    newer = order(6, "101", num="3", eval_set="train", products=[product("1", "Banana"), product("8", "Kiwi")], minutes=30)
    more = spark.createDataFrame(FEED_ROWS + [newer], FEED_SCHEMA)
    table = "latest_orders_test"
    first = ingest.upsert_feed_orders(spark, feed, table, str(tmp_path / "t")).collect()
    second = {r["order_id"]: r for r in ingest.upsert_feed_orders(spark, more, table, str(tmp_path / "t")).collect()}
    again = {r["order_id"]: r for r in ingest.upsert_feed_orders(spark, more, table, str(tmp_path / "t")).collect()}
    assert second == again
    assert 0 not in second
    assert second[101]["eval_set"] == "train" and second[101]["total_products"] == 2 and second[101]["batch_id"] == 6
    assert {r["order_id"] for r in first} | {101} == set(second)
    assert sum(1 for r in second.values() if r["order_id"] == 501) == 1


def test_upsert_rewrites_only_partitions_with_new_orders(spark, tmp_path):
    many = spark.createDataFrame([order(1, str(n), products=[product("1", "Banana")]) for n in range(1, 60)], FEED_SCHEMA)
    one = spark.createDataFrame([order(2, "7", products=[product("1", "Banana")], minutes=30)], FEED_SCHEMA)
    ingest.upsert_feed_orders(spark, many, "latest_orders_parts", str(tmp_path / "t"))
    before = set((tmp_path / "t").rglob("*.parquet"))
    merged = ingest.upsert_feed_orders(spark, one, "latest_orders_parts", str(tmp_path / "t"))
    assert merged.count() == 59
    assert len(before - set((tmp_path / "t").rglob("*.parquet"))) == 1


def test_large_partitions_are_written_by_several_tasks(spark, tmp_path):
    """The same orders with partitions that count as large: more files, the same table."""
    rows = [order(1, str(n), products=[product("1", "Banana")]) for n in range(1, 4001)]
    many = spark.createDataFrame(rows, FEED_SCHEMA).repartition(8)
    files, tables = [], []
    # Adaptive execution would otherwise merge so few rows into one task before they are written.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1KB")
    for size in ("64MB", "1KB"):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
        try:
            name = f"latest_orders_{size.lower()}"
            tables.append(ingest.upsert_feed_orders(spark, many, name, str(tmp_path / size)))
        finally:
            spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        files.append(len(list((tmp_path / size).rglob("*.parquet"))))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    assert files[0] == ingest.ID_BUCKETS < files[1]
    assert tables[0].count() == tables[1].count() == 4000 and tables[0].exceptAll(tables[1]).isEmpty()
