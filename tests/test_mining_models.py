"""Market-basket mining against brute-force enumeration, models against held-out
quality, and approximate reports against exact counts."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from cartlytics import jobs
from cartlytics.plans import mining
from cartlytics.sources.tables import read_orders
from tests.conftest import tables_dir

# Made-up baskets: order id -> products (repeats and order 0 on purpose).
BASKETS = {
    1: [1, 2, 3, 3],
    2: [1, 2],
    3: [1, 2, 4],
    4: [2, 3],
    5: [1, 3, 4],
    6: [5],
    0: [1, 2, 3, 4, 5],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(oid, 9, pid) for oid, pids in BASKETS.items() for pid in pids]
    return spark.createDataFrame(rows, "order_id long, user_id long, product_id long")


def brute_force_itemsets(min_support):
    baskets = [set(p) for oid, p in BASKETS.items() if oid != 0]
    n = len(baskets)
    products = sorted(set().union(*baskets))
    out = {}
    for size in range(1, len(products) + 1):
        for combo in itertools.combinations(products, size):
            k = sum(1 for b in baskets if set(combo) <= b)
            if k >= min_support * n:
                out[combo] = k
    return out, n


@pytest.mark.parametrize("min_support", [0.2, 0.4, 0.5])
def test_frequent_itemsets_brute_force(lines, min_support):
    expected, n = brute_force_itemsets(min_support)
    got = {tuple(r["items"]): (r["n_baskets"], r["support"]) for r in mining.frequent_itemsets(lines, min_support).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(abs(s - c / n) < 1e-12 for c, s in got.values())


def test_frequent_itemsets_over_many_blocks_of_baskets(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_CELLS", 64)
    # Made-up baskets: 700 equal to one of five, with repeated lines.
    kinds = [(1, 2, 3, 4), (1, 2, 3), (2, 4), (5,), (1, 5)]
    rows = [(oid, p) for oid in range(1, 701) for p in kinds[oid % 5] * 2]
    got = mining.frequent_itemsets(spark.createDataFrame(rows, "order_id long, product_id long"), 0.2).collect()
    expected = Counter(c for kind in kinds for size in range(1, 5) for c in itertools.combinations(kind, size))
    assert {tuple(r["items"]): r["n_baskets"] for r in got} == {c: 140 * k for c, k in expected.items()}
    assert len(got) == len(expected)


def test_pairs_and_rules_brute_force(lines):
    baskets = [set(p) for oid, p in BASKETS.items() if oid != 0]
    pair_counts = Counter(pair for b in baskets for pair in itertools.combinations(sorted(b), 2))
    got = {(r["product_a"], r["product_b"]): r["n_baskets"] for r in mining.product_pair_counts(lines, 2).collect()}
    assert got == {k: v for k, v in pair_counts.items() if v >= 2}
    item = Counter(p for b in baskets for p in b)
    n = len(baskets)
    rules = {(r["antecedent"], r["consequent"]): r for r in mining.association_rules(lines, 2, 0.5).collect()}
    expected = {}
    for (a, b), k in pair_counts.items():
        for x, y in ((a, b), (b, a)):
            if k >= 2 and k / item[x] >= 0.5:
                expected[(x, y)] = (k, k / n, k / item[x], (k / item[x]) / (item[y] / n))
    assert set(rules) == set(expected)
    for key, (k, s, c, lift) in expected.items():
        r = rules[key]
        assert r["n_baskets"] == k and abs(r["support"] - s) < 1e-12
        assert abs(r["confidence"] - c) < 1e-12 and abs(r["lift"] - lift) < 1e-9


def test_frequent_itemsets_on_tables_are_exact(spark):
    folder = tables_dir("sf0.01")
    got = jobs.frequent_itemsets(spark, folder).collect()
    con = duckdb.connect()
    path = os.path.join(folder, "order_products.parquet")
    con.execute(f"CREATE TABLE b AS SELECT DISTINCT order_id, product_id FROM read_parquet('{path}') WHERE order_id <> 0")
    n = con.execute("SELECT COUNT(DISTINCT order_id) FROM b").fetchall()[0][0]
    singles = {r[0] for r in con.execute(f"SELECT product_id FROM b GROUP BY 1 HAVING COUNT(*) >= 0.01 * {n}").fetchall()}
    pairs = con.execute(
        f"""SELECT x.product_id, y.product_id, COUNT(*) FROM b x JOIN b y
            ON x.order_id = y.order_id AND x.product_id < y.product_id
            GROUP BY 1, 2 HAVING COUNT(*) >= 0.01 * {n}"""
    ).fetchall()
    assert {r["items"][0] for r in got if len(r["items"]) == 1} == singles
    assert {tuple(r["items"]): r["n_baskets"] for r in got if len(r["items"]) == 2} == {(a, b): k for a, b, k in pairs}
    for r in got:
        where = " AND ".join(f"SUM(CASE WHEN product_id = {p} THEN 1 ELSE 0 END) > 0" for p in r["items"])
        k = con.execute(f"SELECT COUNT(*) FROM (SELECT order_id FROM b GROUP BY order_id HAVING {where})").fetchall()[0][0]
        assert k == r["n_baskets"]


def test_user_segments_cover_every_user(spark):
    folder = tables_dir("odd")
    seg = jobs.user_segments(spark, folder)
    users = read_orders(spark, folder).where(F.col("user_id") != 0).select("user_id").distinct().count()
    assert seg.count() == users == seg.select("user_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_reports_within_bounds(spark, scale):
    folder = tables_dir(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW o AS SELECT * FROM read_parquet('{os.path.join(folder, 'basket_orders.parquet')}')")
    con.execute(f"CREATE VIEW p AS SELECT * FROM read_parquet('{os.path.join(folder, 'order_products.parquet')}')")
    exact = {
        r[0]: (r[1], r[2])
        for r in con.execute("SELECT order_day_name, COUNT(DISTINCT user_id), COUNT(DISTINCT order_id) FROM o GROUP BY 1").fetchall()
    }
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_distinct_users_by_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, (u, o) in exact.items():
        assert abs(got[day][0] - u) <= 0.05 * u and abs(got[day][1] - o) <= 0.05 * o

    values = sorted(r[0] for r in con.execute("SELECT total_products FROM o").fetchall())
    n = len(values)
    for r in jobs.approx_basket_size_quantiles(spark, folder).collect():
        at_most = sum(1 for v in values if v <= r["total_products"])
        assert abs(at_most - r["q"] * n) <= 0.01 * n or (values.count(r["total_products"]) and
                                                           sum(1 for v in values if v < r["total_products"]) <= r["q"] * n <= at_most)

    lines_n = con.execute("SELECT COUNT(*) FROM p").fetchall()[0][0]
    counts = dict(con.execute("SELECT product_id, COUNT(*) FROM p GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in jobs.approx_top_products(spark, folder).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * lines_n} <= set(got)
    assert all(counts[k] >= 0.009 * lines_n and abs(v - counts[k]) <= 0.001 * lines_n for k, v in got.items())
