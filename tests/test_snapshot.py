"""The dashboard snapshot publishes every question of one load together, from shared scans."""

from __future__ import annotations

import contextlib
import io
import json
import uuid

import pytest

from cartlytics import jobs
from cartlytics.plans import baskets, snapshot
from cartlytics.session import work_dir
from tests.conftest import tables_dir

SINGLE_TABLE = [
    (snapshot.ORDERS_QUESTIONS, jobs._o),
    (snapshot.ORDER_KIND_QUESTIONS, jobs._o),
    (snapshot.DISTINCT_ORDER_QUESTIONS, jobs._o),
    (snapshot.LINES_QUESTIONS, jobs._p),
    (snapshot.LINE_KIND_QUESTIONS, jobs._p),
    (snapshot.LINES_PER_ORDER_QUESTIONS, jobs._p),
]


@pytest.fixture(scope="module")
def tables(spark):
    orders, lines = jobs._o(spark, tables_dir("sf0.01")), jobs._p(spark, tables_dir("sf0.01"))
    name = f"shared_{uuid.uuid4().hex[:10]}"
    return orders, lines, snapshot.share_rows(orders, lines, name, work_dir(spark, name))


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_every_question_is_answered_as_from_the_tables(spark):
    d = tables_dir("sf0.01")
    rows = jobs.dashboard_snapshot(spark, d).collect()
    assert len({r["published_at"] for r in rows}) == 1
    expected = {n: q(read(spark, d)) for questions, read in SINGLE_TABLE for n, q in questions.items()}
    expected |= {n: q(jobs._o(spark, d), jobs._p(spark, d)) for n, q in snapshot.JOINED_QUESTIONS.items()}
    assert {r["question"] for r in rows} == set(expected)
    for name, answer in expected.items():
        published = sorted((r["position"], r["row"]) for r in rows if r["question"] == name)
        assert [p for p, _ in published] == list(range(1, len(published) + 1))
        direct = [json.loads(r) for r in answer.toJSON().collect()]
        found = [json.loads(r) for _, r in published]
        if name in ("first_vs_repeat", "first_vs_repeat_basket"):  # these state no order
            direct, found = (sorted(x, key=json.dumps) for x in (direct, found))
        assert found == direct, name


def test_tables_are_scanned_at_most_three_times(spark, tables):
    """Once or twice to merge rows, the rest to answer questions."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(snapshot.dashboard_snapshot(*tables))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert plan.count("basket_orders.parquet") == 2
    assert plan.count("order_products.parquet") == 1


def test_joined_questions_do_not_shuffle_before_the_join(spark, tables):
    _, _, shared = tables
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(baskets.basket_size_by_day(shared.orders, shared.lines))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below_join = plan[plan.index("SortMergeJoin") :]
    assert "Exchange" not in below_join
