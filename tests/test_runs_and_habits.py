"""Fetch runs with a retry, repaired lines and product replacements, by plain rules on small tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlytics.sinks import files
from cartlytics.plans import habits, repair, runs
from cartlytics.session import work_dir
from cartlytics.sinks import files
from cartlytics.sources import api
from cartlytics.sources.tables import read_api_responses, read_order_products, read_orders
from tests.conftest import tables_dir

ANSWERS = "response_id long, fetched_at timestamp, outcome string, n_orders long"


@pytest.mark.parametrize("share_good", [0.0, 0.3, 0.8, 1.0])
def test_runs_take_answers_in_turn(spark, share_good):
    chance = random.Random(int(share_good * 10))
    times = sorted(dt.datetime(2026, 3, 1) + dt.timedelta(hours=chance.randrange(200)) for _ in range(60))
    answers = [(100 + i, at, "ok" if chance.random() < share_good else "http_error", i) for i, at in enumerate(times)]
    expected, rest = [], answers[:]
    while rest:
        calls = [rest.pop(0)]
        if calls[0][2] != "ok" and rest:
            calls.append(rest.pop(0))
        good = calls[-1] if calls[-1][2] == "ok" else None
        expected.append((len(expected) + 1, calls[0][0], len(calls), good and good[0], good[3] if good else 0))
    shuffled = chance.sample(answers, len(answers))
    found = runs.runs_of_answers(spark.createDataFrame(shuffled, ANSWERS)).orderBy("run_number").collect()
    assert [tuple(r) for r in found] == expected


def test_each_good_answer_is_staged_once(spark):
    responses = read_api_responses(spark, tables_dir("sf0.01"))
    lake = work_dir(spark, "runs-test")
    found = runs.fetch_runs_with_retry(spark, responses, lake).collect()
    assert sum(r.n_calls for r in found) == responses.count()
    staged = [r for r in found if r.staged_response_id is not None]
    assert len(files.list_files(spark, lake, ".json")) == len(staged) > 0


def test_a_failed_call_is_made_once_more(spark, tmp_path):
    log = str(tmp_path)

    def open_url(url, timeout):
        """A made-up API: it notes each call, and answers from the second one on, or never."""
        import io
        import os
        import time

        seen = [name for name in os.listdir(log) if name.startswith(url)]
        open(os.path.join(log, f"{url}-{len(seen)}-{timeout}-{time.time()}"), "w").close()
        if url == "down" or (url == "late" and not seen):
            raise TimeoutError("no answer")
        body = io.BytesIO(b"{}")
        body.headers = None
        return body

    endpoints = spark.createDataFrame([(1, "up"), (2, "late"), (3, "down")], "response_id long, endpoint string")
    fetched = api.fetch_payloads(endpoints, retry_delay=0.5, open_url=open_url).collect()
    rows = sorted(fetched, key=lambda r: r.response_id)
    assert [(r.status_code, r.body, r.n_calls) for r in rows] == [(200, "{}", 1), (200, "{}", 2), (None, None, 2)]
    assert rows[2].error == "TimeoutError: no answer"
    calls = [name.split("-") for name in sorted(os.listdir(log))]
    assert [(c[0], c[2]) for c in calls] == [(u, "30.0") for u in ("down", "down", "late", "late", "up")]
    assert float(calls[3][3]) - float(calls[2][3]) >= 0.5


def test_repairing_twice_changes_nothing(spark):
    orders, lines = read_orders(spark, tables_dir("odd")), read_order_products(spark, tables_dir("odd"))
    fixed_lines = repair.repair_lines(orders, lines).checkpoint()
    fixed = repair.repair_orders(orders, fixed_lines).checkpoint()
    assert fixed.where("order_time_category = 'unknown'").isEmpty()
    again = repair.repair_lines(fixed, fixed_lines.drop("repaired"))
    assert again.drop("repaired").exceptAll(fixed_lines.drop("repaired")).isEmpty() and again.count() == fixed_lines.count()
    assert repair.repair_orders(fixed, again).exceptAll(fixed).isEmpty()
    cleaned = fixed_lines.where("repaired")
    assert cleaned.where("product_name IN ('', 'unknown') OR trim(aisle) = '' OR is_reordered <> int(reordered = 1)").isEmpty()
    assert not cleaned.isEmpty()


def test_substitutes_stand_in_for_missing_products(spark):
    # Made-up baskets: milk (1) is replaced by oat milk (2) now and then; bread (3) is always there, and
    # cream (4) is bought beside milk. All are in one aisle.
    orders, lines = [], []
    for user in range(1, 11):
        for number in range(1, 7):
            order = user * 100 + number
            basket = {3, 2} if (user + number) % 3 == 0 else {3, 1, 4}
            orders.append((order, user, number, "prior"))
            lines += [(order, product, 9) for product in sorted(basket)]
    orders.append(orders[0])
    found = habits.product_substitutes(
        spark.createDataFrame(orders + [(0, 0, 1, "prior")], "order_id long, user_id long, order_number long, eval_set string"),
        spark.createDataFrame(lines * 2 + [(0, 3, 9)], "order_id long, product_id long, aisle_id long"),
    ).collect()
    pairs = {(r.product_id, r.substitute_id) for r in found}
    assert pairs == {(1, 2), (4, 2), (2, 1), (2, 4)}
    assert all(r.score > 0 and r.rank >= 1 for r in found)


def test_substitutes_on_real_baskets(spark):
    folder = tables_dir("sf0.1")
    found = habits.product_substitutes(read_orders(spark, folder), read_order_products(spark, folder)).cache()
    per_product = found.groupBy("product_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"))
    assert not found.isEmpty() and per_product.where("n <> last OR n > 5").isEmpty()
    assert found.where("product_id = substitute_id OR product_id = 0 OR substitute_id = 0").isEmpty()


def test_many_files_are_moved_and_a_missing_one_is_an_error(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.txt").write_text(str(i))
    moves = [(str(tmp_path / f"{i}.txt"), str(tmp_path / "lake" / f"{i}.json")) for i in range(40)]
    files.move_all(spark, moves, str(tmp_path / "lake"))
    assert [(tmp_path / "lake" / f"{i}.json").read_text() for i in range(40)] == [str(i) for i in range(40)]
    with pytest.raises(Exception):
        files.move_all(spark, moves[:1], str(tmp_path / "lake"))


def test_fetched_bodies_are_handed_on_in_parts(monkeypatch, tmp_path):
    monkeypatch.setattr(api, "MAX_HELD_CHARS", 10)
    (tmp_path / "body").write_text("12345")

    class Endpoints:
        """Gives back the function that a task would run."""

        def select(self, *columns):
            return self

        def mapInPandas(self, fetch, schema):
            return fetch

    batch = pd.DataFrame({"response_id": range(5), "endpoint": [f"file://{tmp_path}/body"] * 5})
    parts = list(api.fetch_payloads(Endpoints())([batch]))
    assert [len(part) for part in parts] == [2, 2, 1]
    assert [i for part in parts for i in part["response_id"]] == list(range(5))
