"""Properties of the cleaning and loading path on generated raw orders, and
checks on the physical plans of the main jobs.

The generated feed rows are made up for the tests and deliberately messy.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from hypothesis import strategies as st

from cartlytics import jobs
from cartlytics.operators import cleaning
from cartlytics.plans import repair
from cartlytics.sources.tables import read_order_products, read_orders
from tests.conftest import tables_dir

INT_TEXT = st.one_of(
    st.none(),
    st.just(""),
    st.integers(-3, 40).map(str),
    st.integers(0, 30).map(lambda i: f" {i}\t"),
)
NAME = st.one_of(st.none(), st.just(""), st.just("   "), st.sampled_from(["Banana", " Milk ", "Tea　", "Kale"]))
TEXT = st.one_of(st.none(), st.just(""), st.just("  "), st.sampled_from(["produce", " dairy ", "frozen"]))

PRODUCT = st.fixed_dictionaries(
    {
        "product_id": INT_TEXT,
        "product_name": NAME,
        "aisle_id": INT_TEXT,
        "aisle": TEXT,
        "department_id": INT_TEXT,
        "department": TEXT,
        "add_to_cart_order": INT_TEXT,
        "reordered": st.sampled_from([None, "", "0", "1", "2"]),
    }
)
ORDER = st.fixed_dictionaries(
    {
        "batch_id": st.integers(1, 4),
        "received_at": st.just(dt.datetime(2026, 3, 2, 12, 0)),
        "order_id": st.integers(0, 12).map(str),
        "user_id": INT_TEXT,
        "order_number": INT_TEXT,
        "order_dow": INT_TEXT,
        "order_hour_of_day": INT_TEXT,
        "days_since_prior_order": st.one_of(st.none(), st.sampled_from(["0", "7", "14.5", " 30 "])),
        "eval_set": st.sampled_from([None, "", "prior", "train", " Test"]),
        "products": st.one_of(st.none(), st.lists(PRODUCT, max_size=4)),
    }
)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cleaning_has_no_shuffle_and_no_python(spark):
    feed = spark.read.parquet(f"{tables_dir('sf0.01')}/order_feed.parquet")
    plan = _plan(cleaning.clean_feed_rows(feed))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_is_a_heap_not_a_sort(spark):
    plan = _plan(jobs.top_products(spark, tables_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.department_reorder_rate(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<department:string,is_reordered:smallint>" in plan
    plan = _plan(jobs.basket_size_by_day(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<order_id:bigint,order_dow:smallint,order_day_name:string>" in plan
    assert "ReadSchema: struct<order_id:bigint>" in plan


def test_joined_reports_aggregate_before_joining(spark):
    plan = _plan(jobs.first_vs_repeat_basket(spark, tables_dir("sf0.01")))
    tree = plan.split("\n(1) ")[0]
    below_join = re.split("BroadcastHashJoin|SortMergeJoin", tree)[-1]
    assert below_join != tree
    # Both sides aggregate, each in a partial and a final step.
    assert below_join.count("HashAggregate") >= 4


def _ran(found) -> str:
    found.collect()
    return found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.product_reorder_rates,
        jobs.table_quality_report,
        jobs.user_product_history,
        jobs.recommend_new_products,
        jobs.next_basket_products,
        jobs.product_substitutes,
    ],
)
def test_rows_with_nearly_unique_keys_are_dealt_before_they_are_grouped(spark, job):
    assert "REPARTITION_BY_NUM" in _ran(job(spark, tables_dir("sf0.001")))


def test_cube_forms_subtotals_where_orders_were_joined(spark):
    plan = _ran(jobs.dashboard_cube(spark, tables_dir("sf0.001")))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_repair_deals_rows_before_it_looks_for_copies(spark):
    orders, lines = (read(spark, tables_dir("sf0.001")) for read in (read_orders, read_order_products))
    repaired = repair.repair_lines(orders, lines)
    assert "REPARTITION_BY_NUM" in _ran(repaired)
    assert "REPARTITION_BY_NUM" in _ran(repair.repair_orders(orders, repaired.localCheckpoint()))
