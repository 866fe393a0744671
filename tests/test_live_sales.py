"""Live department sales after amendments, withdrawn batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from cartlytics import jobs
from cartlytics.operators import cleaning
from cartlytics.streaming import live_sales
from tests.conftest import tables_dir


def expected_sales(feed):
    """The totals by plain rules over the whole feed."""
    latest = {}
    for row in cleaning.clean_feed_orders(feed).select("order_id", "received_at", "batch_id", "products.department").collect():
        version = (row.received_at, row.batch_id, sorted(d or "unknown" for d in row.department))
        if row.order_id and (row.order_id not in latest or version > latest[row.order_id]):
            latest[row.order_id] = version
    orders, lines = Counter(), Counter()
    for _, _, departments in latest.values():
        orders.update(set(departments))
        lines.update(departments)
    return {(d, orders[d], lines[d]) for d in orders}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_totals_of_the_whole_feed(spark, scale):
    folder = tables_dir(scale)
    found = jobs.stream_live_department_sales(spark, folder).collect()
    expected = expected_sales(spark.read.parquet(os.path.join(folder, "order_feed.parquet")))
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


def _order(batch, order, minute, departments, hour="9"):
    # A made-up raw order.
    products = [("1", "Apple", "1", "fruit", "1", d, "1", "0") for d in departments]
    received = dt.datetime(2026, 3, 2, 12, minute)
    return batch, received, order, "1", "2", "1", hour, "7", "prior", products
