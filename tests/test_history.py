"""Order versions, refresh runs, the fields of the API and new products, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from cartlytics import jobs
from cartlytics.operators import payloads
from cartlytics.sources.tables import read_api_responses
from tests.conftest import tables_dir

RESPONSES = "response_id bigint, fetched_at timestamp, status_code int, body string"


def at(minute: int, day: int = 2) -> dt.datetime:
    return dt.datetime(2026, 3, day, 8, minute)


def profile(bodies: list[str]) -> dict[tuple[str, str, str], int]:
    """The same profile with Python's JSON reader."""
    names = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", dict: "object"}
    levels = defaultdict(list)
    listed = lambda v: [x for x in v if isinstance(x, dict)] if isinstance(v, list) else []
    for text in bodies:
        try:
            body = json.loads(text)
        except ValueError:
            continue
        for top in listed([body]):
            levels["envelope"].append(top)
            for order in listed(top.get("orders")):
                levels["order"].append(order)
                levels["product"] += listed(order.get("products"))
    found = Counter()
    for level, objects in levels.items():
        for name in {k for o in objects for k in o}:
            found.update((level, name, names[type(o[name])] if name in o else "absent") for o in objects)
    return dict(found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", None])
def test_api_fields(spark, scale):
    if scale:
        responses = read_api_responses(spark, tables_dir(scale))
    else:
        # Made-up bodies: repeated and escaped names, a name with a dot, elements that are no objects.
        bodies = ['{"a": 1, "a": "x", "orders": [{"p.q": 1.5, "products": [{}, 3, {"\\u0061": null}]}, 7]}', '{"A": {}}', "[]", '{"orders": 4}']
        responses = spark.createDataFrame([(i, at(i), 200, b) for i, b in enumerate(bodies)], RESPONSES)
    bodies = [r.body for r in responses.where("status_code between 200 and 299 and body is not null").collect()]
    rows = payloads.profile_api_fields(responses).collect()
    assert {tuple(r)[:3]: r.n_values for r in rows} == profile(bodies) and len(rows) == len(profile(bodies))


def test_catalogue_writes_aisles_and_departments(spark):
    products = jobs.build_product_catalogue(spark, tables_dir("odd"))
    root = products.inputFiles()[0].rsplit("/products/", 1)[0]
    aisles, departments = (spark.read.parquet(f"{root}/{name}") for name in ("aisles", "departments"))
    assert aisles.where("aisle_id = 0 or aisle is null").isEmpty() and not aisles.isEmpty()
    assert departments.count() == departments.select("department_id").distinct().count() > 0
