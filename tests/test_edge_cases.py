"""The reports on a small hand-written file with duplicates, NULLs and bad lines.

``edge_events.csv`` holds made-up events for the test: a header, eleven valid rows and
five malformed ones (a bad id, a bad price, a bad time, too few and too many fields).
"""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from shoplens.plans import reports
from shoplens.schema import EVENT_SCHEMA
from shoplens.sources.lines import read_events

EDGE_CSV = os.path.join(os.path.dirname(__file__), "edge_events.csv")


@pytest.fixture(scope="module")
def ev(spark):
    folder = tempfile.mkdtemp(prefix="shoplens-edge-")
    shutil.copy(EDGE_CSV, folder)
    return read_events(spark, folder).cache()


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_user_activity(ev):
    assert sorted(pairs(reports.user_activity(ev))) == [("cart", 1), ("purchase", 6), ("view", 3)]


def test_conversion_rates(ev):
    assert pairs(reports.conversion_rates(ev)) == [(150.0, 25.0, 600.0)]


def test_avg_purchases_per_customer(ev):
    assert pairs(reports.avg_purchases_per_customer(ev)) == [(4, 3, 1.33)]


def test_purchases_by_date(ev):
    assert pairs(reports.purchases_by_date(ev)) == [(dt.date(2024, 1, 5), 2), (dt.date(2024, 1, 7), 4)]


def test_weekdays(ev):
    assert sorted(pairs(reports.purchases_by_weekday(ev))) == [("Friday", 2), ("Sunday", 4)]
    assert sorted(pairs(reports.views_by_weekday(ev))) == [("Friday", 2), ("Saturday", 1), ("Sunday", 1)]


def test_category_rankings(ev):
    assert pairs(reports.most_viewed_categories(ev)) == [("electronics.smartphone", 2), ("apparel.shoes", 1), (None, 0)]
    assert pairs(reports.top_carted_categories(ev)) == [("electronics.smartphone", 1)]
    assert pairs(reports.least_grossing_categories(ev)) == [
        ("apparel.shoes", None),
        (None, 0.30),
        ("electronics.smartphone", 250.40),
    ]


def test_brand_product_customer_rankings(ev):
    assert pairs(reports.top_purchased_brands(ev)) == [("acme", 2), ("bolt", 2), ("crest", 1), (None, 0)]
    assert pairs(reports.top_purchased_products(ev)) == [(1, 2), (3, 2), (2, 1), (4, 1)]
    assert pairs(reports.top_customers(ev)) == [(10, 3), (20, 2), (30, 1)]


def test_category_brands(ev):
    assert pairs(reports.category_brand_purchases(ev)) == [("acme", 2), (None, 1)]
    assert pairs(reports.category_brand_views(ev)) == [("acme", 1), (None, 1)]


def test_paths(ev):
    path = reports.session_path(ev, "s1")
    assert [(r.event_type, r.product_id) for r in path.collect()] == [
        ("view", 2), ("view", 1), ("cart", 1), ("purchase", 1), ("purchase", 1)
    ]
    journey = reports.user_journey(ev, 10).collect()
    assert len(journey) == 6 and journey[-1].user_session == "s2"
    assert reports.session_path(ev, "nope").count() == 0


def test_empty_table(spark):
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    assert pairs(reports.conversion_rates(empty)) == [(None, None, None)]
    assert pairs(reports.avg_purchases_per_customer(empty)) == [(0, 0, None)]
    assert reports.user_activity(empty).count() == 0
    assert reports.top_purchased_brands(empty).count() == 0
