"""Reports from raw lines equal the same analyses over lines parsed in plain Python."""

import os

import pyarrow.parquet as pq
import pytest

from shoplens import jobs
from shoplens.plans import monthly, reports
from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA, PATH_COLUMNS
from tests import brute_force as bf
from tests.oracle import rows

REPORT_JOBS = {
    "user_activity": jobs.user_activity_report,
    "conversion_rates": jobs.conversion_rate_report,
    "avg_purchases_per_customer": jobs.avg_purchases_per_customer_report,
    "purchases_by_date": jobs.purchases_by_date_report,
    "purchases_by_weekday": jobs.purchases_by_weekday_report,
    "views_by_weekday": jobs.views_by_weekday_report,
    "most_viewed_categories": jobs.most_viewed_categories_report,
    "top_carted_categories": jobs.top_carted_categories_report,
    "least_grossing_categories": jobs.least_grossing_categories_report,
    "top_purchased_brands": jobs.top_purchased_brands_report,
    "top_purchased_products": jobs.top_purchased_products_report,
    "top_customers": jobs.top_customers_report,
    "smartphone_brand_purchases": jobs.smartphone_brand_purchases_report,
    "smartphone_brand_views": jobs.smartphone_brand_views_report,
}

ORDERED = {"user_activity": False, "conversion_rates": False, "avg_purchases_per_customer": False,
           "purchases_by_weekday": False, "views_by_weekday": False}


def python_events(spark, data_dir, mode):
    records = pq.read_table(f"{data_dir}/event_lines.parquet").to_pylist()
    parsed = [bf.parse(r["line"], mode) for r in records if bf.is_content(r["line"])]
    return spark.createDataFrame([tuple(p[c] for c in EVENT_COLUMNS) for p in parsed if p is not None], EVENT_SCHEMA)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(spark, data_root, request):
    data_dir = f"{data_root}/{request.param}"
    if not os.path.isdir(data_dir):
        pytest.skip("no such tables")
    return data_dir, python_events(spark, data_dir, "report").cache()


@pytest.mark.parametrize("name", sorted(REPORT_JOBS))
def test_report_from_lines(spark, scale, name):
    data_dir, ev = scale
    got = REPORT_JOBS[name](spark, data_dir)
    want = monthly.REPORTS_BY_NAME[name].compute(ev)
    ordered = ORDERED.get(name, True)
    assert got.columns == want.columns
    assert rows(got.collect(), ordered) == rows(want.collect(), ordered)


def test_path_reports(spark, scale):
    data_dir, ev = scale
    user = jobs.top_customer(ev)
    journey = jobs.user_journey_report(spark, data_dir, user)
    assert rows(journey.collect(), True) == rows(reports.user_journey(ev, user).collect(), True)
    lenient = python_events(spark, data_dir, "permissive")
    session = jobs.busiest_purchase_session(lenient)
    path = jobs.purchase_path_report(spark, data_dir, session)
    assert path.columns == list(PATH_COLUMNS)
    assert rows(path.collect(), True) == rows(reports.session_path(lenient, session).collect(), True)
