"""Details of the reports over delivered lines: exact prices, and logs without a purchase."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from shoplens import jobs
from shoplens.plans import monthly, reports
from shoplens.schema import EVENT_SCHEMA

# Made-up lines: tiny and very large prices.
PRICES = ["0.004", "0.004", "123456789012345678.00"]
LINE = "2025-09-01 00:00:0{i} UTC,purchase,1,{i},{code},b,{price},7,s"


def test_prices_are_summed_as_written(spark):
    codes = ["small", "small", "large"]
    lines = [(LINE.format(i=i, code=code, price=price),) for i, (code, price) in enumerate(zip(codes, PRICES))]
    ev = monthly.report_events(spark.createDataFrame(lines, "line string"))
    assert {row.price for row in ev.collect()} == {Decimal(price).quantize(Decimal("1e-10")) for price in PRICES}
    revenue = {row.category_code: float(row.revenue) for row in reports.least_grossing_categories(ev).collect()}
    assert revenue == {"small": pytest.approx(0.008), "large": pytest.approx(123456789012345678.0)}


def test_without_purchases_there_is_no_default_session_or_user(spark):
    folder = tempfile.mkdtemp()
    row = (dt.datetime(2025, 9, 1), "view", 1, 1, "c", "b", Decimal("1.00"), -1, "")
    spark.createDataFrame([row], EVENT_SCHEMA).write.parquet(f"{folder}/shop_events.parquet")
    line = '2025-09-01 00:00:00 UTC,view,1,1,c,b,1.00,-1,""'
    lines = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")
    lines.write.parquet(f"{folder}/event_lines.parquet")
    for job in (jobs.session_path, jobs.user_journey, jobs.purchase_path_report, jobs.user_journey_report):
        assert job(spark, folder).collect() == []
