"""Column functions against plain Python on generated values."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.expressions import hour_start, percentage, rounded_ratio, utc_instant, utc_wall_clock, weekday_name

COUNTS = st.integers(min_value=0, max_value=10**9)
TIMES = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(COUNTS, COUNTS), min_size=1, max_size=200))
def test_ratios_and_percentages(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", rounded_ratio("a", "b").alias("r"), percentage("a", "b").alias("p")).collect()
    for row in got:
        if row.b == 0:
            assert row.r is None and row.p is None
            continue
        exact = (Decimal(row.a) / Decimal(row.b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row.r == float(exact)
        assert row.p == row.a / row.b * 100


@settings(max_examples=5, deadline=None)
@given(st.lists(TIMES, min_size=1, max_size=200))
def test_calendar_parts(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    got = df.select(
        "t",
        weekday_name("t").alias("weekday"),
        hour_start("t").alias("hour"),
        utc_wall_clock(utc_instant("t")).alias("back"),
        F.unix_micros(utc_instant("t")).alias("micros"),
    ).collect()
    for row in got:
        assert row.weekday == row.t.strftime("%A")
        assert row.hour == row.t.replace(minute=0, second=0, microsecond=0)
        assert row.back == row.t
        epoch = dt.datetime(1970, 1, 1)
        assert row.micros == (row.t - epoch) // dt.timedelta(microseconds=1)
