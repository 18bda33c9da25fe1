"""Session, buyer and category analyses on a few shopping trips, with answers worked out by hand.

The events are made up for the test: a buyer who comes back, a shopper who leaves a full cart,
a cart event without a session, purchases without a price, and a robot.
"""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.plans import breakdowns, journeys, quality, sequences
from shoplens.schema import EVENT_SCHEMA

SHOE = (1, 101, "shoes", "acme")
SOCK = (2, 102, None, "bolt")


def at(day, hour, minute, second=0):
    return dt.datetime(2024, 3, day, hour, minute, second)


def event(time, event_type, item, price, user, session):
    return (time, event_type, *item, price if price is None else Decimal(price), user, session)


EVENTS = [
    event(at(1, 9, 0), "view", SHOE, "50.00", 1, "a"),
    event(at(1, 9, 5), "cart", SHOE, "50.00", 1, "a"),
    event(at(1, 9, 10), "purchase", SHOE, "50.00", 1, "a"),
    event(at(3, 9, 10), "purchase", SHOE, "50.00", 1, "b"),
    event(at(1, 10, 0), "view", SOCK, "5.00", 2, "c"),
    event(at(1, 10, 1), "cart", SOCK, "5.00", 2, "c"),
    event(at(1, 10, 2), "cart", SHOE, "50.00", 2, "c"),
    event(at(1, 10, 5), "cart", SHOE, "50.00", 2, None),
    event(at(2, 9, 30), "purchase", SHOE, "1000.00", 3, "d"),
    event(at(2, 9, 31), "purchase", SOCK, None, 3, "d"),
    *(event(at(1, 11, 0, second), "view", SOCK, "5.00", 9, "robot") for second in range(20)),
    event(at(1, 11, 0, 20), "purchase", SOCK, "5.00", 9, "robot"),
]


@pytest.fixture(scope="module")
def ev(spark):
    return spark.createDataFrame(EVENTS, EVENT_SCHEMA)


def found(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_session_funnel(ev):
    assert found(journeys.session_funnel(ev)) == [(5, 3, 2, 4, 1, 40.0, 80.0)]


def test_cart_abandonment(ev):
    socks, shoes = sorted(found(journeys.cart_abandonment(ev)), key=lambda row: row[0] or "")
    assert socks == (None, 1, 1, 5.0, 1, 100.0)
    assert shoes == ("shoes", 3, 1, 50.0, 1, pytest.approx(100 / 3))


def test_repeat_buyers(ev):
    assert found(journeys.repeat_buyers(ev)) == [(1, 2, at(1, 9, 10), at(3, 9, 10), 2.0)]


def test_brand_loyalty(ev):
    assert found(journeys.brand_loyalty(ev)) == [("acme", 2, 1, 50.0), ("bolt", 2, 0, 0.0)]


def test_price_bands(ev):
    assert found(breakdowns.price_bands(ev)) == [
        ("shoes", "10 to 100", 2, 100.0),
        ("shoes", "1000 and over", 1, 1000.0),
        (None, "under 10", 1, 5.0),
        (None, None, 1, None),
    ]


def test_hourly_conversion_rates(ev):
    assert [tuple(row) for row in breakdowns.hourly_conversion_rates(ev).collect()] == [
        (9, 1, 1, 4, 400.0, 100.0, 400.0),
        (10, 1, 3, 0, 0.0, 300.0, 0.0),
        (11, 20, 0, 1, 5.0, 0.0, None),
    ]


def test_category_activity(spark, ev):
    tree = spark.createDataFrame(
        [(101, "shoes"), (102, None), (103, "hats")], "category_id long, category_code string"
    )
    assert found(quality.category_activity(ev, tree)) == [
        (101, "shoes", 7, 1, 3, 3),
        (102, None, 24, 21, 1, 2),
        (103, "hats", 0, 0, 0, 0),
    ]


def test_shoppers_without_the_robot(ev):
    assert [(row.user_session, row.events) for row in journeys.automated_sessions(ev).collect()] == [("robot", 21)]
    assert found(journeys.shopper_conversion_rates(ev)) == [(200.0, 200.0, 100.0)]
    assert found(journeys.shopper_top_purchased_products(ev)) == [(1, 3), (2, 1)]
    assert found(journeys.shopper_daily_revenue(ev)) == [
        (dt.date(2024, 3, 1), 1, 50.0),
        (dt.date(2024, 3, 2), 2, 1000.0),
        (dt.date(2024, 3, 3), 1, 50.0),
    ]


def test_pace_of_sessions_shorter_than_a_minute(spark):
    def session(name, events, seconds):
        steps = [dt.timedelta(microseconds=seconds * 1_000_000 * i // max(events - 1, 1)) for i in range(events)]
        return [event(at(5, 12, 0) + step, "purchase", SHOE, "1.00", 7, name) for step in steps]

    rows = session("12 in 22 seconds", 12, 22) + session("10 at once", 10, 0) + session("10 in 31 seconds", 10, 31)
    rows += session("9 at once", 9, 0) + session("100 in a day", 100, 80_000) + session(None, 30, 1)
    found = {row.user_session: row for row in journeys.automated_sessions(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert set(found) == {"12 in 22 seconds", "10 at once", "100 in a day"}
    assert found["10 at once"].events_per_minute is None and found["12 in 22 seconds"].events_per_minute == pytest.approx(360 / 11)
    left = journeys.shopper_daily_revenue(spark.createDataFrame(rows, EVENT_SCHEMA)).first()
    assert left.purchases == 10 + 9 + 30


def test_view_to_purchase_lag(spark, ev):
    # Three more buyers of shoes, after 20, 61 and 1.5 seconds; one who only looked after buying.
    half = at(4, 8, 0, 1).replace(microsecond=500_000)
    more = [
        event(at(4, 8, 0), "view", SHOE, "50.00", 4, "e"),
        event(at(4, 8, 0, 20), "purchase", SHOE, "50.00", 4, "e"),
        event(at(4, 8, 0), "view", SHOE, "50.00", 5, "f"),
        event(at(4, 8, 1, 1), "purchase", SHOE, "50.00", 5, "g"),
        event(at(4, 8, 0), "view", SHOE, "50.00", 8, "i"),
        event(half, "purchase", SHOE, "50.00", 8, "i"),
        event(at(4, 8, 0), "purchase", SHOE, "50.00", 6, "h"),
        event(at(4, 8, 1), "view", SHOE, "50.00", 6, "h"),
    ]
    lags = journeys.product_view_to_purchase_lag(ev.union(spark.createDataFrame(more, EVENT_SCHEMA)))
    assert found(lags) == [(1, 4, 40.5), (2, 1, 20.0)]
    fraction = journeys.product_view_to_purchase_lag(spark.createDataFrame(more[4:6], EVENT_SCHEMA))
    assert found(fraction) == [(1, 1, 1.5)]


def test_price_changes_that_stand_alone(spark):
    def views(product, prices):
        return [event(at(day, 9, 0), "view", product, price, 1, "s") for day, price in prices]

    rows = views(SHOE, [(1, "10.00"), (4, "10.00"), (6, "8.00"), (6, "9.00"), (7, "8.00"), (12, None)])
    # Changes two days apart, and one too close to the end of the log.
    rows += views(SOCK, [(4, "5.00"), (6, "6.00"), (8, "5.00"), (11, "7.00")])
    rows += [event(at(day, 10, 0), "purchase", SHOE, "8.00", 2, "t") for day in (3, 6, 6, 8, 9)]
    rows += [event(at(day, 10, 0), "purchase", SOCK, "5.00", 2, "t") for day in (5, 7, 7, 7)]
    (change,) = found(sequences.price_change_response(spark.createDataFrame(rows, EVENT_SCHEMA)))
    assert change[:2] == (1, dt.date(2024, 3, 6)) and [float(price) for price in change[2:4]] == [10.0, 8.0]
    # The shop sold 2 in the three days before and 6 in those from the change on.
    assert change[4:] == (1, 3, 1, 3, 3.0)
