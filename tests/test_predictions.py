"""Predictions rest on the history alone, cover every known user, and keep to what was asked."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import predictions
from shoplens.schema import EVENT_SCHEMA
from shoplens.sources.tables import load_events
from tests.oracle import connect

CUTOFF = dt.datetime(2025, 9, 24)
KNOWN = "SELECT {} FROM shop_events WHERE event_time < TIMESTAMP '2025-09-24' AND user_id IS NOT NULL"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_every_known_user_gets_a_probability_that_tells_buyers_apart(spark, data_dir):
    scores = {r.user_id: r.score for r in jobs.next_week_buyers(spark, data_dir).collect()}
    con = connect(data_dir)
    assert set(scores) == {u for (u,) in con.execute(KNOWN.format("DISTINCT user_id")).fetchall()}
    assert all(0 <= s <= 1 for s in scores.values())
    buyers = {u for (u,) in con.execute(
        "SELECT DISTINCT user_id FROM shop_events WHERE event_type = 'purchase' "
        "AND event_time >= TIMESTAMP '2025-09-24' AND event_time < TIMESTAMP '2025-10-01'").fetchall()} & set(scores)
    pairs = [(scores[b], s) for b in buyers for u, s in scores.items() if u not in buyers]
    assert sum((b > s) + (b == s) / 2 for b, s in pairs) / len(pairs) > 0.6
    assert 0.5 < (sum(scores.values()) / len(scores)) / (len(buyers) / len(scores)) < 2


def test_nothing_to_learn_from(spark):
    # Made up for the test: one user, seen for the first time the day before.
    event = (dt.datetime(2025, 9, 23), "view", 1, 1, None, None, None, 7, "s")
    for events, expected in (([event], [(7, 0.0)]), ([], [])):
        users = predictions.user_activity_features(spark.createDataFrame(events, EVENT_SCHEMA), CUTOFF)
        assert [tuple(r) for r in predictions.next_week_buyers(users).collect()] == expected


def test_everyone_gets_ten_products_they_have_not_bought(spark, data_dir):
    lists = {}
    for r in jobs.product_recommendations(spark, data_dir).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append((r.rank, r.product_id))
    con = connect(data_dir)
    assert set(lists) == {u for (u,) in con.execute(KNOWN.format("DISTINCT user_id")).fetchall()}
    assert all([rank for rank, _ in found] == list(range(1, 11)) for found in lists.values())
    assert all(len({product for _, product in found}) == 10 for found in lists.values())
    bought = con.execute(KNOWN.format("DISTINCT user_id, product_id") + " AND event_type = 'purchase'").fetchall()
    assert not {(u, p) for u, found in lists.items() for _, p in found} & set(bought)


def test_recommendations_of_a_small_catalogue(spark):
    # Made up for the test: four products in two categories, and one user who owns three of them.
    time = dt.datetime(2025, 9, 1)
    rows = [(1, "purchase", 1, 10), (1, "purchase", 2, 10), (1, "purchase", 3, 20), (2, "view", 4, 20), (2, "view", 3, 20)]
    events = [(time, kind, product, category, None, None, None, user, "s") for user, kind, product, category in rows]
    events.append((CUTOFF, "view", 5, 20, None, None, None, 3, "s"))  # too late to count
    ev = spark.createDataFrame(events, EVENT_SCHEMA)
    found = predictions.product_recommendations(ev, CUTOFF).orderBy("user_id", "rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 4), (2, 1, 3), (2, 2, 1), (2, 3, 2), (2, 4, 4)]
    assert predictions.product_recommendations(ev.where(F.lit(False)), CUTOFF).count() == 0


def test_recommendations_are_the_best_of_all_products(spark):
    # Made up for the test: a few heavy buyers, and products of which every seventh has two categories.
    rng = random.Random(7)
    log = []
    for _ in range(1500):
        product = int(60 * rng.random() ** 2)
        category = product % 4 if product % 7 else rng.choice([0, 1])
        log.append((rng.choice(["view", "view", "cart", "purchase"]), product, category, int(25 * rng.random() ** 2)))
    time = dt.datetime(2025, 9, 1)
    events = [(time, kind, product, category, None, None, None, user, "s") for kind, product, category, user in log]
    lists = {}
    for r in predictions.product_recommendations(spark.createDataFrame(events, EVENT_SCHEMA), CUTOFF, 3).orderBy("rank").collect():
        lists.setdefault(r.user_id, []).append(r.product_id)

    sold = Counter((category, product) for kind, product, category, _ in log if kind == "purchase")
    own, taste, owned = Counter(), Counter(), set()
    for kind, product, category, user in log:
        weight = predictions.CART_WEIGHT if kind == "cart" else 1
        own[user, product] += weight
        taste[user, category] += weight
        if kind == "purchase":
            owned.add((user, product))
    in_category = {c: sum(count for (other, _), count in sold.items() if other == c) for c in range(4)}

    def score(user, product):
        alike = sum(taste[user, c] * sold[c, product] / in_category[c] for c in range(4))
        popularity = sum(sold[c, product] for c in range(4)) / sold.total()
        return own[user, product] * predictions.OWN_WEIGHT + alike + popularity * predictions.POPULARITY_WEIGHT

    assert set(lists) == {user for *_, user in log}
    for user, found in lists.items():
        open_to = {product for _, product, *_ in log if (user, product) not in owned}
        best = sorted((score(user, product) for product in open_to), reverse=True)[:3]
        assert set(found) <= open_to and [score(user, product) for product in found] == pytest.approx(best)


def test_later_events_change_nothing(spark, data_dir):
    ev = load_events(spark, data_dir)
    lists = [predictions.product_recommendations(e, CUTOFF).where("rank = 1") for e in (ev, predictions.known_history(ev, CUTOFF))]
    assert lists[0].exceptAll(lists[1]).isEmpty()
