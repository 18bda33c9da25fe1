"""Product sets, category influence, stored summaries and forecasts against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shoplens import jobs
from shoplens.plans import patterns, predictions, summaries
from shoplens.schema import EVENT_SCHEMA
from shoplens.sources.lines import parse_event_lines
from tests.oracle import connect

START = dt.datetime(2025, 9, 1)


def event(minute, kind, product=1, category="c", user=1, session="s", price=None):
    return (START + dt.timedelta(minutes=minute), kind, product, 1, category, None, price, user, session)


def test_product_sets_equal_counting_every_set(spark):
    rng = random.Random(4)
    views = [event(0, "view", product=min(rng.randrange(1, 12), rng.randrange(1, 12)), session=f"s{rng.randrange(120)}") for _ in range(700)]
    views += views[:50] + [event(0, "view", product=5, session=None), event(0, "cart", product=1, session="s1")]
    baskets = defaultdict(set)
    for row in views:
        if row[1] == "view" and row[8] is not None:
            baskets[row[8]].add(row[2])
    counts = Counter(held for basket in baskets.values() for size in range(1, 12) for held in combinations(sorted(basket), size))
    needed = max(6, -(-len(baskets) * 50 // 1000))
    expected = {}
    for held, sessions in counts.items():
        if len(held) >= 3 and sessions >= needed:
            for product in held:
                given = tuple(x for x in held if x != product)
                confidence = sessions / counts[given]
                expected[given, product] = (sessions, confidence, confidence / (counts[product,] / len(baskets)))
    ev = spark.createDataFrame(views, EVENT_SCHEMA)
    found = patterns.product_sets_viewed_together(ev, per_thousand=50, least_sessions=6).collect()
    assert max(len(row.given) for row in found) >= 3
    assert {(tuple(row.given), row.product_id): pytest.approx(tuple(row)[2:]) for row in found} == expected and len(found) == len(expected)
    assert patterns.product_sets_viewed_together(ev.limit(0)).collect() == []


def influence(paths):
    """Removal effects by walking the chain of all steps a thousand times over, without a matrix inverse."""
    steps, starts = defaultdict(Counter), Counter(path[0] for path in paths)
    for path in paths:
        for here, there in zip(path, path[1:], strict=False):
            steps[here][there] += 1

    def bought(removed):
        at, total = {c: n / len(paths) for c, n in starts.items()}, 0.0
        for _ in range(1000):
            after = defaultdict(float)
            for category, share in at.items():
                if category != removed:
                    for there, n in steps[category].items():
                        after[there] += share * n / steps[category].total()
            total += after.pop("BOUGHT", 0)
            after.pop("LEFT", None)
            at = after
        return total

    every = bought("nothing")
    return {c: (sum(c in path for path in paths), 1 - bought(c) / every if every else None) for c in steps}


def test_category_influence_equals_walking_the_chain(spark):
    rng = random.Random(8)
    rows, paths = [], []
    for number in range(60):
        path = [rng.choice(["a", "b", None, "d.e"]) for _ in range(rng.randrange(1, 6))]
        events = [event(place, "view", product=place, category=c, session=f"s{number}") for place, c in enumerate(path)]
        buys = rng.random() < 0.4
        if buys:
            events += [event(len(path) - 1, "purchase", session=f"s{number}"), event(9, "purchase", session=f"s{number}")]
            events += [event(20, "view", category="after buying", session=f"s{number}")]
        rows += events + events[:1]
        paths.append([*path, "BOUGHT" if buys else "LEFT"])
    rows += [event(0, "view", session=None), event(0, "purchase", session="only buys")]
    # Two categories at one moment: alphabetical order, NULL first.
    rows += [event(0, "view", category=c, session="tie") for c in ("b", None, "a")]
    paths.append([None, "a", "b", "LEFT"])
    steps = patterns.category_steps(spark.createDataFrame(rows, EVENT_SCHEMA))
    found = {row.category_code: tuple(row)[1:] for row in patterns.category_purchase_influence(steps).collect()}
    assert found == {c: pytest.approx(effect, abs=1e-9) for c, effect in influence(paths).items()}
    unsold = patterns.category_steps(spark.createDataFrame([event(0, "view")], EVENT_SCHEMA))
    assert [tuple(row) for row in patterns.category_purchase_influence(unsold).collect()] == [("c", 1, None)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_rolling_users_are_close_to_exact_numbers(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    con = connect(data_dir)
    users = defaultdict(set)
    for day, user in con.execute("SELECT DISTINCT CAST(event_time AS DATE), user_id FROM shop_events WHERE user_id IS NOT NULL").fetchall():
        users[day].add(user)
    found = jobs.rolling_active_users(spark, data_dir).collect()
    assert {(row.event_date, row.days) for row in found} == {(day, days) for day in users for days in (1, 7, 28)}
    for row in found:
        now, before = (
            set().union(*(users.get(row.event_date - dt.timedelta(days=back), set()) for back in range(start, start + row.days)))
            for start in (0, row.days)
        )
        assert abs(row.users - len(now)) <= max(2, 0.05 * len(now))
        assert abs(row.returning_users - len(now & before)) <= max(2, 0.05 * len(now | before))


def test_restated_sales_file_by_file(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.01/event_lines.parquet")
    events = parse_event_lines(lines, mode="strict")
    sales = defaultdict(lambda: [0, 0])
    expected, rows = {}, events.where("event_type = 'purchase' AND event_time IS NOT NULL").collect()
    for name in sorted({row.file_name for row in rows}):
        before = {day: tuple(total) for day, total in sales.items()}
        own = [row for row in rows if row.file_name == name]
        for row in own:
            total = sales[row.event_time.date()]
            total[0] += 1
            total[1] += row.price or 0
        for day in {row.event_time.date() for row in own}:
            old, new = before.get(day, (0, 0)), sales[day]
            expected[name, day] = (old[0], new[0], float(old[1]), float(new[1]))
    found = jobs.restated_daily_sales(spark, f"{data_root}/sf0.01").collect()
    assert {(row.file_name, row.event_date): tuple(row)[2:] for row in found} == expected and len(found) == len(expected)

    # The last file comes later, and is delivered twice.
    table, last = f"{tmp_path}/sales", max(row.file_name for row in rows)
    summaries.add_daily_sales(spark, events.where(events.file_name < last), table, first=True)
    for _ in range(2):
        summaries.add_daily_sales(spark, events.where(events.file_name == last), table)
    again = summaries.restated_daily_sales(spark.read.parquet(table)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_forecast_beats_repeating_last_week(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    con = connect(data_dir)
    sold = dict(
        ((category, day), n)
        for category, day, n in con.execute(
            "SELECT category_code, CAST(event_time AS DATE), count(*) FROM shop_events WHERE event_type = 'purchase' GROUP BY 1, 2"
        ).fetchall()
    )
    found = jobs.category_demand_forecast(spark, data_dir).collect()
    categories = {category for category, day in sold if day < dt.date(2025, 9, 24)}
    assert {(row.category_code, row.event_date) for row in found} == {(c, dt.date(2025, 9, 24 + d)) for c in categories for d in range(7)}
    week = dt.timedelta(days=7)
    actual = np.array([sold.get((row.category_code, row.event_date), 0) for row in found])
    repeated = np.array([sold.get((row.category_code, row.event_date - week), 0) for row in found])
    expected = np.array([row.expected_purchases for row in found])
    assert (expected >= 0).all() and 0.75 <= expected.sum() / actual.sum() <= 1.25
    assert np.abs(expected - actual).sum() <= 0.9 * np.abs(repeated - actual).sum()


def test_forecast_uses_only_the_past(spark):
    rows = [event(60 * 24 * day, "purchase") for day in range(14)]
    cutoff = START + dt.timedelta(days=14)
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    later = spark.createDataFrame([event(60 * 24 * 15, "purchase", category="new")] * 9, EVENT_SCHEMA)
    found = predictions.category_demand_forecast(ev.union(later), cutoff).collect()
    assert [(row.category_code, row.expected_purchases) for row in found] == [("c", pytest.approx(1.0))] * 7
    assert predictions.category_demand_forecast(later, cutoff).collect() == []
