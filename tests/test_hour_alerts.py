"""Verdicts on hours as they close, against a plain search, with files delivered in two rounds."""

import datetime as dt
import os
import random
import statistics
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from shoplens.schema import EVENT_SCHEMA
from shoplens.streaming import alerts
from tests.oracle import rows

START = dt.datetime(2025, 8, 30, 5)
HOUR = dt.timedelta(hours=1)
RUSH, OUTAGE = START + 24 * 11 * HOUR, [START + (24 * 15 + i) * HOUR for i in range(3)]


def plain_verdicts(counts, last):
    """Every hour from the first one to ``last``, judged by the fourteen days before it."""
    hour, found = min(counts), []
    while hour <= last:
        before = [counts.get(hour - day * 24 * HOUR, 0) for day in range(1, 15) if hour - day * 24 * HOUR >= min(counts)]
        expected = spread = None
        if before:
            expected = float(statistics.median(before))
            spread = max(float(statistics.median(abs(n - expected) for n in before)), 1.0)
        events = counts.get(hour, 0)
        if len(before) < 7:
            verdict = "new"
        else:
            verdict = "peak" if events > expected + 6 * spread else "drop" if events < expected - 6 * spread else "usual"
        found.append((hour, events, expected, spread, verdict))
        hour += HOUR
    return found


def test_rush_and_outage_are_reported_once_their_hours_close(spark):
    # Made-up events: 12 to 16 an hour for twenty days, with one rush and three silent hours.
    rng = random.Random(3)
    counts = {START + i * HOUR: rng.randrange(12, 17) for i in range(24 * 20)}
    counts[RUSH] = 90
    for hour in OUTAGE:
        del counts[hour]
    times = [hour + dt.timedelta(minutes=rng.randrange(60)) for hour, n in counts.items() for _ in range(n)]
    times.sort()
    work = tempfile.mkdtemp(prefix="shoplens-alerts-")
    os.makedirs(f"{work}/landing")
    size = -(-len(times) // 6)
    earlier = []
    for delivery in (range(4), range(4, 6)):
        for part in delivery:
            own = times[part * size : (part + 1) * size]
            table = {"event_time": pa.array(own, pa.timestamp("us")), "event_type": ["view"] * len(own), "product_id": [1] * len(own)}
            pq.write_table(pa.table(table), f"{work}/landing/{part}.parquet")
            stamp = 1_750_000_000 + 60 * part  # files are taken in order of their modification time
            os.utime(f"{work}/landing/{part}.parquet", (stamp, stamp))
        found = alerts.run_hour_alerts(spark, f"{work}/landing", f"{work}/state", max_files_per_trigger=1)
        seen = rows(found.collect())
        closed = max(row[0] for row in seen)
        assert closed + 3 * HOUR <= own[-1] < closed + 4 * HOUR
        assert seen == rows(plain_verdicts(counts, closed))
        assert set(earlier) <= set(seen)
        earlier = seen
    told = {row[0]: row[4] for row in seen if row[4] not in ("usual", "new")}
    assert told == {RUSH: "peak", **dict.fromkeys(OUTAGE, "drop")}


def test_nothing_closed_yet(spark):
    work = tempfile.mkdtemp(prefix="shoplens-alerts-")
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(f"{work}/landing")
    assert alerts.run_hour_alerts(spark, f"{work}/landing", f"{work}/state").collect() == []
