"""Peaks and outages reported while events stream in, one verdict for each hour once it has closed.

A verdict rests on earlier hours alone, so it never changes after it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import hours
from shoplens.streaming.reports import closed_hours
from shoplens.streaming.sources import read_event_stream
from shoplens.streaming.tables import run_appending


def _median(values: F.Column) -> F.Column:
    """Median of an array of numbers without NULLs; NULL for an empty one."""
    ordered, size = F.array_sort(values), F.size(values)
    low, high = (F.call_function("div", size + F.lit(more), F.lit(2)).cast("int") for more in (1, 2))
    return F.when(size > 0, (F.get(ordered, low - 1) + F.get(ordered, high - 1)) / F.lit(2.0))


def hour_verdicts(closed: DataFrame, days: int = 14, least_days: int = 7, spreads: float = 6.0) -> DataFrame:
    """Every hour since the first closed one: ``hour, events, expected, spread, verdict``.

    An hour is held against the same hour of the ``days`` days before it: their median is what was
    expected, and the median distance from it, at least 1, is their spread. Beyond so many
    ``spreads`` an hour is a ``peak`` or a ``drop``, else ``usual``; it is ``new`` while fewer than
    ``least_days`` days lie before it. Hours without events have no row in ``closed``
    (``window_start, events``) and count as 0, which is how an outage shows.
    """
    ends = closed.agg(F.min("window_start").alias("first"), F.max("window_start").alias("last")).where("first IS NOT NULL")
    calendar = ends.select(F.explode(F.sequence("first", "last", hours(1))).alias("window_start"))
    filled = calendar.join(closed, "window_start", "left").select(
        F.col("window_start").alias("hour"), F.coalesce("events", F.lit(0)).alias("events")
    )
    # One row per hour of the log, so even years of them are a small table.
    days_before = Window.partitionBy(F.hour("hour")).orderBy("hour").rowsBetween(-days, -1)
    known = filled.withColumn("before", F.collect_list("events").over(days_before))
    expected = known.withColumn("expected", _median(F.col("before")))
    off = F.transform("before", lambda events: F.abs(events - F.col("expected")))
    measured = expected.withColumn("spread", F.greatest(_median(off), F.lit(1.0)))
    distance, room = F.col("events") - F.col("expected"), F.col("spread") * F.lit(spreads)
    verdict = (
        F.when(F.size("before") < least_days, "new").when(distance > room, "peak").when(distance < -room, "drop").otherwise("usual")
    )
    enough = F.size("before") > 0
    return measured.select(
        "hour", "events", "expected", F.when(enough, F.col("spread")).alias("spread"), verdict.alias("verdict")
    )


def run_hour_alerts(
    spark: SparkSession, source: str, state_dir: str, lateness: str = "2 hours", max_files_per_trigger: int | None = None
) -> DataFrame:
    """``hour_verdicts`` for all hours closed so far, brought up to date with ``source``.

    An hour closes when an event arrives that is ``lateness`` past its end; rows that come later
    still are left out.
    """
    counts = closed_hours(read_event_stream(spark, source, max_files_per_trigger), "events", lateness)
    return hour_verdicts(run_appending(spark, counts, state_dir))
