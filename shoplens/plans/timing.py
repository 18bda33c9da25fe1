"""When things happen: unusual hours, the time until buyers return, and how many sessions are
active at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import event_date, hour_number, hours
from shoplens.operators.filters import of_type
from shoplens.operators.ranking import top_k_per_group
from shoplens.schema import PURCHASE


def unusual_hours(ev: DataFrame, month: dt.date, spreads: float = 6.0) -> DataFrame:
    """Every hour of a month with its events and whether they are a peak, a drop or usual.

    An hour is held against the median of the same weekday and hour of day. How far events may
    lie from it is measured on all days at that hour, also by a median, so that neither a rush
    nor an outage hides itself. Hours without any event are part of the calendar.
    """
    first = dt.datetime(month.year, month.month, 1)
    after = (first + dt.timedelta(days=31)).replace(day=1)
    start, end = (F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz") for moment in (first, after))
    counts = ev.where((F.col("event_time") >= start) & (F.col("event_time") < end)).groupBy(
        hour_number("event_time").alias("number")
    )
    counts = counts.agg(F.count(F.lit(1)).alias("events"))
    calendar = ev.sparkSession.range((after - first).days * 24).select((start + hours(F.col("id").cast("int"))).alias("hour"))
    filled = calendar.withColumn("number", hour_number("hour")).join(counts, "number", "left").select(
        "hour", F.coalesce("events", F.lit(0)).alias("events"), F.weekday("hour").alias("weekday"), F.hour("hour").alias("clock")
    )
    expected = filled.withColumn("expected", F.median("events").over(Window.partitionBy("weekday", "clock")))
    off = expected.withColumn("off", F.abs(F.col("events") - F.col("expected")))
    spread = F.greatest(F.median("off").over(Window.partitionBy("clock")), F.lit(1.0))
    room = F.col("spread") * F.lit(spreads)
    verdict = F.when(F.col("events") > F.col("expected") + room, "peak").when(F.col("events") < F.col("expected") - room, "drop")
    return off.withColumn("spread", spread).select("hour", "events", "expected", "spread", verdict.otherwise("usual").alias("verdict"))


UNUSUAL_HOURS_SQL = """
WITH calendar AS (SELECT unnest(generate_series(TIMESTAMP '2025-09-01', TIMESTAMP '2025-09-30 23:00', INTERVAL 1 HOUR)) AS hour),
     counts AS (SELECT date_trunc('hour', event_time) AS hour, count(*) AS n FROM shop_events GROUP BY 1),
     filled AS (SELECT hour, coalesce(n, 0) AS events FROM calendar LEFT JOIN counts USING (hour)),
     usual AS (SELECT *, median(events) OVER (PARTITION BY dayofweek(hour), hour(hour)) AS expected FROM filled),
     spread AS (SELECT *, greatest(median(abs(events - expected)) OVER (PARTITION BY hour(hour)), 1.0) AS spread FROM usual)
SELECT hour, events, expected, spread,
       CASE WHEN events > expected + 6 * spread THEN 'peak' WHEN events < expected - 6 * spread THEN 'drop' ELSE 'usual' END
       AS verdict
FROM spread
"""


def repurchase_curve(ev: DataFrame) -> DataFrame:
    """How many buyers have not bought again, so many days after their first purchase.

    A survival estimate: buyers who have not returned by the end of the log still count for the
    days on which they could have. One row for each number of days after which someone returned.
    """
    last = ev.agg(F.max(event_date("event_time"))).scalar()
    dates = of_type(ev, PURCHASE).where(F.col("user_id").isNotNull()).select("user_id", event_date("event_time").alias("day"))
    in_order = Window.partitionBy("user_id").orderBy("day")
    first_two = dates.distinct().select(
        "day", F.lead("day").over(in_order).alias("next_day"), F.row_number().over(in_order).alias("place")
    )
    waits = first_two.where("place = 1").select(
        F.date_diff(F.coalesce("next_day", last), "day").alias("days"), F.col("next_day").isNotNull().alias("came_back")
    )
    # From here on, one row for each number of days.
    by_days = waits.groupBy("days").agg(F.count(F.lit(1)).alias("users"), F.count_if("came_back").alias("returned"))
    from_here = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until_here = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = by_days.select("days", F.sum("users").over(from_here).alias("at_risk"), "returned").where("returned > 0")
    stay = F.lit(1.0) - F.col("returned") / F.col("at_risk")
    return at_risk.withColumn("waiting_share", F.product(stay).over(until_here))


REPURCHASE_CURVE_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM shop_events
              WHERE event_type = 'purchase' AND user_id IS NOT NULL),
     firsts AS (SELECT user_id, min(day) AS first FROM days GROUP BY 1),
     waits AS (SELECT f.user_id, f.first, min(d.day) AS again FROM firsts f
               LEFT JOIN days d ON d.user_id = f.user_id AND d.day > f.first GROUP BY 1, 2),
     spans AS (SELECT again IS NOT NULL AS came_back,
                      date_diff('day', first, coalesce(again, (SELECT max(CAST(event_time AS DATE)) FROM shop_events))) AS days
               FROM waits),
     counted AS (SELECT CAST(days AS INT) AS days, count(*) FILTER (WHERE came_back) AS returned,
                        (SELECT count(*) FROM spans s WHERE s.days >= spans.days) AS at_risk
                 FROM spans GROUP BY spans.days)
SELECT days, at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days ROWS UNBOUNDED PRECEDING) AS waiting_share
FROM counted WHERE returned > 0
"""


def peak_active_sessions(ev: DataFrame, minutes: int = 30) -> DataFrame:
    """Per date, the largest number of sessions active at one moment, and the earliest such moment.

    A session is active from each of its events for ``minutes``. Its stretches of activity become
    one step up and one step down each; steps at the same moment are added up, and a running
    total within each date starts from the sum of the dates before it.
    """
    times = ev.where(F.col("user_session").isNotNull()).select("user_session", "event_time").distinct()
    in_order = Window.partitionBy("user_session").orderBy("event_time")
    span = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    stretches = times.select(
        "event_time",
        (F.col("event_time") + span).alias("end"),
        F.lag("event_time").over(in_order).alias("before"),
        F.lead("event_time").over(in_order).alias("after"),
    )
    begins = F.col("before").isNull() | (F.col("before") + span <= F.col("event_time"))
    ends = F.col("after").isNull() | (F.col("end") <= F.col("after"))
    step = F.array(
        F.struct(F.col("event_time").alias("at"), begins.cast("long").alias("change")),
        F.struct(F.col("end").alias("at"), (-ends.cast("long")).alias("change")),
    )
    steps = stretches.select(F.inline(step)).where("change != 0").groupBy("at").agg(F.sum("change").alias("change"))
    steps = steps.withColumn("event_date", event_date("at"))

    # One row for each date, with the sessions that are active when it begins.
    dates = steps.groupBy("event_date").agg(F.sum("change").alias("change"))
    earlier = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    midnights = dates.select(
        F.col("event_date").cast("timestamp_ntz").alias("at"),
        F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("change"),
        "event_date",
    )
    moments = steps.unionByName(midnights).groupBy("event_date", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("event_date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = moments.select("event_date", "at", F.sum("change").over(so_far).alias("sessions")).where("sessions > 0")
    peaks = top_k_per_group(active, "event_date", "sessions", "at", 1)
    return peaks.select("event_date", F.col("sessions").alias("peak_sessions"), F.col("at").alias("peak_at"))


PEAK_ACTIVE_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_session, event_time AS t FROM shop_events WHERE user_session IS NOT NULL),
     moments AS (SELECT t FROM e UNION SELECT date_trunc('day', t + INTERVAL 30 MINUTE) FROM e UNION SELECT date_trunc('day', t) FROM e),
     active AS (SELECT m.t, count(DISTINCT user_session) AS n FROM moments m
                JOIN e ON e.t <= m.t AND e.t > m.t - INTERVAL 30 MINUTE GROUP BY 1),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY n DESC, t) AS place FROM active)
SELECT CAST(t AS DATE) AS event_date, n AS peak_sessions, t AS peak_at FROM ranked WHERE place = 1
"""
