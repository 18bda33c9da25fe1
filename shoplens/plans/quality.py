"""Data-quality checks on the event log: repeated rows, category drift, stray dates.

None of them changes the log; each returns the offending groups for inspection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import event_date
from shoplens.operators.aggregates import type_counts
from shoplens.schema import CART, EVENT_COLUMNS, PURCHASE, VIEW


# Different rows that one task groups.
ROWS_PER_TASK = 1 << 18


def repeated_event_rows(ev: DataFrame) -> DataFrame:
    """Every distinct event row that occurs more than once, with its number of copies.

    Grouping on all nine columns treats NULL as equal to NULL. Hardly any row has a copy, so
    rows are dealt out first, to as many tasks as their number needs (counted by a job): grouping
    them where they are read would hold nearly all of a task's rows in memory and merge few.
    """
    tasks = 1 + ev.count() // ROWS_PER_TASK
    counts = ev.repartition(tasks, *EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > F.lit(1))


REPEATED_EVENT_ROWS_SQL = f"""
SELECT {", ".join(EVENT_COLUMNS)}, count(*) AS copies FROM shop_events
GROUP BY ALL HAVING count(*) > 1
"""


def category_code_mismatches(ev: DataFrame, tree: DataFrame) -> DataFrame:
    """(category_id, code) pairs of events that disagree with the category lookup.

    The events are first reduced to their distinct (category_id, category_code) pairs
    with counts, so only that small aggregate meets the lookup, by whatever join Spark
    chooses for their measured sizes.
    """
    pairs = ev.groupBy("category_id", F.col("category_code").alias("event_code")).agg(
        F.count(F.lit(1)).alias("events")
    )
    lookup = tree.select(
        F.col("category_id").alias("tree_id"), F.col("category_code").alias("tree_code"), F.lit(True).alias("known")
    )
    joined = pairs.join(lookup, pairs["category_id"] == lookup["tree_id"], "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    disagrees = ~known | ~F.col("event_code").eqNullSafe(F.col("tree_code"))
    return joined.where(disagrees).select(
        "category_id", "event_code", "tree_code", known.alias("known"), "events"
    )


CATEGORY_CODE_MISMATCHES_SQL = """
SELECT e.category_id, e.category_code AS event_code, t.category_code AS tree_code,
       t.category_id IS NOT NULL AS known, count(*) AS events
FROM shop_events e LEFT JOIN category_tree t ON e.category_id = t.category_id
WHERE t.category_id IS NULL OR e.category_code IS DISTINCT FROM t.category_code
GROUP BY 1, 2, 3, 4
"""


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """First instant of ``YYYY-MM`` and of the month after it."""
    start = dt.datetime.strptime(month, "%Y-%m")
    end = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, end


def events_outside_month(ev: DataFrame, month: str = "2025-09") -> DataFrame:
    """Events and purchases per date, for dates outside ``month``; the range filter
    on ``event_time`` reaches the Parquet scan."""
    start, end = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in month_bounds(month))
    outside = ev.where((F.col("event_time") < start) | (F.col("event_time") >= end))
    dated = outside.select(event_date("event_time").alias("event_date"), "event_type")
    counts = dated.groupBy("event_date").agg(F.count(F.lit(1)).alias("events"), *type_counts(purchases=PURCHASE))
    return counts.orderBy("event_date")


EVENTS_OUTSIDE_MONTH_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM shop_events
WHERE event_time < TIMESTAMP '2025-09-01' OR event_time >= TIMESTAMP '2025-10-01'
GROUP BY 1 ORDER BY 1
"""


def category_activity(ev: DataFrame, tree: DataFrame) -> DataFrame:
    """Every category of the lookup with its events, views, carts and purchases, zero
    when it has none: which catalogue categories the month never touched.

    Events are first reduced to one row per category id; only that aggregate meets the
    lookup, which stays a fixed-size dimension.
    """
    per_id = ev.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("events"), *type_counts(views=VIEW, carts=CART, purchases=PURCHASE)
    )
    joined = tree.join(per_id, "category_id", "left")
    measures = ["events", "views", "carts", "purchases"]
    return joined.select(
        "category_id", "category_code", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures]
    )


CATEGORY_ACTIVITY_SQL = """
SELECT t.category_id, t.category_code, coalesce(e.events, 0) AS events, coalesce(e.v, 0) AS views,
       coalesce(e.c, 0) AS carts, coalesce(e.p, 0) AS purchases
FROM category_tree t LEFT JOIN (
  SELECT category_id, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'view') AS v,
         count(*) FILTER (WHERE event_type = 'cart') AS c,
         count(*) FILTER (WHERE event_type = 'purchase') AS p
  FROM shop_events GROUP BY 1) e ON t.category_id = e.category_id
"""


def clean_events(ev: DataFrame) -> DataFrame:
    """Each different event once, with its date and number of copies.

    Event types and brands lose case and outer spaces first, and are NULL if nothing is left.
    """
    tidy = {c: F.nullif(F.lower(F.trim(c)), F.lit("")) for c in ("event_type", "brand")}
    merged = ev.withColumns(tidy).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return merged.select(event_date("event_time").alias("event_date"), *EVENT_COLUMNS, "copies")
