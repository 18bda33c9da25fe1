"""Reports kept current while events stream in.

Each report is a streaming aggregation over the typed events. Its state (the running
counts per key) lives in the query's checkpoint folder, so a stopped job resumes from
the last committed micro-batch and counts no file twice; the current result is
written by ``SnapshotSink`` after every micro-batch. No report closes a window or
drops late rows: a late event still counts for its own date, hour or category.

``run_report`` processes everything that has arrived and stops (a catch-up run that a
scheduler can repeat); ``start_report`` keeps the query running with a trigger
interval. Both take the source folder, the checkpoint folder and the output folder, so
repeated runs with the same folders continue where the last one stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.expressions import event_date, hour_start, hours, percentage, revenue, utc_instant, utc_wall_clock
from shoplens.operators.aggregates import type_counts
from shoplens.operators.filters import of_type
from shoplens.operators.ranking import ranking_order
from shoplens.schema import CART, PURCHASE, VIEW
from shoplens.streaming.snapshots import SnapshotSink, read_latest
from shoplens.streaming.sources import read_event_stream
from shoplens.streaming.tables import run_appending


def running_user_activity(events: DataFrame) -> DataFrame:
    """Events with a known user per event type."""
    return events.groupBy("event_type").agg(F.count("user_id").alias("users"))


def running_purchases_by_date(events: DataFrame) -> DataFrame:
    """Purchases with a known user per UTC date; no date is ever closed."""
    dated = of_type(events, PURCHASE).select(event_date("event_time").alias("event_date"), "user_id")
    return dated.groupBy("event_date").agg(F.count("user_id").alias("purchases"))


def running_category_views(events: DataFrame) -> DataFrame:
    """Views per category; the NULL category shows 0."""
    return of_type(events, VIEW).groupBy("category_code").agg(F.count("category_code").alias("view_count"))


def running_top_purchased_products(events: DataFrame, n: int = 10) -> DataFrame:
    """The n most purchased products so far; the state keeps every product's count."""
    counts = of_type(events, PURCHASE).groupBy("product_id").agg(F.count("product_id").alias("purchase_count"))
    return counts.orderBy(*ranking_order("purchase_count", "product_id")).limit(n)


def running_daily_revenue(events: DataFrame) -> DataFrame:
    """Purchases and their summed price per UTC date; late purchases count for their date."""
    dated = of_type(events, PURCHASE).select(event_date("event_time").alias("event_date"), "price")
    return dated.groupBy("event_date").agg(F.count(F.lit(1)).alias("purchases"), revenue("price").alias("revenue"))


def running_conversion_rates(events: DataFrame) -> DataFrame:
    """View, cart and purchase totals and their conversion percentages."""
    totals = events.agg(*type_counts(views=VIEW, carts=CART, purchases=PURCHASE))
    return totals.select(
        "views",
        "carts",
        "purchases",
        percentage("purchases", "views").alias("view_to_purchase_pct"),
        percentage("carts", "views").alias("view_to_cart_pct"),
        percentage("purchases", "carts").alias("cart_to_purchase_pct"),
    )


def running_hourly_activity(events: DataFrame) -> DataFrame:
    """Events and distinct known users per (UTC hour, event type), exactly.

    Streaming aggregations cannot count distinct values, so each (hour, type, user) is first let
    through once by a streaming de-duplication, whose state is spread over the cluster by that
    key. These rows and the events themselves are then added up together: both come from one
    stream, so both numbers always cover the same files.
    """
    pair = ("window_start", "event_type")
    hourly = events.select(hour_start("event_time").alias("window_start"), "event_type", "user_id")
    every_event = hourly.select(*pair, F.lit(1).alias("events"), F.lit(0).alias("users"))
    first_seen = hourly.where(F.col("user_id").isNotNull()).dropDuplicates([*pair, "user_id"])
    first_seen = first_seen.select(*pair, F.lit(0).alias("events"), F.lit(1).alias("users"))
    totals = every_event.union(first_seen).groupBy(*pair).agg(F.sum("events").alias("events"), F.sum("users").alias("users"))
    return totals.select("window_start", (F.col("window_start") + hours(1)).alias("window_end"), "event_type", "events", "users")


@dataclass(frozen=True)
class StreamingReport:
    """A running report: its name and the streaming aggregation that computes it."""

    name: str
    build: Callable[[DataFrame], DataFrame]


RUNNING_REPORTS = {
    r.name: r
    for r in (
        StreamingReport("user_activity", running_user_activity),
        StreamingReport("purchases_by_date", running_purchases_by_date),
        StreamingReport("category_views", running_category_views),
        StreamingReport("top_purchased_products", running_top_purchased_products),
        StreamingReport("conversion_rates", running_conversion_rates),
        StreamingReport("daily_revenue", running_daily_revenue),
        StreamingReport("hourly_activity", running_hourly_activity),
    )
}


def start_report(
    spark: SparkSession,
    report: StreamingReport,
    source: str,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, DataFrame]:
    """Start one running report; returns the query and the (streaming) result frame.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g. ``{"processingTime":
    "1 minute"}``; the default processes what has arrived and stops.
    """
    result = report.build(read_event_stream(spark, source, max_files_per_trigger))
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(SnapshotSink(output))
        .option("checkpointLocation", checkpoint)
        .queryName(f"{report.name}_{abs(hash(checkpoint)) % 10**8}")
    )
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    return query, result


def run_report(
    spark: SparkSession,
    name: str,
    source: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the running report ``name`` up to date with ``source`` and return it.

    ``state_dir`` holds ``checkpoint/`` and ``output/``; reuse it to resume.
    """
    report = RUNNING_REPORTS[name]
    output = f"{state_dir}/output"
    query, result = start_report(
        spark, report, source, f"{state_dir}/checkpoint", output, max_files_per_trigger=max_files_per_trigger
    )
    query.awaitTermination()
    return read_latest(spark, output, result.schema)


def closed_hours(events: DataFrame, count: str, lateness: str = "2 hours") -> DataFrame:
    """Final number of events per UTC hour, emitted once the watermark passes the hour.

    The watermark trails the latest event time seen by ``lateness``. An hour's row is
    written once, in the first micro-batch whose watermark has passed the hour's end,
    and never changed; a row is dropped as too late when it is older than the watermark
    of the micro-batch before the one that reads it (Spark lags the late-row threshold
    by one batch so that chained stateful operators agree).
    """
    stamped = events.select(utc_instant("event_time").alias("at")).withWatermark("at", lateness)
    hourly = stamped.groupBy(F.window("at", "1 hour")).agg(F.count(F.lit(1)).alias(count))
    return hourly.select(
        utc_wall_clock(F.col("window.start")).alias("window_start"),
        utc_wall_clock(F.col("window.end")).alias("window_end"),
        count,
    )


def run_watermarked_hourly_purchases(
    spark: SparkSession,
    source: str,
    state_dir: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add the purchases of newly closed hours to a table and return the table so far."""
    purchases = of_type(read_event_stream(spark, source, max_files_per_trigger), PURCHASE)
    return run_appending(spark, closed_hours(purchases, "purchases", lateness), state_dir)


# Once every row has arrived, each running report equals this SQL over ``shop_events``.
RUNNING_USER_ACTIVITY_SQL = """
SELECT event_type, count(user_id) AS users FROM shop_events GROUP BY 1
"""

RUNNING_PURCHASES_BY_DATE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, count(user_id) AS purchases
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1
"""

RUNNING_CATEGORY_VIEWS_SQL = """
SELECT category_code, count(category_code) AS view_count
FROM shop_events WHERE event_type = 'view' GROUP BY 1
"""

RUNNING_TOP_PURCHASED_PRODUCTS_SQL = """
SELECT product_id, count(product_id) AS purchase_count
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
"""

RUNNING_CONVERSION_RATES_SQL = """
SELECT v AS views, c AS carts, p AS purchases,
       p / nullif(v, 0) * 100 AS view_to_purchase_pct,
       c / nullif(v, 0) * 100 AS view_to_cart_pct,
       p / nullif(c, 0) * 100 AS cart_to_purchase_pct
FROM (SELECT count(*) FILTER (WHERE event_type = 'view') AS v,
             count(*) FILTER (WHERE event_type = 'cart') AS c,
             count(*) FILTER (WHERE event_type = 'purchase') AS p FROM shop_events)
"""

RUNNING_HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM shop_events GROUP BY 1, 2, 3
"""

RUNNING_DAILY_REVENUE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS purchases,
       CAST(sum(price) AS DOUBLE) AS revenue
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1
"""
