"""The monthly reports, from delivered event files to one CSV folder per report.

Each report is parsed from raw lines with the ``report`` reading of
``shoplens.sources.lines`` (malformed lines dropped, whatever columns the report uses),
computed by the matching analysis in ``shoplens.plans.reports`` and written as one
headerless CSV file in its own new folder. The suite parses the month once into a
Parquet table under the shared folder, which cuts the lineage (a lost executor never
forces a re-parse) and lets every report read only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ranking import ranking_order
from shoplens.plans import reports
from shoplens.schema import PATH_COLUMNS, REPORT_PRICE_TYPE
from shoplens.sources.csv_files import read_report, write_report
from shoplens.sources.lines import parse_event_lines
from shoplens.sources.tables import EVENT_TABLE_OPTIONS


@dataclass(frozen=True)
class Report:
    """A grouped report: how to compute it, how its rows are ordered, and whether it is
    written when it is run alone."""

    name: str
    compute: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column]] | None = None
    written: bool = True


# The fourteen grouped reports of a month, in the order they are produced.
MONTHLY_REPORTS = (
    Report("user_activity", reports.user_activity),
    Report("conversion_rates", reports.conversion_rates, written=False),
    Report("avg_purchases_per_customer", reports.avg_purchases_per_customer, written=False),
    Report("purchases_by_date", reports.purchases_by_date, lambda: [F.col("event_date")]),
    Report("purchases_by_weekday", reports.purchases_by_weekday),
    Report("views_by_weekday", reports.views_by_weekday),
    Report("most_viewed_categories", reports.most_viewed_categories, lambda: ranking_order("view_count", "category_code")),
    Report("top_carted_categories", reports.top_carted_categories, lambda: ranking_order("cart_count", "category_code")),
    Report(
        "least_grossing_categories",
        reports.least_grossing_categories,
        lambda: ranking_order("revenue", "category_code", descending=False, metric_nulls_first=True),
    ),
    Report("top_purchased_brands", reports.top_purchased_brands, lambda: ranking_order("purchase_count", "brand")),
    Report("top_purchased_products", reports.top_purchased_products, lambda: ranking_order("purchase_count", "product_id")),
    Report("top_customers", reports.top_customers, lambda: ranking_order("purchases", "user_id")),
    Report("smartphone_brand_purchases", reports.category_brand_purchases, lambda: ranking_order("purchases", "brand")),
    Report("smartphone_brand_views", reports.category_brand_views, lambda: ranking_order("views", "brand")),
)

REPORTS_BY_NAME = {r.name: r for r in MONTHLY_REPORTS}


def report_events(lines: DataFrame) -> DataFrame:
    """Events of delivered lines under the reports' rule; malformed lines are dropped."""
    return parse_event_lines(lines, mode="report", keep=(), price_type=REPORT_PRICE_TYPE)


def lenient_events(lines: DataFrame) -> DataFrame:
    """Events of all delivered lines; fields that don't read as their type are NULL."""
    return parse_event_lines(lines, mode="permissive", keep=(), price_type=REPORT_PRICE_TYPE)


def parsed_once(spark: SparkSession, ev: DataFrame, path: str) -> DataFrame:
    """Parsed events as a new Parquet table, so that several steps don't parse the text again."""
    ev.write.mode("errorifexists").options(**EVENT_TABLE_OPTIONS).parquet(path)
    return spark.read.parquet(path)


def publish(spark: SparkSession, df: DataFrame, path: str, order: list[Column] | None = None, single_file: bool = True) -> DataFrame:
    """Write a report to the new folder ``path`` and return it as read back from there."""
    write_report(df, path, single_file=single_file, order_by=order)
    back = read_report(spark, path, df.schema)
    return back.orderBy(*order) if order else back


def run_report(spark: SparkSession, ev: DataFrame, report: Report, folder: str) -> DataFrame:
    """Compute one monthly report over ``ev``; write it under ``folder`` when it is written."""
    return write_one(spark, ev, report, folder) if report.written else report.compute(ev)


def write_one(spark: SparkSession, ev: DataFrame, report: Report, folder: str) -> DataFrame:
    """Write a report to its own folder under ``folder`` and return it as read from there."""
    order = report.order() if report.order else None
    return publish(spark, report.compute(ev), f"{folder}/{report.name}", order)


def path_report(ev: DataFrame, condition: Column) -> DataFrame:
    """Path columns of the matching events, price as double, in path order."""
    rows = ev.where(condition).select(
        *[F.col(c).cast("double").alias(c) if c == "price" else F.col(c) for c in PATH_COLUMNS]
    )
    return rows.orderBy(*[F.asc_nulls_first(c) for c in PATH_COLUMNS])


def purchase_path_report(spark: SparkSession, ev: DataFrame, session: str | None, folder: str) -> DataFrame:
    """One session's events, written in parallel, read back in order; no session has no events."""
    result = path_report(ev, F.col("user_session") == F.lit(session).cast("string"))
    order = [F.asc_nulls_first(c) for c in PATH_COLUMNS]
    return publish(spark, result, folder, order, single_file=False)


def user_journey_report(ev: DataFrame, user_id: int | None) -> DataFrame:
    """One user's events in time order; no user has no events."""
    return path_report(ev, F.col("user_id") == F.lit(user_id).cast("long"))


def monthly_report_suite(spark: SparkSession, lines: DataFrame, folder: str, parallel_reports: int = 4) -> DataFrame:
    """Parse the month once, write every grouped report, and list what was produced.

    The parsed events are written as Parquet to ``<folder>/events`` and read back, so
    the parse runs once for all fourteen reports and a lost executor re-reads Parquet
    instead of re-parsing text. Returns one row per report: its name, the folder it was
    written to and its number of rows.
    """
    ev = parsed_once(spark, report_events(lines), f"{folder}/events")

    def produce(report: Report) -> tuple[str, str, int]:
        return report.name, f"{folder}/{report.name}", write_one(spark, ev, report, folder).count()

    # The reports are independent, small jobs over the same table: submitting them
    # together keeps the executors busy instead of waiting on each report's last task.
    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        listing = list(pool.map(produce, MONTHLY_REPORTS))
    return spark.createDataFrame(listing, "report string, path string, rows bigint")
