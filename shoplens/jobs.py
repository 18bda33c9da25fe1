"""Runnable jobs: each takes a ``SparkSession`` and the folder holding the shop's tables.

A job loads the tables it needs from ``<data_dir>/<table>.parquet``, runs one analysis
over all of their rows and returns the result as a ``DataFrame``. Most jobs are lazy.
Jobs that write reports, copy files or run a stream do that work when called, in a
fresh folder under the session's ``spark.checkpoint.dir``, and return a ``DataFrame``
over what they wrote; the path jobs run one small query first to pick their default
session or user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.aggregates import count_by
from shoplens.operators.filters import of_type
from shoplens.operators.ranking import top_k
from shoplens.plans import (
    approximate,
    basics,
    breakdowns,
    customers,
    journeys,
    monthly,
    patterns,
    predictions,
    quality,
    reports,
    sequences,
    summaries,
    timing,
)
from shoplens.schema import PURCHASE
from shoplens.sources.csv_files import read_report, write_report
from shoplens.sources.lines import parse_event_lines, rejected_lines
from shoplens.sources.tables import (
    append_events,
    load_category_tree,
    load_event_lines,
    load_events,
    quarantine_lines,
    table_path,
    write_by_date,
)
from shoplens.sources.views import register_events
from shoplens.sources.workspace import new_work_dir
from shoplens.streaming import alerts
from shoplens.streaming import carts as stream_carts
from shoplens.streaming import ingest as stream_ingest
from shoplens.streaming import reports as stream_reports


# Predictions learn from the log before this time unless told otherwise.
DEFAULT_CUTOFF = dt.datetime(2025, 9, 24)
DEFAULT_MONTH = dt.date(2025, 9, 1)


# Standard reports over the typed event log.


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_activity(load_events(spark, data_dir))


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_rates(load_events(spark, data_dir))


def avg_purchases_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_purchases_per_customer(load_events(spark, data_dir))


def purchases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purchases_by_date(load_events(spark, data_dir))


def purchases_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purchases_by_weekday(load_events(spark, data_dir))


def views_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.views_by_weekday(load_events(spark, data_dir))


def most_viewed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_viewed_categories(load_events(spark, data_dir))


def top_carted_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.top_carted_categories(load_events(spark, data_dir), n)


def least_grossing_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.least_grossing_categories(load_events(spark, data_dir), n)


def top_purchased_brands(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.top_purchased_brands(load_events(spark, data_dir), n)


def top_purchased_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.top_purchased_products(load_events(spark, data_dir), n)


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.top_customers(load_events(spark, data_dir), n)


def category_brand_purchases(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    ev = load_events(spark, data_dir)
    return reports.category_brand_purchases(ev) if category is None else reports.category_brand_purchases(ev, category)


def category_brand_views(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    ev = load_events(spark, data_dir)
    return reports.category_brand_views(ev) if category is None else reports.category_brand_views(ev, category)


def busiest_purchase_session(ev: DataFrame) -> str | None:
    """The session with the most purchase events (smallest id on ties), or None."""
    counts = count_by(of_type(ev, PURCHASE).where(F.col("user_session").isNotNull()), "user_session", alias="n")
    row = top_k(counts, "n", "user_session", 1).first()
    return None if row is None else row["user_session"]


def top_customer(ev: DataFrame) -> int | None:
    """The user with the most purchase events (smallest id on ties), or None."""
    counts = count_by(of_type(ev, PURCHASE), "user_id", counted="user_id", alias="n")
    row = top_k(counts.where(F.col("user_id").isNotNull()), "n", "user_id", 1).first()
    return None if row is None else row["user_id"]


def session_path(spark: SparkSession, data_dir: str, session: str | None = None) -> DataFrame:
    """One session's events; by default the session with the most purchases."""
    ev = load_events(spark, data_dir)
    if session is None:
        session = busiest_purchase_session(ev)
    return reports.session_path(ev if session is not None else ev.where(F.lit(False)), session or "")


def user_journey(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """One user's events; by default the user with the most purchases."""
    ev = load_events(spark, data_dir)
    if user_id is None:
        user_id = top_customer(ev)
    return reports.user_journey(ev if user_id is not None else ev.where(F.lit(False)), user_id or 0)



# Breakdowns, journeys, data quality and approximate counts over the typed event log.


def top_grossing_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return breakdowns.top_grossing_categories(load_events(spark, data_dir), n)


def brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.brand_revenue(load_events(spark, data_dir))


def top_spending_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return breakdowns.top_spending_customers(load_events(spark, data_dir), n)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.daily_revenue(load_events(spark, data_dir))


def daily_activity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.daily_activity_by_type(load_events(spark, data_dir))


def category_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.category_conversion_rates(load_events(spark, data_dir))


def brand_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.brand_conversion_rates(load_events(spark, data_dir))


def product_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.product_funnel_counts(load_events(spark, data_dir))


def brand_purchases_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.brand_purchases_by_category(load_events(spark, data_dir))


def brand_views_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.brand_views_by_category(load_events(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return breakdowns.top_products_per_category(load_events(spark, data_dir), n)


def busiest_sessions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return breakdowns.busiest_sessions(load_events(spark, data_dir), n)


def least_active_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return breakdowns.least_active_products(load_events(spark, data_dir), n)


def brand_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.brand_event_counts(load_events(spark, data_dir))


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.session_summaries(load_events(spark, data_dir))


def user_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.user_summaries(load_events(spark, data_dir))


def purchasing_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.purchasing_session_paths(load_events(spark, data_dir))


def session_purchase_view_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.session_purchase_view_pct(load_events(spark, data_dir))


def user_events_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.user_events_per_session(load_events(spark, data_dir))


def distinct_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.distinct_entity_counts(load_events(spark, data_dir))


def hourly_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.hourly_conversion_rates(load_events(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.session_funnel(load_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.cart_abandonment(load_events(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.repeat_buyers(load_events(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.price_bands(load_events(spark, data_dir))


def brand_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.brand_loyalty(load_events(spark, data_dir))


def automated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.automated_sessions(load_events(spark, data_dir))


def shopper_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.shopper_conversion_rates(load_events(spark, data_dir))


def shopper_top_purchased_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return journeys.shopper_top_purchased_products(load_events(spark, data_dir), n)


def shopper_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.shopper_daily_revenue(load_events(spark, data_dir))


def product_view_to_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.product_view_to_purchase_lag(load_events(spark, data_dir))


def category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_activity(load_events(spark, data_dir), load_category_tree(spark, data_dir))


def repeated_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_event_rows(load_events(spark, data_dir))


def category_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_code_mismatches(load_events(spark, data_dir), load_category_tree(spark, data_dir))


def events_outside_month(spark: SparkSession, data_dir: str, month: str = "2025-09") -> DataFrame:
    return quality.events_outside_month(load_events(spark, data_dir), month)


def approx_avg_purchases_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_avg_purchases_per_customer(load_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_daily_active_users(load_events(spark, data_dir))


def approx_distinct_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_entity_counts(load_events(spark, data_dir))


def approx_top_purchased_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return approximate.approx_top_purchased_products(load_events(spark, data_dir), n)


# Customers over time, and what they will do next.


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every buyer from 1 to 5 on how recently, how often and for how much they bought."""
    buyers = customers.buyer_totals(load_events(spark, data_dir))
    return customers.customer_value_scores(monthly.parsed_once(spark, buyers, new_work_dir(spark, "buyers")))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.weekly_cohort_retention(load_events(spark, data_dir))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.open_carts(load_events(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.products_bought_together(load_events(spark, data_dir))


def next_week_buyers(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """How likely every known user is to buy in the week from ``cutoff`` on."""
    users = predictions.user_activity_features(load_events(spark, data_dir), cutoff)
    return predictions.next_week_buyers(monthly.parsed_once(spark, users, new_work_dir(spark, "user_activity")))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, n: int = 10
) -> DataFrame:
    return predictions.product_recommendations(load_events(spark, data_dir), cutoff, n)


# Orders of events, patterns across sessions, and stored summaries.


def ordered_product_funnel(spark: SparkSession, data_dir: str, within_hours: int = 24) -> DataFrame:
    return sequences.ordered_product_funnel(load_events(spark, data_dir), within_hours)


def price_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.price_before_purchase(load_events(spark, data_dir))


def price_change_response(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    return sequences.price_change_response(load_events(spark, data_dir), days)


def session_entry_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.session_entry_categories(load_events(spark, data_dir))


def category_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.category_level_totals(load_events(spark, data_dir))


def unusual_hours(spark: SparkSession, data_dir: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    return timing.unusual_hours(load_events(spark, data_dir), month)


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.repurchase_curve(load_events(spark, data_dir))


def peak_active_sessions(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    return timing.peak_active_sessions(load_events(spark, data_dir), minutes)


def product_sets_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.product_sets_viewed_together(load_events(spark, data_dir))


def category_purchase_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each category contributes to purchases, from a stored table of the steps
    that sessions take between categories."""
    table = new_work_dir(spark, "category_steps")
    patterns.category_steps(load_events(spark, data_dir)).write.parquet(table)
    return patterns.category_purchase_influence(spark.read.parquet(table))


def rolling_active_users(spark: SparkSession, data_dir: str, days: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Active and returning users over periods of any length, from stored daily sketches."""
    table = new_work_dir(spark, "daily_users")
    summaries.daily_user_sketches(load_events(spark, data_dir)).write.parquet(table)
    return summaries.rolling_active_users(spark.read.parquet(table), days)


def restated_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which days each delivered file changes, from a stored table of daily sales per file."""
    table = new_work_dir(spark, "daily_sales")
    events = parse_event_lines(load_event_lines(spark, data_dir), mode="strict")
    summaries.add_daily_sales(spark, events, table, first=True)
    return summaries.restated_daily_sales(spark.read.parquet(table))


def category_demand_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return predictions.category_demand_forecast(load_events(spark, data_dir), cutoff)


# Delivered event files: loading, quarantine and the monthly reports from raw lines.


def ingest_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivered lines as typed events with their source position, appended to a
    typed event table (a new one under the shared folder) and read back from it."""
    events = parse_event_lines(load_event_lines(spark, data_dir), mode="strict")
    table = append_events(events, new_work_dir(spark, "event_table"))
    return spark.read.schema(events.schema).parquet(table)


def clean_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean event table: valid lines, tidied, each event once, stored by date.

    Malformed lines go to a quarantine table beside it; both are new, under the shared folder.
    """
    lines = load_event_lines(spark, data_dir)
    folder = new_work_dir(spark, "clean_events")
    quarantine_lines(rejected_lines(lines), f"{folder}/quarantine")
    events = quality.clean_events(parse_event_lines(lines, mode="strict", keep=()))
    table = write_by_date(events, f"{folder}/events")
    return spark.read.schema(events.schema).parquet(table).select(*events.columns)


def parse_event_lines_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line, with fields that do not read as their type set to NULL."""
    return parse_event_lines(load_event_lines(spark, data_dir), mode="permissive")


def reject_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data lines the strict load drops, as delivered, with their source position,
    written to a quarantine table (a new one under the shared folder) and read back."""
    rejected = rejected_lines(load_event_lines(spark, data_dir))
    table = quarantine_lines(rejected, new_work_dir(spark, "quarantine"))
    return spark.read.schema(rejected.schema).parquet(table)


def _monthly(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    ev = monthly.report_events(load_event_lines(spark, data_dir))
    folder = new_work_dir(spark, f"{name}_report")
    return monthly.run_report(spark, ev, monthly.REPORTS_BY_NAME[name], folder)


def user_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: events with a known user per event type, written as a CSV report."""
    return _monthly("user_activity", spark, data_dir)


def conversion_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: view-to-purchase, view-to-cart and cart-to-purchase percentages."""
    return _monthly("conversion_rates", spark, data_dir)


def avg_purchases_per_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: distinct purchase sessions per distinct buyer, to two places."""
    return _monthly("avg_purchases_per_customer", spark, data_dir)


def purchases_by_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: purchases with a known user per UTC date, written as a CSV report."""
    return _monthly("purchases_by_date", spark, data_dir)


def purchases_by_weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: purchases per weekday name, written as a CSV report."""
    return _monthly("purchases_by_weekday", spark, data_dir)


def views_by_weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: views per weekday name, written as a CSV report."""
    return _monthly("views_by_weekday", spark, data_dir)


def most_viewed_categories_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: every category by its views, written as a CSV report."""
    return _monthly("most_viewed_categories", spark, data_dir)


def top_carted_categories_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: the ten categories with the most cart events, as a CSV report."""
    return _monthly("top_carted_categories", spark, data_dir)


def least_grossing_categories_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: the ten categories with the lowest purchase revenue, as a CSV report."""
    return _monthly("least_grossing_categories", spark, data_dir)


def top_purchased_brands_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: the ten most purchased brands, written as a CSV report."""
    return _monthly("top_purchased_brands", spark, data_dir)


def top_purchased_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: the ten most purchased products, written as a CSV report."""
    return _monthly("top_purchased_products", spark, data_dir)


def top_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: the ten users with the most purchases, written as a CSV report."""
    return _monthly("top_customers", spark, data_dir)


def smartphone_brand_purchases_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: smartphone purchases per brand, written as a CSV report."""
    return _monthly("smartphone_brand_purchases", spark, data_dir)


def smartphone_brand_views_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered lines: smartphone views per brand, written as a CSV report."""
    return _monthly("smartphone_brand_views", spark, data_dir)


def rerun_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most purchased brands as readers find them before and after the last file arrives.

    Both runs write to the same report folder. What a reader finds there after the first run,
    ten rows, is fetched before the second run takes its place.
    """
    lines = load_event_lines(spark, data_dir)
    last_file = lines.agg(F.max("file_name")).first()[0]
    report = monthly.REPORTS_BY_NAME["top_purchased_brands"]
    folder = new_work_dir(spark, "rerun_report")
    found = []
    for run, delivered in enumerate((lines.where(F.col("file_name") < F.lit(last_file)), lines), start=1):
        ranking = monthly.write_one(spark, monthly.report_events(delivered), report, folder)
        found += [(run, row.brand, row.purchase_count) for row in ranking.collect()]
    return spark.createDataFrame(found, "run int, brand string, purchase_count long")


def purchase_path_report(spark: SparkSession, data_dir: str, session: str | None = None) -> DataFrame:
    """One session's events from leniently read lines; by default the busiest buying session."""
    ev = monthly.lenient_events(load_event_lines(spark, data_dir))
    folder = new_work_dir(spark, "purchase_path_report")
    if session is None:
        ev = monthly.parsed_once(spark, ev, f"{folder}/events")
        session = busiest_purchase_session(ev)
    return monthly.purchase_path_report(spark, ev, session, f"{folder}/report")


def user_journey_report(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """One user's events from delivered lines; by default the user with the most purchases."""
    ev = monthly.report_events(load_event_lines(spark, data_dir))
    if user_id is None:
        ev = monthly.parsed_once(spark, ev, new_work_dir(spark, "user_journey_events"))
        user_id = top_customer(ev)
    return monthly.user_journey_report(ev, user_id)


def monthly_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month's delivered lines once and write all fourteen grouped reports."""
    folder = new_work_dir(spark, "monthly_reports")
    return monthly.monthly_report_suite(spark, load_event_lines(spark, data_dir), folder)


def event_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the parsed delivered lines and the event log for SQL, and run a report over both.

    The views are ``delivered_events`` (strictly parsed lines) and ``shop_events``; the
    report compares, per source and event type, event counts and distinct products.
    """
    register_events(load_events(spark, data_dir), "shop_events")
    register_events(ingest_event_lines(spark, data_dir), "delivered_events")
    return spark.sql(EVENT_SQL_VIEW_REPORT)


# A SQL report over the two named views: events and distinct products per source and type.
EVENT_SQL_VIEW_REPORT = """
SELECT source, event_type, count(*) AS events, count(DISTINCT product_id) AS products
FROM (SELECT 'shop_events' AS source, event_type, product_id FROM shop_events
      UNION ALL
      SELECT 'delivered_events' AS source, event_type, product_id FROM delivered_events)
GROUP BY source, event_type
"""


# Streaming: each job runs its query over everything that has arrived and returns the
# current result; state and output go to a new folder under the shared folder.


def _stream(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_work_dir(spark, f"streaming_{name}")
    return stream_reports.run_report(spark, name, table_path(data_dir, "shop_events"), state)


def streaming_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running events with a known user per event type, kept current as events stream in."""
    return _stream("user_activity", spark, data_dir)


def streaming_purchases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchases with a known user per UTC date, late events counted for their date."""
    return _stream("purchases_by_date", spark, data_dir)


def streaming_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running views per category as events stream in."""
    return _stream("category_views", spark, data_dir)


def streaming_top_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most purchased products so far, as events stream in."""
    return _stream("top_purchased_products", spark, data_dir)


def streaming_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running view, cart and purchase totals and their conversion percentages."""
    return _stream("conversion_rates", spark, data_dir)


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchases and revenue per UTC date as events stream in."""
    return _stream("daily_revenue", spark, data_dir)


def streaming_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running events and distinct users per UTC hour and event type; no hour is closed."""
    return _stream("hourly_activity", spark, data_dir)


def watermarked_hourly_purchases(spark: SparkSession, data_dir: str, lateness: str = "2 hours") -> DataFrame:
    """Final purchase counts per UTC hour, emitted once the watermark closes the hour."""
    state = new_work_dir(spark, "watermarked_hourly_purchases")
    return stream_reports.run_watermarked_hourly_purchases(spark, table_path(data_dir, "shop_events"), state, lateness)


def cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reminders due to users who left their cart untouched for an hour."""
    return stream_carts.run_cart_reminders(spark, table_path(data_dir, "shop_events"), new_work_dir(spark, "cart_reminders"))


def streaming_cart_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart additions with the purchases of the same product that follow within a day."""
    return stream_carts.run_cart_purchases(spark, table_path(data_dir, "shop_events"), new_work_dir(spark, "cart_purchases"))


def streaming_unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with far more or far fewer events than in the days before, judged as soon as they close."""
    return alerts.run_hour_alerts(spark, table_path(data_dir, "shop_events"), new_work_dir(spark, "unusual_hours"))


def incremental_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load arriving delivered lines into the typed event table exactly once, resumably."""
    state = new_work_dir(spark, "incremental_event_ingest")
    return stream_ingest.run_ingest(spark, table_path(data_dir, "event_lines"), state)


# Building blocks on their own, over the shop's tables.


def user_product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.user_product_activity(load_events(spark, data_dir))


def cart_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.cart_additions(load_events(spark, data_dir))


def category_cart_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.category_cart_additions(load_events(spark, data_dir))


def branded_events_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.branded_events_by_category(load_events(spark, data_dir))


def purchase_revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.purchase_revenue_by_brand(load_events(spark, data_dir))


def distinct_users_sessions_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.distinct_users_sessions_brands(load_events(spark, data_dir))


def event_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.event_type_totals(load_events(spark, data_dir))


def brands_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.brands_by_events(load_events(spark, data_dir))


def largest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.largest_sessions(load_events(spark, data_dir))


def quietest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.quietest_products(load_events(spark, data_dir))


def event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.event_dates(load_events(spark, data_dir))


def event_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.event_weekdays(load_events(spark, data_dir))


def delivered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.delivered_prices(load_event_lines(spark, data_dir))


def session_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.session_purchase_rate(load_events(spark, data_dir))


def events_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.events_per_session(load_events(spark, data_dir))


def carted_products_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.carted_products_sql(spark, load_events(spark, data_dir))


def catalogue_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return basics.catalogue_activity(load_events(spark, data_dir), new_work_dir(spark, "catalogue_activity"))


def events_by_category_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per category written as one headerless CSV file, read back from it."""
    ev = load_events(spark, data_dir)
    report = count_by(ev, "category_code", counted="event_type", alias="n")
    path = write_report(report, new_work_dir(spark, "events_by_category"), single_file=True)
    return read_report(spark, path, report.schema)


EVENTS_BY_CATEGORY_SQL = "SELECT category_code, count(event_type) AS n FROM shop_events GROUP BY 1"


def purchase_rows_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session, product and brand of every purchase, written as CSV by every task in
    parallel and read back."""
    rows = of_type(load_events(spark, data_dir), PURCHASE).select("user_session", "product_id", "brand")
    path = write_report(rows, new_work_dir(spark, "purchase_rows"), single_file=False)
    return read_report(spark, path, rows.schema)


PURCHASE_ROWS_SQL = "SELECT user_session, product_id, brand FROM shop_events WHERE event_type = 'purchase'"
