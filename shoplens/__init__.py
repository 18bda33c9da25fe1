"""Clickstream analytics for online-shop event logs, built on Spark DataFrames.

The library reads view, cart and purchase events into one typed table and offers
composable ``DataFrame -> DataFrame`` analyses: activity totals, conversion rates,
rankings of categories, brands, products and customers, calendar trends, session
and user journeys, data-quality checks, approximate counts and streaming reports.
Every analysis is lazy: it never collects, caches or writes unless its name says so,
and it never changes the caller's ``SparkSession``.
"""

from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA

__all__ = ["EVENT_COLUMNS", "EVENT_SCHEMA"]
