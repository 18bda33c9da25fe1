"""The typed event table and the constants that describe delivered event files."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the typed event table, in file order.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

PRICE_TYPE = T.DecimalType(18, 2)
# Prices in reports over delivered lines, which must not lose what a line says.
REPORT_PRICE_TYPE = T.DecimalType(28, 10)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", PRICE_TYPE, True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)

# Columns of a session or user path: the event without its category id, brand first.
PATH_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "brand",
    "category_code",
    "price",
    "user_id",
    "user_session",
)

# Event types the reports look at; the set itself is open.
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
REMOVE_FROM_CART = "remove_from_cart"

# Header line of a delivered event file: the field names joined by commas.
HEADER_LINE = ",".join(EVENT_COLUMNS)

# How event_time is written in delivered files: UTC wall-clock time to the second.
FILE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"

# The category the smartphone brand reports look at.
SMARTPHONE_CATEGORY = "electronics.smartphone"
