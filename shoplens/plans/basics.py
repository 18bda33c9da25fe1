"""Small everyday questions, each answered by one building block of the library.

They show the operators on their own: projection, equality filters, grouped counts
and sums, distinct counts, value counts, sorted reports, top-k and bottom-k, calendar
expressions, price parsing, percentages and rounded ratios, SQL over a named view and
a cached working set. Each has SQL beside it over ``shop_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import event_date, percentage, price_to_number, rounded_ratio, weekday_name
from shoplens.operators.aggregates import count_by, counts_for, distinct_counts, sum_by
from shoplens.operators.filters import where_equal
from shoplens.operators.ranking import bottom_k, rank_by, top_k
from shoplens.schema import CART, PURCHASE, SMARTPHONE_CATEGORY, VIEW
from shoplens.sources.lines import is_content_line, split_fields
from shoplens.sources.views import register_events, working_set


def user_product_activity(ev: DataFrame) -> DataFrame:
    """Who did what to which product: user, product and the action, renamed."""
    return ev.select("user_id", "product_id", F.col("event_type").alias("activity"))


USER_PRODUCT_ACTIVITY_SQL = "SELECT user_id, product_id, event_type AS activity FROM shop_events"


def cart_additions(ev: DataFrame) -> DataFrame:
    """User and product of every cart event."""
    return where_equal(ev, event_type=CART).select("user_id", "product_id")


CART_ADDITIONS_SQL = "SELECT user_id, product_id FROM shop_events WHERE event_type = 'cart'"


def category_cart_additions(ev: DataFrame, category: str = SMARTPHONE_CATEGORY) -> DataFrame:
    """User, product and brand of every cart event in one whole category code."""
    return where_equal(ev, event_type=CART, category_code=category).select("user_id", "product_id", "brand")


CATEGORY_CART_ADDITIONS_SQL = """
SELECT user_id, product_id, brand FROM shop_events
WHERE event_type = 'cart' AND category_code = 'electronics.smartphone'
"""


def branded_events_by_category(ev: DataFrame) -> DataFrame:
    """Per category, the number of events that name a brand."""
    return count_by(ev, "category_code", counted="brand", alias="n")


BRANDED_EVENTS_BY_CATEGORY_SQL = "SELECT category_code, count(brand) AS n FROM shop_events GROUP BY 1"


def purchase_revenue_by_brand(ev: DataFrame) -> DataFrame:
    """Summed purchase price per brand, as double."""
    return sum_by(where_equal(ev, event_type=PURCHASE), "brand", "price", "revenue")


PURCHASE_REVENUE_BY_BRAND_SQL = """
SELECT brand, CAST(sum(price) AS DOUBLE) AS revenue FROM shop_events
WHERE event_type = 'purchase' GROUP BY 1
"""


def distinct_users_sessions_brands(ev: DataFrame) -> DataFrame:
    """Exact numbers of distinct users, sessions and brands, one row."""
    return distinct_counts(ev, ["user_id", "user_session", "brand"])


DISTINCT_USERS_SESSIONS_BRANDS_SQL = """
SELECT count(DISTINCT user_id) AS user_id, count(DISTINCT user_session) AS user_session,
       count(DISTINCT brand) AS brand FROM shop_events
"""


def event_type_totals(ev: DataFrame) -> DataFrame:
    """Numbers of view, cart and purchase events, one row."""
    return counts_for(ev, "event_type", {"view_count": VIEW, "cart_count": CART, "purchase_count": PURCHASE})


EVENT_TYPE_TOTALS_SQL = """
SELECT count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count FROM shop_events
"""


def brands_by_events(ev: DataFrame) -> DataFrame:
    """Every brand by its events, most first, the NULL brand included."""
    return rank_by(count_by(ev, "brand", counted="event_type", alias="n"), "n", "brand")


BRANDS_BY_EVENTS_SQL = """
SELECT brand, count(event_type) AS n FROM shop_events GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def largest_sessions(ev: DataFrame, n: int = 5) -> DataFrame:
    """The n session ids (NULL included) with the most events."""
    return top_k(count_by(ev, "user_session", counted="event_type", alias="n"), "n", "user_session", n)


LARGEST_SESSIONS_SQL = """
SELECT user_session, count(event_type) AS n FROM shop_events
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5
"""


def quietest_products(ev: DataFrame, n: int = 5) -> DataFrame:
    """The n products with the fewest events."""
    return bottom_k(count_by(ev, "product_id", counted="event_type", alias="n"), "n", "product_id", n)


QUIETEST_PRODUCTS_SQL = """
SELECT product_id, count(event_type) AS n FROM shop_events GROUP BY 1 ORDER BY 2, 1 NULLS LAST LIMIT 5
"""


def event_dates(ev: DataFrame) -> DataFrame:
    """Every event's time and its UTC calendar date."""
    return ev.select("event_time", event_date("event_time").alias("event_date"))


EVENT_DATES_SQL = "SELECT event_time, CAST(event_time AS DATE) AS event_date FROM shop_events"


def event_weekdays(ev: DataFrame) -> DataFrame:
    """Every event's time and the full English weekday name of its UTC date."""
    return ev.select("event_time", weekday_name("event_time").alias("weekday"))


EVENT_WEEKDAYS_SQL = "SELECT event_time, dayname(event_time) AS weekday FROM shop_events"


def delivered_prices(lines: DataFrame) -> DataFrame:
    """The price text of every delivered line with nine fields, and its value or NULL."""
    content = lines.where(is_content_line(F.col("line")))
    fields = split_fields(content).where(F.col("_malformed").isNull())
    return fields.select(
        F.col("price").alias("price_text"), price_to_number("price").cast("double").alias("price")
    )


def session_purchase_rate(ev: DataFrame) -> DataFrame:
    """Purchases as a percentage of views, per session id (NULL included)."""
    is_type = {t: F.col("event_type") == F.lit(t) for t in (PURCHASE, VIEW)}
    counts = ev.groupBy("user_session").agg(
        F.count_if(is_type[PURCHASE]).alias("p"), F.count_if(is_type[VIEW]).alias("v")
    )
    return counts.select("user_session", percentage("p", "v").alias("pct"))


SESSION_PURCHASE_RATE_SQL = """
SELECT user_session, count(*) FILTER (WHERE event_type = 'purchase')
       / nullif(count(*) FILTER (WHERE event_type = 'view'), 0) * 100 AS pct
FROM shop_events GROUP BY 1
"""


def events_per_session(ev: DataFrame) -> DataFrame:
    """Per user id (NULL included), events per distinct session to two places."""
    counts = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("a"), F.count_distinct("user_session").alias("b"))
    return counts.select("user_id", rounded_ratio("a", "b").alias("events_per_session"))


EVENTS_PER_SESSION_SQL = """
SELECT user_id, floor((200 * a + b) / nullif(2 * b, 0)) / 100 AS events_per_session
FROM (SELECT user_id, count(*) AS a, count(DISTINCT user_session) AS b FROM shop_events GROUP BY 1)
"""


# A user's own SQL report over the named event table.
CARTED_PRODUCTS_SQL = "SELECT product_id, count(*) AS n FROM {view} WHERE event_type = 'cart' GROUP BY 1"


def carted_products_sql(spark: SparkSession, ev: DataFrame, view: str = "shop_events") -> DataFrame:
    """Cart events per product, asked in SQL of the event table named ``view``."""
    register_events(ev, view)
    return spark.sql(CARTED_PRODUCTS_SQL.format(view=view))


def catalogue_activity(ev: DataFrame, folder: str) -> DataFrame:
    """Events per brand and per category code, both counted from one cached working set.

    Each report is written under ``folder`` while the cache is there, and read back from
    there after its release: ``field, value, events``.
    """
    fields = ["brand", "category_code"]
    with working_set(ev, fields) as cached:
        for field in fields:
            counts = cached.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("events"))
            counts.select(F.lit(field).alias("field"), "value", "events").write.parquet(f"{folder}/{field}")
    return ev.sparkSession.read.parquet(*[f"{folder}/{field}" for field in fields])


CATALOGUE_ACTIVITY_SQL = """
SELECT 'brand' AS field, brand AS value, count(*) AS events FROM shop_events GROUP BY ALL
UNION ALL
SELECT 'category_code' AS field, category_code AS value, count(*) AS events FROM shop_events GROUP BY ALL
"""
