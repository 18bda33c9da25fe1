"""The shop's standard reports over the typed event table.

Every function takes the event table ``ev`` (columns of ``shoplens.schema.EVENT_SCHEMA``)
and returns a lazy ``DataFrame``. Repeated rows count each time and text compares
exactly. Each report has a SQL statement beside it that states the same result over a
table named ``shop_events``; the tests run it in DuckDB as an independent check.

Scale notes: each report is one filtered scan, a partial aggregate per task, one
shuffle of at most (tasks x groups) rows and, for rankings, a ``TakeOrderedAndProject``.
Filters on ``event_type`` and ``category_code`` reach the Parquet scan as pushed filters,
and only the referenced columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import event_date, percentage, revenue, rounded_ratio, weekday_name
from shoplens.operators.aggregates import count_by, type_counts
from shoplens.operators.filters import of_type, where_equal
from shoplens.operators.ranking import bottom_k, rank_by, top_k
from shoplens.schema import CART, PATH_COLUMNS, PURCHASE, SMARTPHONE_CATEGORY, VIEW


def user_activity(ev: DataFrame) -> DataFrame:
    """Events with a known user per event type (events, not distinct users)."""
    return count_by(ev, "event_type", counted="user_id", alias="users")


USER_ACTIVITY_SQL = """
SELECT event_type, count(user_id) AS users FROM shop_events GROUP BY event_type
"""


def conversion_totals(ev: DataFrame) -> DataFrame:
    """One row of view, cart and purchase totals."""
    return ev.agg(*type_counts(views=VIEW, carts=CART, purchases=PURCHASE))


def with_conversion_rates(totals: DataFrame) -> DataFrame:
    """Add the three conversion percentages to rows holding views, carts and purchases."""
    return totals.select(
        "*",
        percentage("purchases", "views").alias("view_to_purchase_pct"),
        percentage("carts", "views").alias("view_to_cart_pct"),
        percentage("purchases", "carts").alias("cart_to_purchase_pct"),
    )


def conversion_rates(ev: DataFrame) -> DataFrame:
    """Purchases/views, carts/views and purchases/carts, times 100, unrounded.

    Ratios of event totals, not an ordered funnel, so they may exceed 100. One row,
    also for an empty table, with NULL where a denominator is 0.
    """
    return with_conversion_rates(conversion_totals(ev)).select(
        "view_to_purchase_pct", "view_to_cart_pct", "cart_to_purchase_pct"
    )


CONVERSION_RATES_SQL = """
SELECT p / nullif(v, 0) * 100 AS view_to_purchase_pct,
       c / nullif(v, 0) * 100 AS view_to_cart_pct,
       p / nullif(c, 0) * 100 AS cart_to_purchase_pct
FROM (SELECT count(*) FILTER (WHERE event_type = 'view') AS v,
             count(*) FILTER (WHERE event_type = 'cart') AS c,
             count(*) FILTER (WHERE event_type = 'purchase') AS p FROM shop_events)
"""


def avg_purchases_per_customer(ev: DataFrame) -> DataFrame:
    """Distinct purchase sessions, distinct buyers, and sessions per buyer to two places."""
    counts = of_type(ev, PURCHASE).agg(
        F.count_distinct("user_session").alias("purchase_sessions"),
        F.count_distinct("user_id").alias("customers"),
    )
    return counts.select(
        "purchase_sessions",
        "customers",
        rounded_ratio("purchase_sessions", "customers").alias("avg_purchases"),
    )


AVG_PURCHASES_PER_CUSTOMER_SQL = """
SELECT a AS purchase_sessions, b AS customers,
       floor((200 * a + b) / nullif(2 * b, 0)) / 100 AS avg_purchases
FROM (SELECT count(DISTINCT user_session) AS a, count(DISTINCT user_id) AS b
      FROM shop_events WHERE event_type = 'purchase')
"""


def purchases_by_date(ev: DataFrame) -> DataFrame:
    """Purchases with a known user per UTC calendar date, in date order; no gap filling."""
    dated = of_type(ev, PURCHASE).select(event_date("event_time").alias("event_date"), "user_id")
    return count_by(dated, "event_date", counted="user_id", alias="purchases").orderBy("event_date")


PURCHASES_BY_DATE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, count(user_id) AS purchases
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1 ORDER BY 1
"""


def _by_weekday(ev: DataFrame, event_type: str, alias: str) -> DataFrame:
    named = of_type(ev, event_type).select(weekday_name("event_time").alias("weekday"))
    return count_by(named, "weekday", alias=alias)


def purchases_by_weekday(ev: DataFrame) -> DataFrame:
    """Purchase events (a count, not revenue) per weekday name of their UTC date."""
    return _by_weekday(ev, PURCHASE, "purchases")


PURCHASES_BY_WEEKDAY_SQL = """
SELECT dayname(event_time) AS weekday, count(*) AS purchases
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1
"""


def views_by_weekday(ev: DataFrame) -> DataFrame:
    """View events per weekday name of their UTC date."""
    return _by_weekday(ev, VIEW, "views")


VIEWS_BY_WEEKDAY_SQL = """
SELECT dayname(event_time) AS weekday, count(*) AS views
FROM shop_events WHERE event_type = 'view' GROUP BY 1
"""


def most_viewed_categories(ev: DataFrame, n: int | None = None) -> DataFrame:
    """Every category by its view events, descending; the NULL category shows 0."""
    counts = count_by(of_type(ev, VIEW), "category_code", counted="category_code", alias="view_count")
    return rank_by(counts, "view_count", "category_code", n=n)


MOST_VIEWED_CATEGORIES_SQL = """
SELECT category_code, count(category_code) AS view_count
FROM shop_events WHERE event_type = 'view' GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def top_carted_categories(ev: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the most cart events; the NULL category counts 0."""
    counts = count_by(of_type(ev, CART), "category_code", counted="category_code", alias="cart_count")
    return top_k(counts, "cart_count", "category_code", n)


TOP_CARTED_CATEGORIES_SQL = """
SELECT category_code, count(category_code) AS cart_count
FROM shop_events WHERE event_type = 'cart' GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
"""


def least_grossing_categories(ev: DataFrame, n: int = 10) -> DataFrame:
    """The n bought categories with the lowest summed purchase price, NULL sums first."""
    sums = of_type(ev, PURCHASE).groupBy("category_code").agg(revenue("price").alias("revenue"))
    return bottom_k(sums, "revenue", "category_code", n)


LEAST_GROSSING_CATEGORIES_SQL = """
SELECT category_code, CAST(sum(price) AS DOUBLE) AS revenue
FROM shop_events WHERE event_type = 'purchase'
GROUP BY 1 ORDER BY 2 NULLS FIRST, 1 NULLS LAST LIMIT 10
"""


def top_purchased_brands(ev: DataFrame, n: int = 10) -> DataFrame:
    """The n brands with the most purchase events; the NULL brand counts 0."""
    counts = count_by(of_type(ev, PURCHASE), "brand", counted="brand", alias="purchase_count")
    return top_k(counts, "purchase_count", "brand", n)


TOP_PURCHASED_BRANDS_SQL = """
SELECT brand, count(brand) AS purchase_count
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
"""


def top_purchased_products(ev: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the most purchase events."""
    counts = count_by(of_type(ev, PURCHASE), "product_id", counted="product_id", alias="purchase_count")
    return top_k(counts, "purchase_count", "product_id", n)


TOP_PURCHASED_PRODUCTS_SQL = """
SELECT product_id, count(product_id) AS purchase_count
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
"""


def top_customers(ev: DataFrame, n: int = 10) -> DataFrame:
    """The n users with the most purchase events, by count, not spend."""
    counts = count_by(of_type(ev, PURCHASE), "user_id", counted="user_id", alias="purchases")
    return top_k(counts, "purchases", "user_id", n)


TOP_CUSTOMERS_SQL = """
SELECT user_id, count(user_id) AS purchases
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
"""


def _category_brands(ev: DataFrame, event_type: str, category: str, alias: str) -> DataFrame:
    rows = where_equal(ev, event_type=event_type, category_code=category)
    return rank_by(count_by(rows, "brand", alias=alias), alias, "brand")


def category_brand_purchases(ev: DataFrame, category: str = SMARTPHONE_CATEGORY) -> DataFrame:
    """Purchase events per brand within one whole category code; NULL keeps its count."""
    return _category_brands(ev, PURCHASE, category, "purchases")


CATEGORY_BRAND_PURCHASES_SQL = """
SELECT brand, count(*) AS purchases FROM shop_events
WHERE category_code = 'electronics.smartphone' AND event_type = 'purchase'
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def category_brand_views(ev: DataFrame, category: str = SMARTPHONE_CATEGORY) -> DataFrame:
    """View events per brand within one whole category code; NULL keeps its count."""
    return _category_brands(ev, VIEW, category, "views")


CATEGORY_BRAND_VIEWS_SQL = """
SELECT brand, count(*) AS views FROM shop_events
WHERE category_code = 'electronics.smartphone' AND event_type = 'view'
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def _path(rows: DataFrame) -> DataFrame:
    return rows.select(*PATH_COLUMNS).orderBy(*[F.asc_nulls_first(c) for c in PATH_COLUMNS])


def session_path(ev: DataFrame, session: str) -> DataFrame:
    """Every event of one session, of any type, in time order (then by every column)."""
    return _path(where_equal(ev, user_session=session))


def user_journey(ev: DataFrame, user_id: int) -> DataFrame:
    """Every event of one user across sessions, in time order (then by every column)."""
    return _path(where_equal(ev, user_id=int(user_id)))


def path_sql(condition: str) -> str:
    """SQL listing the path columns of the rows meeting ``condition``, in path order."""
    columns = ", ".join(PATH_COLUMNS)
    order = ", ".join(f"{c} NULLS FIRST" for c in PATH_COLUMNS)
    return f"SELECT {columns} FROM shop_events WHERE {condition} ORDER BY {order}"


# The session and user whose paths the jobs list when none is given: the session with
# the most purchase events and the user with the most purchase events, smallest id on ties.
BUSIEST_PURCHASE_SESSION_SQL = """
SELECT user_session FROM shop_events
WHERE event_type = 'purchase' AND user_session IS NOT NULL
GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
"""

TOP_CUSTOMER_SQL = """
SELECT user_id FROM shop_events
WHERE event_type = 'purchase' AND user_id IS NOT NULL
GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
"""

SESSION_PATH_SQL = path_sql(f"user_session = ({BUSIEST_PURCHASE_SESSION_SQL})")

USER_JOURNEY_SQL = path_sql(f"user_id = ({TOP_CUSTOMER_SQL})")
