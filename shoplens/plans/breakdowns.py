"""Revenue, calendar and funnel breakdowns, and rankings within every category.

Like the standard reports, each function takes the typed event table ``ev`` and
returns a lazy ``DataFrame``, with a SQL statement beside it over ``shop_events``.
All of them aggregate partially on the map side, so a hot product, category or
brand is reduced per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import event_date, revenue
from shoplens.operators.aggregates import count_by, type_counts
from shoplens.operators.filters import of_type
from shoplens.operators.ranking import rank_by, top_k_per_group
from shoplens.plans.reports import with_conversion_rates
from shoplens.schema import CART, PURCHASE, VIEW


def top_grossing_categories(ev: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the highest summed purchase price, NULL sums last."""
    sums = of_type(ev, PURCHASE).groupBy("category_code").agg(revenue("price").alias("revenue"))
    return rank_by(sums, "revenue", "category_code", descending=True, n=n)


TOP_GROSSING_CATEGORIES_SQL = """
SELECT category_code, CAST(sum(price) AS DOUBLE) AS revenue
FROM shop_events WHERE event_type = 'purchase'
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 10
"""


def brand_revenue(ev: DataFrame) -> DataFrame:
    """Purchases and summed purchase price of every brand, the NULL brand included."""
    return of_type(ev, PURCHASE).groupBy("brand").agg(
        F.count(F.lit(1)).alias("purchases"), revenue("price").alias("revenue")
    )


BRAND_REVENUE_SQL = """
SELECT brand, count(*) AS purchases, CAST(sum(price) AS DOUBLE) AS revenue
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1
"""


def top_spending_customers(ev: DataFrame, n: int = 10) -> DataFrame:
    """The n known users with the highest summed purchase price."""
    buyers = of_type(ev, PURCHASE).where(F.col("user_id").isNotNull())
    spend = buyers.groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"), revenue("price").alias("spend"))
    return rank_by(spend, "spend", "user_id", descending=True, n=n)


TOP_SPENDING_CUSTOMERS_SQL = """
SELECT user_id, count(*) AS purchases, CAST(sum(price) AS DOUBLE) AS spend
FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL
GROUP BY 1 ORDER BY 3 DESC NULLS LAST, 1 LIMIT 10
"""


def daily_revenue(ev: DataFrame) -> DataFrame:
    """Purchases and their summed price per UTC calendar date, in date order."""
    dated = of_type(ev, PURCHASE).select(event_date("event_time").alias("event_date"), "price")
    daily = dated.groupBy("event_date").agg(F.count(F.lit(1)).alias("purchases"), revenue("price").alias("revenue"))
    return daily.orderBy("event_date")


DAILY_REVENUE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS purchases,
       CAST(sum(price) AS DOUBLE) AS revenue
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1 ORDER BY 1
"""


def daily_activity_by_type(ev: DataFrame) -> DataFrame:
    """Events and distinct known users per UTC date and event type."""
    dated = ev.select(event_date("event_time").alias("event_date"), "event_type", "user_id")
    daily = dated.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    return daily.orderBy("event_date", "event_type")


DAILY_ACTIVITY_BY_TYPE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM shop_events GROUP BY 1, 2 ORDER BY 1, 2
"""


def _conversion_by(ev: DataFrame, key: str) -> DataFrame:
    totals = ev.groupBy(key).agg(*type_counts(views=VIEW, carts=CART, purchases=PURCHASE))
    return with_conversion_rates(totals)


def category_conversion_rates(ev: DataFrame) -> DataFrame:
    """View, cart and purchase counts and conversion percentages per category."""
    return _conversion_by(ev, "category_code")


def brand_conversion_rates(ev: DataFrame) -> DataFrame:
    """View, cart and purchase counts and conversion percentages per brand."""
    return _conversion_by(ev, "brand")


def conversion_by_sql(key: str) -> str:
    """SQL of the per-key conversion report over ``shop_events``."""
    return f"""
SELECT {key}, v AS views, c AS carts, p AS purchases,
       p / nullif(v, 0) * 100 AS view_to_purchase_pct,
       c / nullif(v, 0) * 100 AS view_to_cart_pct,
       p / nullif(c, 0) * 100 AS cart_to_purchase_pct
FROM (SELECT {key},
             count(*) FILTER (WHERE event_type = 'view') AS v,
             count(*) FILTER (WHERE event_type = 'cart') AS c,
             count(*) FILTER (WHERE event_type = 'purchase') AS p
      FROM shop_events GROUP BY 1)
"""


CATEGORY_CONVERSION_RATES_SQL = conversion_by_sql("category_code")

BRAND_CONVERSION_RATES_SQL = conversion_by_sql("brand")


def product_funnel_counts(ev: DataFrame) -> DataFrame:
    """Views, carts, purchases and distinct known buyers of every product."""
    is_purchase = F.col("event_type") == F.lit(PURCHASE)
    return ev.groupBy("product_id").agg(
        *type_counts(views=VIEW, carts=CART, purchases=PURCHASE),
        F.count_distinct(F.when(is_purchase, F.col("user_id"))).alias("buyers"),
    )


PRODUCT_FUNNEL_COUNTS_SQL = """
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
FROM shop_events GROUP BY 1
"""


def _brands_by_category(ev: DataFrame, event_type: str, alias: str) -> DataFrame:
    counts = count_by(of_type(ev, event_type), ["category_code", "brand"], alias=alias)
    return counts.orderBy(
        F.asc_nulls_last("category_code"), F.desc(alias), F.asc_nulls_last("brand")
    )


def brand_purchases_by_category(ev: DataFrame) -> DataFrame:
    """Purchase events per (category, brand), for every category at once."""
    return _brands_by_category(ev, PURCHASE, "purchases")


def brand_views_by_category(ev: DataFrame) -> DataFrame:
    """View events per (category, brand), for every category at once."""
    return _brands_by_category(ev, VIEW, "views")


def brands_by_category_sql(event_type: str, alias: str) -> str:
    """SQL of the per-category brand report for one event type."""
    return f"""
SELECT category_code, brand, count(*) AS {alias}
FROM shop_events WHERE event_type = '{event_type}'
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 3 DESC, 2 NULLS LAST
"""


BRAND_PURCHASES_BY_CATEGORY_SQL = brands_by_category_sql(PURCHASE, "purchases")

BRAND_VIEWS_BY_CATEGORY_SQL = brands_by_category_sql(VIEW, "views")


def top_products_per_category(ev: DataFrame, n: int = 10) -> DataFrame:
    """The n most purchased products of every named category, ranked 1..n."""
    bought = of_type(ev, PURCHASE).where(F.col("category_code").isNotNull())
    counts = count_by(bought, ["category_code", "product_id"], alias="purchases")
    ranked = top_k_per_group(counts, "category_code", "purchases", "product_id", n)
    return ranked.select("category_code", "rank", "product_id", "purchases")


TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category_code, CAST(rank AS INTEGER) AS rank, product_id, purchases FROM (
  SELECT category_code, product_id, purchases,
         row_number() OVER (PARTITION BY category_code ORDER BY purchases DESC, product_id) AS rank
  FROM (SELECT category_code, product_id, count(*) AS purchases FROM shop_events
        WHERE event_type = 'purchase' AND category_code IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def busiest_sessions(ev: DataFrame, n: int = 10) -> DataFrame:
    """The n sessions with the most events of any type."""
    counts = count_by(ev.where(F.col("user_session").isNotNull()), "user_session", alias="events")
    return rank_by(counts, "events", "user_session", descending=True, n=n)


BUSIEST_SESSIONS_SQL = """
SELECT user_session, count(*) AS events FROM shop_events WHERE user_session IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def least_active_products(ev: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the fewest events of any type, among products in the log."""
    counts = count_by(ev, "product_id", alias="events")
    return rank_by(counts, "events", "product_id", descending=False, n=n)


LEAST_ACTIVE_PRODUCTS_SQL = """
SELECT product_id, count(*) AS events FROM shop_events
GROUP BY 1 ORDER BY 2, 1 NULLS LAST LIMIT 10
"""


def brand_event_counts(ev: DataFrame) -> DataFrame:
    """Every brand by its number of events of any type; NULL keeps its real count."""
    return rank_by(count_by(ev, "brand", alias="events"), "events", "brand", descending=True)


BRAND_EVENT_COUNTS_SQL = """
SELECT brand, count(*) AS events FROM shop_events GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def hourly_conversion_rates(ev: DataFrame) -> DataFrame:
    """View, cart and purchase counts and percentages per UTC hour of the day (0-23),
    over all days: when in the day shoppers look, add to cart and buy."""
    hours = ev.select(F.hour("event_time").alias("hour_of_day"), "event_type")
    totals = hours.groupBy("hour_of_day").agg(*type_counts(views=VIEW, carts=CART, purchases=PURCHASE))
    return with_conversion_rates(totals).orderBy("hour_of_day")


HOURLY_CONVERSION_RATES_SQL = """
SELECT hour_of_day, v AS views, c AS carts, p AS purchases,
       p / nullif(v, 0) * 100 AS view_to_purchase_pct,
       c / nullif(v, 0) * 100 AS view_to_cart_pct,
       p / nullif(c, 0) * 100 AS cart_to_purchase_pct
FROM (SELECT CAST(hour(event_time) AS INTEGER) AS hour_of_day,
             count(*) FILTER (WHERE event_type = 'view') AS v,
             count(*) FILTER (WHERE event_type = 'cart') AS c,
             count(*) FILTER (WHERE event_type = 'purchase') AS p
      FROM shop_events GROUP BY 1)
ORDER BY 1
"""


# Price bands of the purchase price report: upper bounds (exclusive) and their labels.
PRICE_BANDS = ((10, "under 10"), (100, "10 to 100"), (1000, "100 to 1000"))
TOP_PRICE_BAND = "1000 and over"


def price_band(price: str = "price") -> F.Column:
    """The band of a price: under 10, 10 to 100, 100 to 1000, 1000 and over; NULL for NULL."""
    band = None
    for bound, label in PRICE_BANDS:
        condition = F.col(price) < F.lit(bound)
        band = F.when(condition, F.lit(label)) if band is None else band.when(condition, F.lit(label))
    return band.when(F.col(price).isNotNull(), F.lit(TOP_PRICE_BAND))


def price_bands(ev: DataFrame) -> DataFrame:
    """Purchases and their summed price per (category, price band), NULL a value of either."""
    bought = of_type(ev, PURCHASE).select("category_code", price_band().alias("price_band"), "price")
    return bought.groupBy("category_code", "price_band").agg(
        F.count(F.lit(1)).alias("purchases"), revenue("price").alias("revenue")
    )


PRICE_BANDS_SQL = """
SELECT category_code,
       CASE WHEN price < 10 THEN 'under 10' WHEN price < 100 THEN '10 to 100'
            WHEN price < 1000 THEN '100 to 1000' WHEN price IS NOT NULL THEN '1000 and over' END AS price_band,
       count(*) AS purchases, CAST(sum(price) AS DOUBLE) AS revenue
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1, 2
"""


def category_level_totals(ev: DataFrame) -> DataFrame:
    """Views, carts, purchases, buyers and revenue at every level of the category path.

    Level 0 is the whole shop, level 1 the first parts of the codes, and so on down to whole
    codes; events without a code are one more category at level 1. Events are first added up
    per code, and buyers reduced to one row per code and user, so that only these few rows are
    repeated for each level above them.
    """
    parts = F.split("category_code", r"\.")
    shop = F.struct(F.lit(0).alias("level"), F.lit(None).cast("string").alias("category"))
    above = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda n: F.struct(n.alias("level"), F.array_join(F.slice(parts, F.lit(1), n), ".").alias("category")),
    )
    uncoded = F.array(F.struct(F.lit(1).alias("level"), F.lit(None).cast("string").alias("category")))
    levels = F.inline(F.concat(F.array(shop), F.coalesce(above, uncoded)))

    counted = ["views", "carts", "purchases"]
    price = F.when(F.col("event_type") == F.lit(PURCHASE), F.col("price"))
    by_code = ev.groupBy("category_code").agg(*type_counts(views=VIEW, carts=CART, purchases=PURCHASE), F.sum(price).alias("revenue"))
    totals = by_code.select(levels, *counted, "revenue").groupBy("level", "category").agg(
        *[F.sum(name).alias(name) for name in counted], revenue("revenue").alias("revenue")
    )
    buyers = of_type(ev, PURCHASE).where(F.col("user_id").isNotNull()).select("category_code", "user_id").distinct()
    buyers = buyers.select(levels, "user_id").groupBy("level", "category").agg(F.count_distinct("user_id").alias("buyers"))
    same = (totals["level"] == buyers["level"]) & totals["category"].eqNullSafe(buyers["category"])
    return totals.join(buyers, same, "left").select(
        totals["level"], totals["category"], *counted, F.coalesce("buyers", F.lit(0)).alias("buyers"), "revenue"
    )


CATEGORY_LEVEL_TOTALS_SQL = """
WITH coded AS (SELECT *, string_split(category_code, '.') AS parts FROM shop_events),
     levels AS (SELECT *, unnest(range(0, coalesce(len(parts), 1) + 1)) AS level FROM coded)
SELECT CAST(level AS INT) AS level,
       CASE WHEN level > 0 THEN array_to_string(parts[1:level], '.') END AS category,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       CAST(sum(price) FILTER (WHERE event_type = 'purchase') AS DOUBLE) AS revenue
FROM levels GROUP BY 1, 2
"""
