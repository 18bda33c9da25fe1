"""Per-session and per-user summaries and paths.

Sessions are the ids the shop supplies in ``user_session``; they are never rebuilt from
time gaps. Every summary is one aggregation keyed by session or user, so each group is
reduced on the map side before the shuffle; only the purchasing-session paths keep
the events of a group together, as the result itself requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import event_date, percentage, revenue, rounded_ratio, utc_instant
from shoplens.operators.aggregates import distinct_counts, grouped_median, type_counts
from shoplens.operators.filters import of_type
from shoplens.plans.breakdowns import daily_revenue
from shoplens.plans.reports import top_purchased_products
from shoplens.schema import CART, PURCHASE, VIEW


def _purchase_price() -> F.Column:
    return F.when(F.col("event_type") == F.lit(PURCHASE), F.col("price"))


def session_summaries(ev: DataFrame) -> DataFrame:
    """User, time span, event counts by type and purchase value of every session."""
    sessions = ev.where(F.col("user_session").isNotNull())
    return sessions.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        *type_counts(views=VIEW, carts=CART, purchases=PURCHASE),
        revenue(_purchase_price()).alias("revenue"),
    )


SESSION_SUMMARIES_SQL = """
SELECT user_session, min(user_id) AS user_id, min(event_time) AS first_event,
       max(event_time) AS last_event, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(sum(price) FILTER (WHERE event_type = 'purchase') AS DOUBLE) AS revenue
FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1
"""


def user_summaries(ev: DataFrame) -> DataFrame:
    """Sessions, events, purchases, spend and active span of every known user."""
    users = ev.where(F.col("user_id").isNotNull())
    return users.groupBy("user_id").agg(
        F.count_distinct("user_session").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        *type_counts(purchases=PURCHASE),
        revenue(_purchase_price()).alias("spend"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


USER_SUMMARIES_SQL = """
SELECT user_id, count(DISTINCT user_session) AS sessions, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(sum(price) FILTER (WHERE event_type = 'purchase') AS DOUBLE) AS spend,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM shop_events WHERE user_id IS NOT NULL GROUP BY 1
"""


def purchasing_session_paths(ev: DataFrame) -> DataFrame:
    """For every session with a purchase, its user and its ordered path of events.

    Sessions that bought are a small part of the log, so the others are left out by a
    semi-join before any path is built.
    """
    bought = of_type(ev, PURCHASE).select(F.col("user_session").alias("buying_session")).distinct()
    sessions = ev.join(bought, ev["user_session"] == bought["buying_session"], "left_semi")
    step = F.struct("event_time", "event_type", "product_id")
    return sessions.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.sort_array(F.collect_list(step)).alias("path"),
    )


PURCHASING_SESSION_PATHS_SQL = """
SELECT user_session, min(user_id) AS user_id,
       list({'event_time': event_time, 'event_type': event_type, 'product_id': product_id}
            ORDER BY event_time NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST) AS path
FROM shop_events
WHERE user_session IN (SELECT user_session FROM shop_events WHERE event_type = 'purchase')
GROUP BY 1
"""


def session_purchase_view_pct(ev: DataFrame) -> DataFrame:
    """Views, purchases and purchases as a percentage of views, per session (NULL too)."""
    counts = ev.groupBy("user_session").agg(*type_counts(views=VIEW, purchases=PURCHASE))
    return counts.select("*", percentage("purchases", "views").alias("pct"))


SESSION_PURCHASE_VIEW_PCT_SQL = """
SELECT user_session, v AS views, p AS purchases, p / nullif(v, 0) * 100 AS pct
FROM (SELECT user_session, count(*) FILTER (WHERE event_type = 'view') AS v,
             count(*) FILTER (WHERE event_type = 'purchase') AS p
      FROM shop_events GROUP BY 1)
"""


def user_events_per_session(ev: DataFrame) -> DataFrame:
    """Events per distinct session of every known user, to two places, halves up."""
    users = ev.where(F.col("user_id").isNotNull())
    counts = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_session").alias("sessions")
    )
    return counts.select("*", rounded_ratio("events", "sessions").alias("events_per_session"))


USER_EVENTS_PER_SESSION_SQL = """
SELECT user_id, a AS events, b AS sessions,
       floor((200 * a + b) / nullif(2 * b, 0)) / 100 AS events_per_session
FROM (SELECT user_id, count(*) AS a, count(DISTINCT user_session) AS b
      FROM shop_events WHERE user_id IS NOT NULL GROUP BY 1)
"""

# Output names of the entity counts and the columns they count.
ENTITY_COLUMNS = {
    "users": "user_id",
    "sessions": "user_session",
    "products": "product_id",
    "brands": "brand",
    "categories": "category_code",
}


def distinct_entity_counts(ev: DataFrame) -> DataFrame:
    """Exact numbers of distinct users, sessions, products, brands and categories."""
    return distinct_counts(ev, ENTITY_COLUMNS)


DISTINCT_ENTITY_COUNTS_SQL = """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions,
       count(DISTINCT product_id) AS products, count(DISTINCT brand) AS brands,
       count(DISTINCT category_code) AS categories
FROM shop_events
"""


def session_funnel(ev: DataFrame) -> DataFrame:
    """How far sessions get: sessions with a view, with a cart event, with a purchase,
    and with all three, as counts and as percentages of all sessions.

    Unlike the conversion rates, which divide event totals, this counts each session
    once, so the stages are comparable. One shuffle by session, then one row.
    """
    flags = ev.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        *[(F.count_if(F.col("event_type") == F.lit(t)) > 0).alias(t) for t in (VIEW, CART, PURCHASE)]
    )
    counts = flags.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col(VIEW)).alias("viewing_sessions"),
        F.count_if(F.col(CART)).alias("carting_sessions"),
        F.count_if(F.col(PURCHASE)).alias("buying_sessions"),
        F.count_if(F.col(VIEW) & F.col(CART) & F.col(PURCHASE)).alias("full_funnel_sessions"),
    )
    return counts.select(
        "*",
        percentage("carting_sessions", "sessions").alias("carting_pct"),
        percentage("buying_sessions", "sessions").alias("buying_pct"),
    )


SESSION_FUNNEL_SQL = """
SELECT count(*) AS sessions, count(*) FILTER (WHERE v) AS viewing_sessions,
       count(*) FILTER (WHERE c) AS carting_sessions, count(*) FILTER (WHERE p) AS buying_sessions,
       count(*) FILTER (WHERE v AND c AND p) AS full_funnel_sessions,
       count(*) FILTER (WHERE c) / nullif(count(*), 0) * 100 AS carting_pct,
       count(*) FILTER (WHERE p) / nullif(count(*), 0) * 100 AS buying_pct
FROM (SELECT user_session, bool_or(event_type = 'view') AS v, bool_or(event_type = 'cart') AS c,
             bool_or(event_type = 'purchase') AS p
      FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1)
"""


def cart_abandonment(ev: DataFrame) -> DataFrame:
    """Cart events left in sessions that never bought anything, per category.

    For every category code of carted products (NULL included): carts, the cart events
    in sessions without any purchase (abandoned_carts), their summed price as double
    (abandoned_value), the sessions that left such a cart, and the share of carts
    abandoned. Cart events without a session count as carts but are never abandoned,
    since their outcome is unknown.

    The distinct buying sessions are joined to the cart rows (a few percent of the log)
    as a flag, and one aggregation per category does the rest.
    """
    carts = ev.where(F.col("event_type") == F.lit(CART)).select("category_code", "price", "user_session")
    buying = ev.where((F.col("event_type") == F.lit(PURCHASE)) & F.col("user_session").isNotNull())
    buying = buying.select("user_session").distinct().withColumn("bought", F.lit(True))
    flagged = carts.join(buying, "user_session", "left")
    left = F.col("user_session").isNotNull() & F.col("bought").isNull()
    counts = flagged.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(left).alias("abandoned_carts"),
        revenue(F.when(left, F.col("price"))).alias("abandoned_value"),
        F.count_distinct(F.when(left, F.col("user_session"))).alias("abandoning_sessions"),
    )
    return counts.select("*", percentage("abandoned_carts", "carts").alias("abandoned_pct"))


CART_ABANDONMENT_SQL = """
WITH buying AS (SELECT DISTINCT user_session FROM shop_events
                WHERE event_type = 'purchase' AND user_session IS NOT NULL),
     carts AS (SELECT * FROM shop_events WHERE event_type = 'cart'),
     left_carts AS (SELECT * FROM carts WHERE user_session IS NOT NULL
                    AND user_session NOT IN (SELECT user_session FROM buying)),
     a AS (SELECT category_code, count(*) AS n, CAST(sum(price) AS DOUBLE) AS v,
                  count(DISTINCT user_session) AS s FROM left_carts GROUP BY 1),
     c AS (SELECT category_code, count(*) AS carts FROM carts GROUP BY 1)
SELECT c.category_code, c.carts, coalesce(a.n, 0) AS abandoned_carts, a.v AS abandoned_value,
       coalesce(a.s, 0) AS abandoning_sessions,
       coalesce(a.n, 0) / nullif(c.carts, 0) * 100 AS abandoned_pct
FROM c LEFT JOIN a ON c.category_code IS NOT DISTINCT FROM a.category_code
"""


def repeat_buyers(ev: DataFrame) -> DataFrame:
    """Known users who bought in more than one session, with the gap between the first
    purchase of their first and second buying sessions.

    Per user: buying_sessions, first_purchase, second_session_purchase and days_between
    (whole days, as a double with fractions). Purchases are first reduced to one row per
    (user, session); a per-user ``row_number`` limited to 2 keeps the two earliest, with a
    partial limit before the shuffle.
    """
    bought = ev.where(
        (F.col("event_type") == F.lit(PURCHASE)) & F.col("user_id").isNotNull() & F.col("user_session").isNotNull()
    )
    per_session = bought.groupBy("user_id", "user_session").agg(F.min("event_time").alias("first_at"))
    order = Window.partitionBy("user_id").orderBy(F.asc("first_at"), F.asc("user_session"))
    ranked = per_session.withColumn("k", F.row_number().over(order)).where(F.col("k") <= F.lit(2))
    # Counting first_at (never NULL) keeps both branches on the same per-session
    # aggregate, so Spark computes and shuffles it once and reuses the exchange.
    counts = per_session.groupBy("user_id").agg(F.count("first_at").alias("buying_sessions"))
    firsts = ranked.groupBy("user_id").agg(
        F.min(F.when(F.col("k") == 1, F.col("first_at"))).alias("first_purchase"),
        F.min(F.when(F.col("k") == 2, F.col("first_at"))).alias("second_session_purchase"),
    )
    joined = counts.where(F.col("buying_sessions") > F.lit(1)).join(firsts, "user_id")
    gap = F.unix_micros(utc_instant("second_session_purchase")) - F.unix_micros(utc_instant("first_purchase"))
    return joined.select("*", (gap / F.lit(86_400_000_000.0)).alias("days_between"))


REPEAT_BUYERS_SQL = """
WITH s AS (SELECT user_id, user_session, min(event_time) AS first_at FROM shop_events
           WHERE event_type = 'purchase' AND user_id IS NOT NULL AND user_session IS NOT NULL
           GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_at, user_session) AS k FROM s)
SELECT user_id, count(*) AS buying_sessions,
       min(first_at) FILTER (WHERE k = 1) AS first_purchase,
       min(first_at) FILTER (WHERE k = 2) AS second_session_purchase,
       (epoch_us(min(first_at) FILTER (WHERE k = 2)) - epoch_us(min(first_at) FILTER (WHERE k = 1)))
         / 86400000000.0 AS days_between
FROM r GROUP BY 1 HAVING count(*) > 1
"""


def brand_loyalty(ev: DataFrame) -> DataFrame:
    """Per brand, its known buyers, those who bought it in more than one session, and
    their share of the buyers.

    Purchases with a brand and a user are reduced to one row per (brand, user) with its
    number of distinct sessions, then counted per brand: two aggregations, each reduced
    on the map side, so a hot brand costs one row per (brand, user) and task.
    """
    bought = ev.where(
        (F.col("event_type") == F.lit(PURCHASE)) & F.col("brand").isNotNull() & F.col("user_id").isNotNull()
    )
    per_user = bought.groupBy("brand", "user_id").agg(F.count_distinct("user_session").alias("sessions"))
    counts = per_user.groupBy("brand").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("sessions") > F.lit(1)).alias("repeat_buyers")
    )
    return counts.select("*", percentage("repeat_buyers", "buyers").alias("repeat_pct"))


BRAND_LOYALTY_SQL = """
SELECT brand, count(*) AS buyers, count(*) FILTER (WHERE s > 1) AS repeat_buyers,
       count(*) FILTER (WHERE s > 1) / nullif(count(*), 0) * 100 AS repeat_pct
FROM (SELECT brand, user_id, count(DISTINCT user_session) AS s FROM shop_events
      WHERE event_type = 'purchase' AND brand IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2)
GROUP BY 1
"""


def session_pace(
    ev: DataFrame,
    *more: F.Column,
    min_events: int = 100,
    min_events_per_minute: float = 20.0,
    min_events_for_rate: int = 10,
) -> DataFrame:
    """Every session's volume and pace, whether they mark it as automated, and ``more`` totals.

    Per session: its smallest user id, events, first and last event, and events per minute
    between them (NULL for a session of one moment, which counts as fast). ``by_volume`` holds for at
    least ``min_events`` events, ``by_rate`` for at least ``min_events_for_rate`` events at
    ``min_events_per_minute`` or more. Events without a session form one NULL session.
    """
    per_session = ev.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        *more,
    )
    span = F.unix_micros(utc_instant("last_event")) - F.unix_micros(utc_instant("first_event"))
    rate = F.try_divide(F.col("events") * F.lit(60_000_000.0), span)
    fast = F.coalesce(F.col("events_per_minute") >= F.lit(min_events_per_minute), F.lit(True))
    return per_session.select("*", rate.alias("events_per_minute")).select(
        "*",
        (F.col("events") >= F.lit(min_events)).alias("by_volume"),
        ((F.col("events") >= F.lit(min_events_for_rate)) & fast).alias("by_rate"),
    )


def automated_sessions(ev: DataFrame, **thresholds: float) -> DataFrame:
    """Sessions whose volume or pace marks them as automated rather than a shopper.

    One aggregation keyed by session, with the columns and thresholds of ``session_pace``;
    reports can leave these sessions out with an anti-join.
    """
    sessions = session_pace(ev.where(F.col("user_session").isNotNull()), **thresholds)
    return sessions.where(F.col("by_volume") | F.col("by_rate"))


AUTOMATED_SESSIONS_SQL = """
SELECT * FROM (
  SELECT *, events >= 100 AS by_volume, events >= 10 AND coalesce(events_per_minute >= 20.0, true) AS by_rate
  FROM (SELECT *, CAST(events * 60000000 AS DOUBLE) / nullif(epoch_us(last_event) - epoch_us(first_event), 0)
                  AS events_per_minute
        FROM (SELECT user_session, min(user_id) AS user_id, count(*) AS events,
                     min(event_time) AS first_event, max(event_time) AS last_event
              FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1)))
WHERE by_volume OR by_rate
"""


def without_automated_sessions(ev: DataFrame, **thresholds: float) -> DataFrame:
    """The events minus those of automated sessions; events without a session stay.

    An anti-join on the session id, whose right side is one row per automated session.
    """
    automated = automated_sessions(ev, **thresholds).select(F.col("user_session").alias("automated_session"))
    return ev.join(automated, ev["user_session"] == automated["automated_session"], "left_anti")


def shopper_conversion_rates(ev: DataFrame, **thresholds: float) -> DataFrame:
    """The three conversion percentages of event totals, automated sessions left out.

    The events of each type are counted per session beside what tells automated sessions
    apart, so that the log is read and dealt by session once.
    """
    sessions = session_pace(ev, *type_counts(views=VIEW, carts=CART, purchases=PURCHASE), **thresholds)
    shoppers = sessions.where(F.col("user_session").isNull() | ~(F.col("by_volume") | F.col("by_rate")))
    totals = shoppers.agg(*[F.sum(c).alias(c) for c in ("views", "carts", "purchases")])
    return totals.select(
        percentage("purchases", "views").alias("view_to_purchase_pct"),
        percentage("carts", "views").alias("view_to_cart_pct"),
        percentage("purchases", "carts").alias("cart_to_purchase_pct"),
    )


SHOPPER_CONVERSION_RATES_SQL = f"""
WITH automated AS (SELECT user_session FROM ({AUTOMATED_SESSIONS_SQL})),
     shoppers AS (SELECT * FROM shop_events
                  WHERE user_session IS NULL OR user_session NOT IN (SELECT user_session FROM automated))
SELECT p / nullif(v, 0) * 100 AS view_to_purchase_pct,
       c / nullif(v, 0) * 100 AS view_to_cart_pct,
       p / nullif(c, 0) * 100 AS cart_to_purchase_pct
FROM (SELECT count(*) FILTER (WHERE event_type = 'view') AS v,
             count(*) FILTER (WHERE event_type = 'cart') AS c,
             count(*) FILTER (WHERE event_type = 'purchase') AS p FROM shoppers)
"""


def shopper_top_purchased_products(ev: DataFrame, n: int = 10, **thresholds: float) -> DataFrame:
    """The n most purchased products, automated sessions left out."""
    return top_purchased_products(without_automated_sessions(ev, **thresholds), n)


SHOPPER_TOP_PURCHASED_PRODUCTS_SQL = f"""
WITH automated AS (SELECT user_session FROM ({AUTOMATED_SESSIONS_SQL}))
SELECT product_id, count(product_id) AS purchase_count
FROM shop_events
WHERE event_type = 'purchase'
  AND (user_session IS NULL OR user_session NOT IN (SELECT user_session FROM automated))
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
"""


def shopper_daily_revenue(ev: DataFrame, **thresholds: float) -> DataFrame:
    """Purchases and their summed price per UTC date, automated sessions left out."""
    return daily_revenue(without_automated_sessions(ev, **thresholds))


SHOPPER_DAILY_REVENUE_SQL = f"""
WITH automated AS (SELECT user_session FROM ({AUTOMATED_SESSIONS_SQL}))
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS purchases, CAST(sum(price) AS DOUBLE) AS revenue
FROM shop_events
WHERE event_type = 'purchase'
  AND (user_session IS NULL OR user_session NOT IN (SELECT user_session FROM automated))
GROUP BY 1 ORDER BY 1
"""


def product_view_to_purchase_lag(ev: DataFrame) -> DataFrame:
    """Per product, the median seconds from a user's first view to their first purchase of it.

    ``buyers`` are the known users who viewed the product before or when they first bought it.
    """
    first = [F.min(F.when(F.col("event_type") == F.lit(t), F.col("event_time"))).alias(t) for t in (VIEW, PURCHASE)]
    seen = ev.where(F.col("event_type").isin(VIEW, PURCHASE) & F.col("user_id").isNotNull())
    pairs = seen.groupBy("product_id", "user_id").agg(*first).where(F.col(PURCHASE) >= F.col(VIEW))
    micros = F.unix_micros(utc_instant(PURCHASE)) - F.unix_micros(utc_instant(VIEW))
    lags = grouped_median(pairs.select("product_id", micros.alias("lag")), "product_id", "lag")
    return lags.select(
        "product_id", F.col("rows").alias("buyers"), (F.col("median") / F.lit(1_000_000.0)).alias("median_lag_seconds")
    )


PRODUCT_VIEW_TO_PURCHASE_LAG_SQL = """
SELECT product_id, count(*) AS buyers, median(epoch_us(p) - epoch_us(v)) / 1000000 AS median_lag_seconds
FROM (SELECT product_id, user_id, min(event_time) FILTER (WHERE event_type = 'view') AS v,
             min(event_time) FILTER (WHERE event_type = 'purchase') AS p
      FROM shop_events WHERE user_id IS NOT NULL GROUP BY 1, 2)
WHERE p >= v GROUP BY 1
"""


def session_entry_categories(ev: DataFrame) -> DataFrame:
    """Per week, the categories in which sessions start, and their share of the week's sessions.

    A session belongs to the week (named by its Monday) of its first event; of several categories
    at that moment the alphabetically first counts, and no category comes before all others.
    """
    start = F.min(F.struct("event_time", "category_code")).alias("start")
    starts = ev.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(start)
    week = F.trunc(event_date("start.event_time"), "week").alias("week")
    counts = starts.groupBy(week, F.col("start.category_code").alias("category_code")).agg(F.count(F.lit(1)).alias("sessions"))
    return counts.withColumn("share", F.col("sessions") / F.sum("sessions").over(Window.partitionBy("week")))


SESSION_ENTRY_CATEGORIES_SQL = """
WITH starts AS (SELECT event_time, category_code FROM shop_events WHERE user_session IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY user_session ORDER BY event_time, category_code NULLS FIRST) = 1)
SELECT CAST(date_trunc('week', event_time) AS DATE) AS week, category_code, count(*) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('week', event_time) AS DATE)) AS share
FROM starts GROUP BY 1, 2
"""
