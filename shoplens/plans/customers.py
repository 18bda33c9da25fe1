"""What customers do over time: how much they are worth, whether they return, what they
left in the cart, and which products they buy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import event_date, percentage, utc_instant
from shoplens.operators.filters import of_type
from shoplens.operators.ranking import rows_below
from shoplens.schema import CART, PURCHASE, REMOVE_FROM_CART

SCORES = 5


def buyer_totals(ev: DataFrame) -> DataFrame:
    """Last purchase, purchases and exact spend of every known buyer."""
    return of_type(ev, PURCHASE).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("event_time").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
    )


def _score(buyers: DataFrame, value: Column, count: int) -> Column:
    """1 to 5: one more than the whole fifths of all buyers that have a smaller value."""
    below = rows_below(buyers.select(value.alias("value")), "value")
    score = F.lit(1) + F.call_function("div", F.col("below") * F.lit(SCORES), F.lit(count))
    starts = below.groupBy(score.cast("int").alias("score")).agg(F.min("value").alias("start")).collect()
    return F.greatest(F.lit(1), F.lit(1), *[F.when(value >= F.lit(row.start), F.lit(row.score)) for row in starts])


def customer_value_scores(buyers: DataFrame) -> DataFrame:
    """Recency, frequency and spend scores of buyers (made by ``buyer_totals``).

    Each score compares a buyer with all buyers; equal values score equally and 5 is best.
    Finding where each score starts runs a few Spark jobs over ``buyers``, so hand over a
    stored table; only those starts, at most five a score, come back to the driver.
    """
    count = buyers.count()
    last = F.unix_micros(utc_instant("last_purchase"))
    return buyers.select(
        "user_id",
        "last_purchase",
        "purchases",
        F.col("spend").cast("double").alias("spend"),
        _score(buyers, last, count).alias("recency_score"),
        _score(buyers, F.col("purchases"), count).alias("frequency_score"),
        _score(buyers, F.col("spend"), count).alias("spend_score"),
    )


CUSTOMER_VALUE_SCORES_SQL = """
WITH buyers AS (SELECT user_id, max(event_time) AS last_purchase, count(*) AS purchases, coalesce(sum(price), 0) AS spend
                FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY 1)
SELECT user_id, last_purchase, purchases, CAST(spend AS DOUBLE) AS spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS spend_score
FROM buyers
"""


def weekly_cohort_retention(ev: DataFrame) -> DataFrame:
    """Per week in which users first came, how many of them are active in each later week.

    Weeks begin on Monday. The events are reduced to each user's weeks, of which there are
    few however active a user is.
    """
    week = F.trunc(event_date("event_time"), "week")
    users = ev.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    since = F.call_function("div", F.date_diff("week", "cohort_week"), F.lit(7)).cast("int")
    counts = active.groupBy("cohort_week", since.alias("weeks_since")).agg(F.count(F.lit(1)).alias("active_users"))
    own_week = F.when(F.col("weeks_since") == F.lit(0), F.col("active_users"))
    return counts.select(
        "cohort_week",
        "weeks_since",
        F.max(own_week).over(Window.partitionBy("cohort_week")).alias("cohort_users"),
        "active_users",
    ).withColumn("retention_pct", percentage("active_users", "cohort_users"))


WEEKLY_COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week
                FROM shop_events WHERE user_id IS NOT NULL),
     cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY 1),
     sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_since, cohort_users,
       count(*) AS active_users, count(*) / cohort_users * 100 AS retention_pct
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
"""


def open_carts(ev: DataFrame) -> DataFrame:
    """Products that known users put in the cart and have neither bought nor removed since.

    A purchase or removal in the same second as the last cart event takes the product out.
    """
    kind = F.col("event_type")
    last = ev.where(F.col("user_id").isNotNull() & kind.isin(CART, PURCHASE, REMOVE_FROM_CART)).groupBy(
        "user_id", "product_id"
    ).agg(
        F.max(F.when(kind == F.lit(CART), F.col("event_time"))).alias("carted_at"),
        F.max(F.when(kind != F.lit(CART), F.col("event_time"))).alias("gone_at"),
    )
    still_there = F.col("gone_at").isNull() | (F.col("carted_at") > F.col("gone_at"))
    return last.where(F.col("carted_at").isNotNull() & still_there).drop("gone_at")


OPEN_CARTS_SQL = """
SELECT user_id, product_id, max(event_time) AS carted_at
FROM shop_events AS c
WHERE event_type = 'cart' AND user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_events AS g
                  WHERE g.event_type IN ('purchase', 'remove_from_cart') AND g.user_id = c.user_id
                    AND g.product_id = c.product_id AND g.event_time >= c.event_time)
GROUP BY 1, 2
"""


def products_bought_together(ev: DataFrame) -> DataFrame:
    """Every pair of products that some session bought, and how much likelier than chance.

    Purchases are first reduced to the different products of each session; the pairs are a
    join of these on the session, so that a session with many products can be split.
    """
    bought = of_type(ev, PURCHASE).where(F.col("user_session").isNotNull()).select("user_session", "product_id").distinct()
    one, other = (bought.select("user_session", F.col("product_id").alias(c)) for c in ("product_a", "product_b"))
    pairs = one.join(other, "user_session").where(F.col("product_a") < F.col("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))
    buying = bought.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    for side in ("a", "b"):
        together = together.join(buying.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(side)), f"product_{side}")
    all_sessions = bought.agg(F.count_distinct("user_session")).scalar()
    return together.select(
        "product_a",
        "product_b",
        "sessions",
        (F.col("sessions") / F.col("a")).alias("a_to_b"),
        (F.col("sessions") / F.col("b")).alias("b_to_a"),
        (F.col("sessions") * all_sessions / (F.col("a") * F.col("b"))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT user_session, product_id FROM shop_events
                WHERE event_type = 'purchase' AND user_session IS NOT NULL),
     buying AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions,
       count(*) / any_value(x.n) AS a_to_b, count(*) / any_value(y.n) AS b_to_a,
       count(*) * (SELECT count(DISTINCT user_session) FROM bought) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought AS a JOIN bought AS b ON a.user_session = b.user_session AND a.product_id < b.product_id
JOIN buying AS x ON x.product_id = a.product_id JOIN buying AS y ON y.product_id = b.product_id
GROUP BY 1, 2
"""
