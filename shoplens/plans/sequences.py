"""What happened in which order: ordered funnels, the price shown before a purchase, and what
follows a change of price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import event_date, hour_number, hours
from shoplens.operators.aggregates import type_counts
from shoplens.operators.filters import of_type
from shoplens.schema import CART, PURCHASE, VIEW

UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def ordered_product_funnel(ev: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per product, its viewers, those who then put it in the cart, and those who then bought it.

    All steps lie within ``within_hours`` of a view, which need not be the first one; equal
    times count as in order. The latest view before a step is always the best one to start
    from, so one ordered pass over the events of each product and user finds every sequence,
    without pairing events.
    """
    step = F.when(F.col("event_type") == F.lit(VIEW), 0).when(F.col("event_type") == F.lit(CART), 1).otherwise(2)
    known = ev.where(F.col("user_id").isNotNull() & F.col("event_type").isin(VIEW, CART, PURCHASE))
    steps = known.select("product_id", "user_id", "event_time", step.alias("step"))
    so_far = Window.partitionBy("product_id", "user_id").orderBy("event_time", "step").rowsBetween(*UP_TO_HERE)
    viewed = steps.withColumn("viewed", F.max(F.when(F.col("step") == 0, F.col("event_time"))).over(so_far))
    carted = viewed.withColumn("viewed_before_cart", F.max(F.when(F.col("step") == 1, F.col("viewed"))).over(so_far))

    def reached(number: int, start: str) -> F.Column:
        in_time = F.col("event_time") <= F.col(start) + hours(within_hours)
        return F.coalesce(F.bool_or((F.col("step") == number) & in_time), F.lit(False))

    users = carted.groupBy("product_id", "user_id").agg(
        F.max("viewed").isNotNull().alias("viewer"),
        reached(1, "viewed").alias("carted"),
        reached(2, "viewed_before_cart").alias("bought"),
    )
    counts = users.where("viewer").groupBy("product_id")
    return counts.agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if("carted").alias("carted"),
        F.count_if("bought").alias("bought"),
    )


ORDERED_PRODUCT_FUNNEL_SQL = """
WITH known AS (SELECT DISTINCT product_id, user_id, event_type, event_time FROM shop_events WHERE user_id IS NOT NULL),
     views AS (SELECT * FROM known WHERE event_type = 'view'),
     carts AS (SELECT v.product_id, v.user_id, v.event_time AS viewed, c.event_time AS carted
               FROM views v JOIN known c USING (product_id, user_id)
               WHERE c.event_type = 'cart' AND c.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 24 HOUR),
     buys AS (SELECT c.product_id, c.user_id FROM carts c JOIN known p USING (product_id, user_id)
              WHERE p.event_type = 'purchase' AND p.event_time BETWEEN c.carted AND c.viewed + INTERVAL 24 HOUR)
SELECT product_id, count(*) AS viewers,
       count(*) FILTER (WHERE (product_id, user_id) IN (SELECT (product_id, user_id) FROM carts)) AS carted,
       count(*) FILTER (WHERE (product_id, user_id) IN (SELECT (product_id, user_id) FROM buys)) AS bought
FROM (SELECT DISTINCT product_id, user_id FROM views) GROUP BY 1
"""


def price_before_purchase(ev: DataFrame) -> DataFrame:
    """Every purchase beside the price at which its product was last viewed before.

    ``shown_at`` and ``shown_price`` come from the latest earlier view with a price, by any
    user; of several at that time, the lowest price counts.

    Purchases and views are looked at hour by hour, so that a product with a large share of all
    events is spread over many tasks. Only the last price of each hour is carried on to later ones.
    """
    priced = of_type(ev, VIEW).where(F.col("price").isNotNull())
    offer = F.struct(F.col("event_time").alias("shown_at"), F.min("price").alias("shown_price"))
    views = priced.groupBy("product_id", "event_time").agg(offer.alias("offer"))
    purchases = of_type(ev, PURCHASE).select("event_time", "product_id", "user_id", "user_session", "price")
    rows = purchases.withColumn("is_view", F.lit(False)).unionByName(
        views.withColumn("is_view", F.lit(True)), allowMissingColumns=True
    )
    rows = rows.withColumn("hour", hour_number("event_time"))

    # At equal times purchases come first, so they don't see that moment's views.
    in_hour = Window.partitionBy("product_id", "hour").orderBy("event_time", "is_view").rowsBetween(*UP_TO_HERE)
    seen = rows.withColumn("offer", F.last("offer", ignorenulls=True).over(in_hour)).where(~F.col("is_view"))

    before = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    by_hour = rows.groupBy("product_id", "hour").agg(F.max("offer").alias("last_offer"))
    carried = by_hour.select("product_id", "hour", F.last("last_offer", ignorenulls=True).over(before).alias("carried"))
    found = seen.join(carried, ["product_id", "hour"], "left").withColumn("offer", F.coalesce("offer", "carried"))
    return found.select("event_time", "product_id", "user_id", "user_session", "price", "offer.shown_at", "offer.shown_price")


PRICE_BEFORE_PURCHASE_SQL = """
SELECT p.event_time, p.product_id, p.user_id, p.user_session, p.price,
       v.event_time AS shown_at, v.price AS shown_price
FROM (SELECT * FROM shop_events WHERE event_type = 'purchase') p
ASOF LEFT JOIN (SELECT product_id, event_time, min(price) AS price FROM shop_events
                WHERE event_type = 'view' AND price IS NOT NULL GROUP BY 1, 2) v
ON p.product_id = v.product_id AND p.event_time > v.event_time
"""


def price_change_response(ev: DataFrame, days: int = 3) -> DataFrame:
    """Views and purchases of a product in the ``days`` days before and from each change of its price.

    A product's price on a date is the lowest at which it was viewed; it holds until a view shows
    another. Only changes with no other one in these days count, and all of the days must lie within
    the log. ``expected_purchases`` are those before the change, scaled by how the purchases of
    the whole shop changed between the same days, so that a busy weekend is not taken for an effect.
    """
    day = F.unix_date(event_date("event_time")).alias("day")
    shown = F.min(F.when(F.col("event_type") == F.lit(VIEW), F.col("price")))
    daily = ev.groupBy("product_id", day).agg(*type_counts(views=VIEW, purchases=PURCHASE), shown.alias("price"))

    # From here on, one row for each product and date.
    in_order = Window.partitionBy("product_id").orderBy("day")

    def around(window: Window, counted: str) -> list[F.Column]:
        sums = {"before": window.rangeBetween(-days, -1), "after": window.rangeBetween(0, days - 1)}
        return [F.coalesce(F.sum(counted).over(span), F.lit(0)).alias(f"{counted}_{name}") for name, span in sums.items()]

    old_price = F.last("price", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    compared = daily.select("*", old_price.alias("old_price"), *around(in_order, "views"), *around(in_order, "purchases"))
    changes = compared.where("price != old_price").select(
        "*", F.lag("day").over(in_order).alias("change_before"), F.lead("day").over(in_order).alias("change_after")
    )
    alone = [F.coalesce(gap >= days, F.lit(True)) for gap in (F.col("day") - F.col("change_before"), F.col("change_after") - F.col("day"))]

    # One row for each date.
    shop = ev.groupBy(day).agg(*type_counts(shop=PURCHASE))
    log = Window.partitionBy()
    shop = shop.select("day", *around(Window.orderBy("day"), "shop"), F.min("day").over(log).alias("first"), F.max("day").over(log).alias("last"))
    complete = (F.col("day") - days >= F.col("first")) & (F.col("day") + (days - 1) <= F.col("last"))
    growth = F.try_divide(F.col("shop_after"), F.col("shop_before"))
    return changes.where(alone[0] & alone[1]).join(shop.where(complete), "day").select(
        "product_id",
        F.date_from_unix_date("day").alias("changed_on"),
        "old_price",
        F.col("price").alias("new_price"),
        "views_before",
        "views_after",
        "purchases_before",
        "purchases_after",
        (F.col("purchases_before") * growth).alias("expected_purchases"),
    )


PRICE_CHANGE_RESPONSE_SQL = """
WITH e AS (SELECT *, CAST(event_time AS DATE) AS day FROM shop_events),
     shown AS (SELECT product_id, day, min(price) AS price FROM e WHERE event_type = 'view' AND price IS NOT NULL GROUP BY 1, 2),
     changes AS (SELECT * FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY day) AS old_price FROM shown)
                 WHERE price <> old_price),
     alone AS (SELECT * FROM changes c
               WHERE NOT EXISTS (FROM changes o WHERE o.product_id = c.product_id AND o.day <> c.day AND abs(o.day - c.day) < 3)
                 AND day - 3 >= (SELECT min(day) FROM e) AND day + 2 <= (SELECT max(day) FROM e)),
     shop AS (SELECT c.day, count(*) FILTER (WHERE e.day < c.day) AS before, count(*) FILTER (WHERE e.day >= c.day) AS after
              FROM (SELECT DISTINCT day FROM alone) c JOIN e ON e.day BETWEEN c.day - 3 AND c.day + 2
              WHERE event_type = 'purchase' GROUP BY 1),
     near AS (SELECT c.*, e.event_type, e.day >= c.day AS since
              FROM alone c JOIN e ON e.product_id = c.product_id AND e.day BETWEEN c.day - 3 AND c.day + 2)
SELECT product_id, day AS changed_on, old_price, price AS new_price,
       count(*) FILTER (WHERE event_type = 'view' AND NOT since) AS views_before,
       count(*) FILTER (WHERE event_type = 'view' AND since) AS views_after,
       count(*) FILTER (WHERE event_type = 'purchase' AND NOT since) AS purchases_before,
       count(*) FILTER (WHERE event_type = 'purchase' AND since) AS purchases_after,
       count(*) FILTER (WHERE event_type = 'purchase' AND NOT since) * (any_value(after) / nullif(any_value(before), 0))
       AS expected_purchases
FROM near LEFT JOIN shop USING (day) GROUP BY 1, 2, 3, 4
"""
