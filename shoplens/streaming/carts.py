"""Carts followed while events stream in: reminders for carts left alone, and carts that led to
purchases.

Both jobs append to a table and go on where they were after a stop (see ``run_appending``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplens.functions.expressions import utc_instant, utc_wall_clock
from shoplens.operators.filters import of_type
from shoplens.schema import CART, PURCHASE, REMOVE_FROM_CART
from shoplens.streaming.sources import read_event_stream
from shoplens.streaming.tables import run_appending

HOUR = 3_600_000_000  # microseconds


def quiet_carts(touches: set[tuple[int, int, bool]], quiet: int = HOUR) -> dict[int, int]:
    """When a cart was touched and then left for over ``quiet``, with the products then in it.

    ``touches`` are time, product and whether it was put in; other touches take it out, also at
    the same time.
    """
    found, put_in, taken_out, held = {}, {}, {}, set()
    ordered = sorted(touches)
    for place, (time, product, carted) in enumerate(ordered):
        (put_in if carted else taken_out)[product] = time
        inside = product in put_in and put_in[product] > taken_out.get(product, -1 << 63)
        (held.add if inside else held.discard)(product)
        last = place + 1 == len(ordered)
        if held and (last or ordered[place + 1][0] > time + quiet):
            found[time] = len(held)
    return found


STATE = "at array<long>, product_id array<long>, carted array<boolean>, told_at array<long>, told array<long>, version long"
CHANGES = "user_id long, touched_at long, products long, version long"


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Reminders of one user that became due, changed or were withdrawn."""
    at, product_id, carted, told_at, told, version = state.get if state.exists else ([], [], [], [], [], 0)
    touches = set(zip(at, product_id, carted, strict=True))
    for batch in batches:
        touches.update(zip(batch["at"].tolist(), batch["product_id"].tolist(), batch["carted"].tolist(), strict=True))
    reminders = quiet_carts(touches)
    now = state.getCurrentWatermarkMs()
    due = {time: -(-(time + HOUR) // 1000) for time in reminders}
    current = {time: products for time, products in reminders.items() if due[time] <= now}
    before = dict(zip(told_at, told, strict=True))
    changes = [(time, current.get(time)) for time in sorted(current.keys() | before.keys()) if current.get(time) != before.get(time)]
    version += 1
    ordered = sorted(touches)
    columns = [list(column) for column in zip(*ordered, strict=True)] or [[], [], []]
    state.update((*columns, list(current), list(current.values()), version))
    later = [time for time in due.values() if time > now]
    if later:
        state.setTimeoutTimestamp(min(later) - 1)  # fires once the clock is past it
    if changes:
        # Plain objects: setting column types would take longer than all the rest, for each user.
        rows = [(key[0], time, products, version) for time, products in changes]
        yield pd.DataFrame(rows, columns=["user_id", "touched_at", "products", "version"], dtype=object)


def cart_reminder_changes(events: DataFrame) -> DataFrame:
    """Reminders as they become due, and corrections when late events change them.

    Each known user's touches of the cart are kept as state, with a timer for the next reminder.
    The latest event of the whole shop is the clock. Every event therefore gives a row that only
    moves the clock, and touches themselves carry no time that could count as too late.
    """
    is_touch = F.col("user_id").isNotNull() & F.col("event_type").isin(CART, PURCHASE, REMOVE_FROM_CART)
    at = utc_instant("event_time")
    nothing = F.lit(None)
    clock = F.struct(
        at.alias("clock"),
        nothing.cast("long").alias("user_id"),
        nothing.cast("long").alias("product_id"),
        nothing.cast("long").alias("at"),
        nothing.cast("boolean").alias("carted"),
    )
    touch = F.struct(
        nothing.cast("timestamp").alias("clock"),
        "user_id",
        "product_id",
        F.unix_micros(at).alias("at"),
        (F.col("event_type") == F.lit(CART)).alias("carted"),
    )
    rows = events.select(F.inline(F.when(is_touch, F.array(clock, touch)).otherwise(F.array(clock))))
    touches = rows.withWatermark("clock", "0 seconds").where(F.col("clock").isNull())
    return touches.groupBy("user_id").applyInPandasWithState(_follow, CHANGES, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def run_cart_reminders(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reminders due so far for carts left untouched for an hour, brought up to date with ``source``.

    One row per user and last touch: ``user_id, touched_at, due_at, products``.
    """
    changes = run_appending(spark, cart_reminder_changes(read_event_stream(spark, source, max_files_per_trigger)), state_dir)
    latest = changes.groupBy("user_id", "touched_at").agg(F.max_by("products", "version").alias("products"))

    def wall_clock(micros: F.Column) -> F.Column:
        return utc_wall_clock(F.timestamp_micros(micros))

    return latest.where(F.col("products").isNotNull()).select(
        "user_id",
        wall_clock(F.col("touched_at")).alias("touched_at"),
        wall_clock(F.col("touched_at") + F.lit(HOUR)).alias("due_at"),
        "products",
    )


CART_REMINDERS_SQL = """
WITH touches AS (SELECT DISTINCT user_id, product_id, event_time AS t, event_type = 'cart' AS carted FROM shop_events
                 WHERE user_id IS NOT NULL AND event_type IN ('cart', 'purchase', 'remove_from_cart')),
     times AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS next_t
               FROM (SELECT DISTINCT user_id, t FROM touches)),
     quiet AS (SELECT user_id, t FROM times WHERE (next_t IS NULL OR next_t > t + INTERVAL 1 HOUR)
                 AND t + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM shop_events)),
     held AS (SELECT q.user_id, q.t, product_id FROM quiet q JOIN touches c ON c.user_id = q.user_id AND c.t <= q.t
              GROUP BY 1, 2, 3
              HAVING max(c.t) FILTER (WHERE carted) > coalesce(max(c.t) FILTER (WHERE NOT carted), TIMESTAMP '0001-01-01'))
SELECT user_id, t AS touched_at, t + INTERVAL 1 HOUR AS due_at, count(*) AS products FROM held GROUP BY 1, 2
"""


def cart_purchases(cart_events: DataFrame, purchase_events: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Every cart addition with each purchase of the same product by the same user within a day.

    Both streams drop repeated events first. A cart is forgotten once no purchase can match it any
    more, and an event that arrives more than ``lateness`` after newer ones may find nothing.
    """

    def once(events: DataFrame, kind: str, time: str, prefix: str) -> DataFrame:
        known = of_type(events, kind).where(F.col("user_id").isNotNull())
        keyed = known.select(
            F.col("user_id").alias(f"{prefix}_user"), F.col("product_id").alias(f"{prefix}_product"), utc_instant("event_time").alias(time)
        )
        return keyed.withWatermark(time, lateness).dropDuplicates()

    carts = once(cart_events, CART, "carted", "cart")
    purchases = once(purchase_events, PURCHASE, "purchased", "purchase")
    same = (F.col("cart_user") == F.col("purchase_user")) & (F.col("cart_product") == F.col("purchase_product"))
    in_time = (F.col("purchased") >= F.col("carted")) & (F.col("purchased") <= F.col("carted") + F.expr("INTERVAL 24 HOURS"))
    return carts.join(purchases, same & in_time).select(
        F.col("cart_user").alias("user_id"),
        F.col("cart_product").alias("product_id"),
        utc_wall_clock("carted").alias("carted_at"),
        utc_wall_clock("purchased").alias("purchased_at"),
    )


def run_cart_purchases(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """All matches of ``cart_purchases`` found so far, brought up to date with ``source``."""
    carts, purchases = (read_event_stream(spark, source, max_files_per_trigger) for _ in range(2))
    return run_appending(spark, cart_purchases(carts, purchases), state_dir)


CART_PURCHASES_SQL = """
SELECT DISTINCT c.user_id, c.product_id, c.event_time AS carted_at, p.event_time AS purchased_at
FROM shop_events c JOIN shop_events p ON c.user_id = p.user_id AND c.product_id = p.product_id
 AND p.event_time >= c.event_time AND p.event_time <= c.event_time + INTERVAL 24 HOUR
WHERE c.event_type = 'cart' AND p.event_type = 'purchase'
"""
