"""Approximate counts for very large logs: distinct users and sessions, top products.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``, from Apache
DataSketches): each task keeps one compact sketch per group instead of the set of
values, so memory and shuffle volume no longer grow with the number of users or
sessions, and sketches of different days or batches can be merged later. With the
default 2^16 buckets the relative standard error is about 0.4%, so an error of 2% is
five standard errors away; small sets are counted nearly exactly. (Spark's older
``approx_count_distinct`` at that precision keeps a buffer so wide that code
generation for it takes seconds per query.)

The most purchased products are counted exactly: there are few products for the number of
events, and tasks add up their own rows first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import event_date, rounded_ratio
from shoplens.operators.filters import of_type
from shoplens.operators.ranking import rank_by
from shoplens.plans.journeys import ENTITY_COLUMNS
from shoplens.schema import PURCHASE

# log2 of the number of sketch buckets.
DEFAULT_LG_K = 16


def approx_distinct(column: str, lg_k: int = DEFAULT_LG_K) -> F.Column:
    """HyperLogLog estimate of the distinct non-NULL values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def approx_avg_purchases_per_customer(ev: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated purchase sessions and buyers, and their ratio to two places."""
    counts = of_type(ev, PURCHASE).agg(
        approx_distinct("user_session", lg_k).alias("purchase_sessions"),
        approx_distinct("user_id", lg_k).alias("customers"),
    )
    return counts.select("*", rounded_ratio("purchase_sessions", "customers").alias("avg_purchases"))


def approx_daily_active_users(ev: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct known users per UTC calendar date, in date order."""
    dated = ev.select(event_date("event_time").alias("event_date"), "user_id")
    return dated.groupBy("event_date").agg(approx_distinct("user_id", lg_k).alias("users")).orderBy("event_date")


def approx_distinct_entity_counts(ev: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated numbers of distinct users, sessions, products, brands and categories."""
    return ev.agg(*[approx_distinct(c, lg_k).alias(name) for name, c in ENTITY_COLUMNS.items()])


def approx_top_purchased_products(ev: DataFrame, n: int = 10) -> DataFrame:
    """The n most purchased products with their purchase counts.

    Each task counts its own rows before anything is sent on, so exact counts cost no more
    than a summary with a fixed number of counters, which loses every product when many sell
    about equally. They meet any bound on the error.
    """
    bought = of_type(ev, PURCHASE).where(F.col("product_id").isNotNull())
    counts = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("purchase_count"))
    return rank_by(counts, "purchase_count", "product_id", descending=True, n=n)
