"""What users will do next, learned from the log before a given time."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.aggregates import type_counts
from shoplens.operators.filters import of_type
from shoplens.operators.ranking import top_k_per_group
from shoplens.schema import CART, PURCHASE, VIEW

WEEK = dt.timedelta(days=7)

# The recent days over which a user's views, carts and purchases are counted.
RECENT_DAYS = (1, 3, 7, 14)


def _at(time: dt.datetime) -> Column:
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def known_history(ev: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Events of known users before ``cutoff`` (UTC wall-clock time)."""
    return ev.where((F.col("event_time") < _at(cutoff)) & F.col("user_id").isNotNull())


def _recent_activity(until: dt.datetime, prefix: str) -> list[Column]:
    """Aggregates that describe what a user did before ``until``, on a logarithmic scale."""
    before = F.col("event_time") < _at(until)
    found = [F.log1p(F.count_if(before)).alias(f"{prefix}_events")]
    for days in RECENT_DAYS:
        recent = before & (F.col("event_time") >= _at(until - dt.timedelta(days=days)))
        for kind in (VIEW, CART, PURCHASE):
            count = F.count_if(recent & (F.col("event_type") == F.lit(kind)))
            found.append(F.log1p(count).alias(f"{prefix}_{kind}_{days}"))
    return found


def user_activity_features(ev: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per known user, their activity up to a week before ``cutoff``, whether they bought in
    that week, and their activity up to ``cutoff``."""
    last_week = F.col("event_time") >= _at(cutoff - WEEK)
    bought = F.count_if(last_week & (F.col("event_type") == F.lit(PURCHASE))) > 0
    return known_history(ev, cutoff).groupBy("user_id").agg(
        bought.cast("int").alias("bought"),
        *_recent_activity(cutoff - WEEK, "past"),
        *_recent_activity(cutoff, "now"),
    )


def next_week_buyers(users: DataFrame) -> DataFrame:
    """Each user's probability of buying in the week after the features' cutoff.

    A logistic regression learns from the week before the cutoff, over everyone known by
    then, and is applied a week later. ``users`` comes from ``user_activity_features``, best
    from a stored table, since learning reads it repeatedly. Without anyone known a week
    before the cutoff, nothing can be learned and every score is 0.
    """
    past, now = ([c for c in users.columns if c.startswith(p)] for p in ("past_", "now_"))
    learned = users.where(F.col("past_events") > 0)
    if learned.isEmpty():
        return users.select("user_id", F.lit(0.0).alias("score"))
    examples = VectorAssembler(inputCols=past, outputCol="features").transform(learned)
    model = LogisticRegression(labelCol="bought", maxIter=50, regParam=1e-4).fit(examples)
    scored = model.transform(VectorAssembler(inputCols=now, outputCol="features").transform(users))
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"))


# What a user's taste for a product is made of, in views of its category: a cart event counts
# for several views, seeing the product itself adds a little to its category's share, and
# overall popularity weighs as much as this many views.
CART_WEIGHT = 5.0
OWN_WEIGHT = 0.1
POPULARITY_WEIGHT = 50.0

# Scored products, of all users together, that are compared in one task.
SCORES_PER_TASK = 1 << 19


def product_recommendations(ev: DataFrame, cutoff: dt.datetime, n: int = 10) -> DataFrame:
    """The ``n`` best products for every known user that they have not bought before ``cutoff``.

    A product scores by the user's own interest in it, by what buyers of the user's
    categories buy, and by what everyone buys, which counts less the more the user has done.
    Scored are the products that the user has seen, the most sold ones of each of their
    categories and of all, as many as they bought there and ``n`` more. Whatever else there
    is has ``n`` better ones before it, unless it was sold in several categories, whose
    shares add up; such products are scored for every user of one of the categories.

    Products are ranked once per category and once overall, and each user asks for the first
    places of these rankings. A place in a category gives the whole score of a product that the
    user has not seen; only products from elsewhere have their shares looked up. How long the
    overall ranking must be, and how many tasks the scores need, is looked up by a job first.
    """
    history = known_history(ev, cutoff)
    bought = F.col("event_type") == F.lit(PURCHASE)
    interest = F.when(F.col("event_type") == F.lit(CART), F.lit(CART_WEIGHT)).otherwise(F.lit(1.0))
    tastes = history.groupBy("user_id", "category_id", "product_id").agg(
        F.sum(interest).alias("interest"), F.max(bought).alias("bought")
    )
    own = tastes.select("user_id", "product_id", (F.col("interest") * F.lit(OWN_WEIGHT)).alias("own"), "bought")
    places = F.explode(F.sequence(F.lit(1), (F.col("owned") + F.lit(n)).cast("int"))).alias("place")
    most_sold = [F.desc("sold"), F.asc("product_id")]

    sold = of_type(history, PURCHASE).groupBy("category_id", "product_id").agg(F.count(F.lit(1)).alias("sold"))
    several = F.count(F.lit(1)).over(Window.partitionBy("product_id")) > F.lit(1)
    sold = sold.withColumn("several", several).withColumn("category_sold", F.sum("sold").over(Window.partitionBy("category_id")))
    catalogue = history.groupBy("product_id").agg(*type_counts(sold=PURCHASE))
    all_sold = catalogue.agg(F.sum("sold")).scalar()
    popularity = F.coalesce(F.try_divide("sold", all_sold), F.lit(0.0)) * F.lit(POPULARITY_WEIGHT)
    share = (F.col("sold") / F.col("category_sold")).alias("share")

    in_category = F.row_number().over(Window.partitionBy("category_id").orderBy(*most_sold))
    best = sold.where(~F.col("several")).select(
        "category_id", "product_id", in_category.alias("place"), share, popularity.alias("popularity")
    )
    categories = tastes.groupBy("user_id", "category_id").agg(
        F.sum("interest").alias("interest"), F.count_if("bought").alias("owned")
    )
    # Hashing the few products leaves the many users' rows unsorted.
    alike = categories.select("user_id", "category_id", "interest", places).join(best.hint("shuffle_hash"), ["category_id", "place"])
    alike = alike.select(
        "user_id", "product_id", (F.col("interest") * F.col("share") + F.col("popularity")).alias("score"), F.lit(False).alias("bought")
    )
    shared = categories.join(sold.where("several"), "category_id")

    users = categories.groupBy("user_id").agg(F.sum("owned").alias("owned"), F.count(F.lit(1)).alias("categories"))
    longest, asked = users.agg(F.max("owned"), F.sum(F.lit(2) * F.col("owned") + F.lit(n) * (F.col("categories") + F.lit(1)))).first()
    popular = catalogue.orderBy(*most_sold).limit((longest or 0) + n)
    popular = popular.select("product_id", F.row_number().over(Window.orderBy(*most_sold)).alias("place"))
    liked = users.select("user_id", places).join(popular, "place")

    offered = shared.select("user_id", "product_id").union(liked.select("user_id", "product_id"))
    offered = offered.withColumns({"own": F.lit(0.0), "bought": F.lit(False)})
    candidates = own.unionByName(offered).groupBy("user_id", "product_id").agg(
        F.sum("own").alias("own"), F.max("bought").alias("bought")
    )
    shares = sold.select("product_id", "category_id", share)
    products = catalogue.select("product_id", popularity.alias("popularity")).join(shares, "product_id", "left")
    looked_up = (
        candidates.join(products.hint("shuffle_hash"), "product_id")
        .join(categories.drop("owned"), ["user_id", "category_id"], "left")
        .groupBy("user_id", "product_id", "own", "popularity", "bought")
        .agg(F.coalesce(F.sum(F.col("interest") * F.col("share")), F.lit(0.0)).alias("alike"))
        .select("user_id", "product_id", (F.col("own") + F.col("alike") + F.col("popularity")).alias("score"), "bought")
    )
    # A product that the user has seen has its higher score from there, and is left out if bought.
    tasks = 1 + (asked or 0) // SCORES_PER_TASK
    scores = alike.union(looked_up).repartition(tasks, "user_id").groupBy("user_id", "product_id").agg(
        F.max("score").alias("score"), F.max("bought").alias("bought")
    )
    best_of_user = top_k_per_group(scores.where(~F.col("bought")), "user_id", "score", "product_id", n)
    return best_of_user.select("user_id", "rank", "product_id")


def category_demand_forecast(ev: DataFrame, cutoff: dt.datetime, weeks: int = 3) -> DataFrame:
    """Purchases expected of every category on each of the seven days from ``cutoff`` on.

    Demand is a category's daily average over the last whole weeks, times how busy that weekday
    is in the whole shop. Single days of single categories are mostly chance, so the pattern of
    the week is learned from all categories together. Only events before ``cutoff`` are used.
    """
    start = cutoff.date()
    past = of_type(ev, PURCHASE).where(F.col("event_time") < _at(cutoff))
    daily = past.groupBy("category_code", F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("purchases"))
    first = past.agg(F.min(F.to_date("event_time"))).scalar()
    whole_weeks = F.greatest(F.lit(1), F.least(F.lit(weeks), F.call_function("div", F.date_diff(F.lit(start), first), F.lit(7))))
    age = F.date_diff(F.lit(start), "day")
    recent = F.when((age >= 1) & (age <= F.lit(7) * whole_weeks), F.col("purchases")).otherwise(F.lit(0))
    rates = daily.groupBy("category_code").agg((F.sum(recent) / (F.lit(7) * F.first(whole_weeks))).alias("a_day"))

    # Seven rows: the share of purchases on each weekday, one purchase added to each.
    week = ev.sparkSession.range(7).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("event_date"))
    by_weekday = daily.groupBy(F.weekday("day").alias("weekday")).agg(F.sum(recent).alias("sold"))
    shares = week.withColumn("weekday", F.weekday("event_date")).join(by_weekday, "weekday", "left")
    sold = F.coalesce("sold", F.lit(0)) + F.lit(1)
    shares = shares.select("event_date", (F.lit(7) * sold / F.sum(sold).over(Window.partitionBy())).alias("busy"))
    days = F.broadcast(shares.agg(F.collect_list(F.struct("event_date", "busy")).alias("days")).withColumn("all", F.lit(1)))
    return rates.withColumn("all", F.lit(1)).join(days, "all").select("category_code", F.inline("days"), "a_day").select(
        "category_code", "event_date", (F.col("a_day") * F.col("busy")).alias("expected_purchases")
    )
