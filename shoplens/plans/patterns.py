"""Patterns across sessions: products viewed together, and the categories that lead to purchases."""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.filters import of_type
from shoplens.schema import PURCHASE, VIEW
from shoplens.sources.workspace import save


def product_sets_viewed_together(ev: DataFrame, per_thousand: int = 2, least_sessions: int = 10) -> DataFrame:
    """Sets of three or more products that many sessions view, one row per set and product.

    A set counts if at least ``per_thousand`` thousandths of all viewing sessions, and at least
    ``least_sessions``, view all of it. ``confidence`` is how often sessions that view the ``given``
    products also view ``product_id``, and ``lift`` compares that with all sessions. Sets are
    grown by Spark's frequent-pattern mining, once frequent products and pairs are counted: a view
    can belong to a set only if its session holds two frequent partners of the product, so others
    are left out first. This runs at once and is stored, since mining would start anew on every use.
    """
    seen = of_type(ev, VIEW).where(F.col("user_session").isNotNull())
    sessions = seen.agg(F.count_distinct("user_session")).first()[0]
    needed = max(least_sessions, -(-sessions * per_thousand // 1000), 1)
    once = seen.select("user_session", "product_id").distinct()
    single = save(once.groupBy("product_id").agg(F.count(F.lit(1)).alias("viewed")).where(F.col("viewed") >= needed), "viewed-products")
    often = seen.join(F.broadcast(single), "product_id", "left_semi")
    baskets = often.groupBy("user_session").agg(F.collect_set("product_id").alias("items")).where(F.size("items") > 1)
    baskets = save(baskets.select("items"), "viewed-together")

    pair = baskets.select("items", F.explode("items").alias("product_id")).select("product_id", F.explode("items").alias("other"))
    pair = pair.where(F.col("product_id") != F.col("other")).groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("freq"))
    pairs = save(pair.where(F.col("freq") >= needed), "viewed-pairs")
    partners = pairs.groupBy("product_id").agg(F.collect_list("other").alias("others"))
    partners = partners.agg(F.map_from_entries(F.collect_list(F.struct("product_id", "others"))).alias("partners"))
    in_a_set = F.filter("items", lambda item: F.size(F.array_intersect("items", F.try_element_at("partners", item))) > 1)
    baskets = baskets.crossJoin(F.broadcast(partners)).select(in_a_set.alias("items")).where(F.size("items") > 2)
    baskets = save(baskets, "viewed-in-sets")

    # Half a session less than needed, so that rounding can't shift the limit.
    mined = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(baskets.count(), 1))).fit(baskets)
    sets = mined.freqItemsets.where((F.col("freq") >= needed) & (F.size("items") > 2))
    found = save(sets.select(F.array_sort("items").alias("items"), "freq"), "product-sets")
    product = found.select("items", "freq", F.explode("items").alias("product_id"))
    rules = product.select(F.array_remove("items", F.col("product_id")).alias("given"), "product_id", F.col("freq").alias("sessions"))
    two = pairs.where(F.col("product_id") < F.col("other")).select(F.array("product_id", "other"), "freq")
    givens = found.union(two).toDF("given", "given_sessions")
    confidence = F.col("sessions") / F.col("given_sessions")
    return (
        rules.join(givens, "given")
        .join(single, "product_id")
        .select("given", "product_id", "sessions", confidence.alias("confidence"), (confidence / (F.col("viewed") / F.lit(sessions))).alias("lift"))
    )


def category_steps(ev: DataFrame) -> DataFrame:
    """How often sessions go from each category to the next, to a purchase, or away.

    A session's path are the categories it views, up to its first purchase. Columns: the step's
    ``kind`` (``start``, ``next``, ``bought`` or ``left``), ``category_code``, ``next_category``,
    ``steps``, ``probability`` among all steps from that category (or among starts), and
    ``sessions``, the paths in which this is the first step from the category. Repeated rows
    count once. At equal times, categories come in alphabetical order, NULL first.
    """
    # Dealing rows out by session first lets every later step work where the rows are.
    known = ev.where(F.col("user_session").isNotNull() & F.col("event_type").isin(VIEW, PURCHASE))
    once = known.repartition("user_session").dropDuplicates()
    session = Window.partitionBy("user_session")
    bought = F.min(F.when(F.col("event_type") == F.lit(PURCHASE), F.col("event_time"))).over(session)
    views = of_type(once.withColumn("bought", bought), VIEW).where(F.col("bought").isNull() | (F.col("event_time") <= F.col("bought")))
    in_order = session.orderBy("event_time", F.asc_nulls_first("category_code"))
    path = views.select(
        "category_code",
        "bought",
        F.row_number().over(in_order).alias("place"),
        F.row_number().over(Window.partitionBy("user_session", "category_code").orderBy("event_time")).alias("visit"),
        F.lead(F.struct("category_code")).over(in_order).alias("next"),
    )
    kind = F.when(F.col("next").isNotNull(), "next").when(F.col("bought").isNotNull(), "bought").otherwise("left")
    nowhere = F.lit(None).cast("string")
    step = F.struct(
        kind.alias("kind"), "category_code", F.col("next.category_code").alias("next_category"), (F.col("visit") == 1).alias("first")
    )
    start = F.struct(
        F.lit("start").alias("kind"), nowhere.alias("category_code"), F.col("category_code").alias("next_category"), F.lit(False).alias("first")
    )
    steps = path.select(F.inline(F.when(F.col("place") == 1, F.array(step, start)).otherwise(F.array(step))))
    counts = steps.groupBy("kind", "category_code", "next_category").agg(
        F.count(F.lit(1)).alias("steps"), F.count_if("first").alias("sessions")
    )
    alike = Window.partitionBy(F.col("kind") == "start", "category_code")
    return counts.withColumn("probability", F.col("steps") / F.sum("steps").over(alike))


def category_purchase_influence(steps: DataFrame) -> DataFrame:
    """Per category, the share of purchases lost if sessions ended on reaching it.

    ``steps`` comes from ``category_steps``. It has at most one row for each pair of categories,
    and comes to the driver, where one matrix of that size is solved: a walk is followed through
    all categories at once. NULL if no session buys.
    """
    rows = steps.collect()
    names = sorted({row.next_category for row in rows if row.kind == "start"} | {row.category_code for row in rows if row.kind != "start"}, key=lambda name: (name is not None, name))
    place = {name: number for number, name in enumerate(names)}
    start, buys, sessions = np.zeros(len(names)), np.zeros(len(names)), np.zeros(len(names), np.int64)
    moves = np.zeros((len(names), len(names)))
    for row in rows:
        if row.kind == "start":
            start[place[row.next_category]] = row.probability
            continue
        sessions[place[row.category_code]] += row.sessions
        if row.kind == "next":
            moves[place[row.category_code], place[row.next_category]] = row.probability
        elif row.kind == "bought":
            buys[place[row.category_code]] = row.probability
    # Expected visits to each category (across) on walks that begin in each (down).
    visits = np.linalg.inv(np.eye(len(names)) - moves)
    chance = visits @ buys
    reached = start @ visits / np.diag(visits)
    bought = float(start @ chance)
    effects = reached * chance / bought if bought else [None] * len(names)
    found = [(name, int(n), None if effect is None else float(effect)) for name, n, effect in zip(names, sessions, effects, strict=True)]
    return steps.sparkSession.createDataFrame(found, "category_code string, sessions long, removal_effect double")
