"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import save


#: A node is busy if it has this part of all ends of links; so there are at most as many.
BUSY_NODES = 2_000


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Each link's upper end with the least neighbour of its lower end: ``high, low``.

    The links of busy nodes stay where they are, and what belongs to these few nodes is sent to
    them, so that no node's links have to meet in one task.
    """
    size = least.agg(F.sum("ends")).first()[0] or 0
    busy = F.col("ends") * BUSY_NODES > size
    few, many = (least.where(which).select("node", "least") for which in (busy, ~busy))
    few = F.broadcast(few)
    at_busy = edges.join(few, edges["low"] == few["node"]).select("high", F.col("least").alias("low"))
    others = edges.join(few, edges["low"] == few["node"], "left_anti")
    return at_busy.union(others.join(many, others["low"] == many["node"]).select("high", F.col("least").alias("low")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 31))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node, component``.

    ``links`` has two columns of node numbers; rows with a null or with one node twice link
    nothing. Each round hangs every node lower, first on the least neighbour of its
    neighbours, then on its own, until only stars are left. Rounds grow with the logarithm of
    the longest chain, and each starts from files in the shared folder.
    """
    links = links.toDF("a", "b").where("a != b")
    edges = save(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before, now = None, _state(edges)
    while now != before:
        ends = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("least"), F.count("*").alias("ends"))
        hung = save(_with_least(edges, save(least, "least")).distinct(), "links")
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        centred = hung.join(least, "high")
        stars = centred.select("high", F.col("least").alias("low")).union(centred.select("low", "least"))
        edges = save(stars.where("high > low").distinct(), "links")
        before, now = now, _state(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
