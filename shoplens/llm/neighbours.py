"""Nearest neighbours by inner product, searched in learned parts of the vectors.

On a sample, each vector is joined to its nearest neighbours, and the graph is cut into parts
of equal size with few cut edges. A small classifier then learns the part of a vector from
its components. It files every vector under its likeliest part and sends each query to several
likely ones, where the true inner products decide. How many is measured on the sample: as many
as it takes to find the wanted share of its true neighbours, few where vectors form clusters
and most parts where they don't. A query goes on to further parts until those it visits hold
enough vectors for a full list.

Large parts are searched in blocks, so that no number of equal vectors overloads a task.

Defined cases: vectors that are null, zero or empty, hold a null or non-finite component, or
differ in length from the others take no part, and neither do rows without an id. Ties go to
the smaller id. Rows that share an id count as one; if their vectors differ, the nearest counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import softmax

#: Vectors the parts are learned from, at most.
SAMPLE_VECTORS = 8_000
#: Parts the vectors are dealt into.
PARTS = 32
#: Share of the true neighbours that queries are sent to enough parts for.
RECALL = 0.95
#: Vectors and queries that are compared in one task.
BLOCK_VECTORS = 4_096


def _nearest(vectors: np.ndarray, count: int) -> np.ndarray:
    """The rows of the nearest other vectors of each."""
    found = np.empty((len(vectors), count), np.int64)
    for start in range(0, len(vectors), 1000):
        scores = vectors[start : start + 1000] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found[start : start + 1000] = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    return found


def _deal(wishes: np.ndarray, room: int) -> np.ndarray:
    """Give each row the part it wishes for most while there is room, the keenest rows first."""
    parts = np.full(len(wishes), -1)
    left = np.full(wishes.shape[1], room)
    order = np.argsort(-wishes, axis=1, kind="stable")
    ranked = np.take_along_axis(wishes, order[:, :2], axis=1)
    for row in np.argsort(ranked[:, 1] - ranked[:, 0], kind="stable"):
        part = next(part for part in order[row] if left[part])
        parts[row] = part
        left[part] -= 1
    return parts


def balanced_parts(vectors: np.ndarray, parts: int, neighbours: int = 20, rounds: int = 15) -> np.ndarray:
    """A part for each vector: about equally many in each, near neighbours together."""
    near = _nearest(vectors, min(neighbours, len(vectors) - 1))
    room = -(-len(vectors) * 11 // (10 * parts))
    # Begin with the regions around some vectors that lie far apart.
    centres = [0]
    closest = vectors @ vectors[0]
    for _ in range(parts - 1):
        centres.append(int(np.argmin(closest)))
        closest = np.maximum(closest, vectors @ vectors[centres[-1]])
    label = _deal(vectors @ vectors[centres].T, room)
    for _ in range(rounds):
        ties = np.zeros((len(vectors), parts))
        for column in near.T:
            np.add.at(ties, (np.arange(len(vectors)), label[column]), 1.0)
            np.add.at(ties, (column, label), 1.0)
        moved = _deal(ties + 0.5 * np.eye(parts)[label], room)
        if (moved == label).all():
            break
        label = moved
    return label


def _probes_needed(vectors: np.ndarray, weights: np.ndarray, recall: float, neighbours: int = 20) -> int:
    """To how many parts a query must go to meet ``recall`` of its neighbours in the sample."""
    likely = np.argsort(-softmax.probabilities(vectors, weights), axis=1, kind="stable")
    near = _nearest(vectors, min(neighbours, len(vectors) - 1))
    rank_of_part = np.argsort(likely, axis=1)
    rank = np.take_along_axis(rank_of_part, likely[:, 0][near], axis=1)
    return int(np.quantile(rank, recall, method="higher")) + 1


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _router(weights: np.ndarray, probes: int, held: np.ndarray | None = None, wanted: int = 0):
    """A pandas UDF: the ``probes`` likeliest parts of each vector, and as many more as it takes
    until parts that have ``held`` so many vectors hold ``wanted`` together."""

    @F.pandas_udf("array<int>")
    def route(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        chances = softmax.probabilities(np.stack(vectors.to_numpy()), weights)
        likely = np.argsort(-chances, axis=1, kind="stable").astype(np.int32)
        if held is None:
            return pd.Series([*likely[:, :probes]])
        needed = (np.cumsum(held[likely], axis=1) < wanted).sum(axis=1) + 1
        return pd.Series([parts[: max(probes, count)] for parts, count in zip(likely, needed, strict=True)])

    return route


def _search(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> Iterator[pd.DataFrame]:
    """The nearest of ``rows`` for each query, by exact products and smaller ids."""
    ids = rows["vec_id"].to_numpy()
    count *= int(rows["vec_id"].value_counts().iloc[0])  # leaves room for repeated rows
    vectors = np.stack(rows["vector"].to_numpy())
    wanted = np.stack(queries["vector"].to_numpy())
    rough = wanted @ vectors.T
    for query, vector, scores in zip(queries["vec_id"], wanted, rough, strict=True):
        scores[ids == query] = -np.inf
        kept = min(count, len(ids))
        # Products of a matrix may differ in their last bits, so near ties are computed anew.
        least = np.partition(scores, len(ids) - kept)[len(ids) - kept]
        near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) & (scores > -np.inf))
        exact = (vectors[near] * vector).sum(axis=1)
        best = np.lexsort((ids[near], -exact))[:kept]
        yield pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]})


def nearest_neighbours(
    table: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    count: int = 20,
    parts: int = PARTS,
    recall: float = RECALL,
    sample_vectors: int = SAMPLE_VECTORS,
) -> DataFrame:
    """The ``count`` nearest rows found for each query: ``query_id, rank, vec_id, score``.

    ``queries`` has the columns of ``table``; a row with the query's own id is never an answer.
    """

    def read(frame: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        frame = frame.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
        return frame.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))

    table, queries = read(table), read(queries)
    sample = table.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_vectors).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return table.sparkSession.createDataFrame([], schema)
    lengths = [len(row.vector) for row in sample]
    length = max(set(lengths), key=lambda n: (lengths.count(n), n))
    table, queries = (frame.where(F.size("vector") == length) for frame in (table, queries))
    vectors = np.array([row.vector for row in sample if len(row.vector) == length])
    parts = max(1, min(parts, len(vectors) // 50))
    weights, probes = np.zeros((length + 1, 1)), 1
    if parts > 1:
        scale = 1 / vectors.std()
        weights = softmax.fit(vectors * scale, balanced_parts(vectors * scale, parts), parts)
        weights[:-1] *= scale
        probes = _probes_needed(vectors, weights, recall)

    filed = table.withColumn("part", _router(weights, 1)("vector")[0])
    held = np.zeros(weights.shape[1], np.int64)
    for row in filed.groupBy("part").agg(F.count_distinct("vec_id").alias("vectors")).collect():
        held[row.part] = row.vectors
    # One more than is wanted, as a query's own row is no answer.
    sent = queries.withColumn("part", F.explode(_router(weights, probes, held, count + 1)("vector")))

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias(name))

    # One row for each part; as many parts as there are classes.
    sizes = F.broadcast(blocks(filed, "blocks").join(blocks(sent, "teams"), "part"))

    def cells(frame: DataFrame, own: str, other: str, own_count: str, other_count: str) -> DataFrame:
        others = F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)
        frame = frame.join(sizes, "part").withColumn(own, F.pmod(F.xxhash64("vec_id"), own_count))
        return frame.withColumn(other, F.explode(others)).select("part", "block", "team", "vec_id", "vector")

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [] if queries.empty or rows.empty else [*_search(queries, rows, count)]
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    key = ["part", "block", "team"]
    asked = cells(sent, "team", "block", "teams", "blocks").groupBy(*key)
    there = cells(filed, "block", "team", "blocks", "teams").groupBy(*key)
    found = asked.cogroup(there).applyInPandas(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
