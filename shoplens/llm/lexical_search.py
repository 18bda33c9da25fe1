"""Ranked lexical search: the documents that fit each of many queries best.

A document scores for every query term it holds: the rarer the term, the more often it stands
in the text and the shorter the text, the more. All queries are answered in one pass. Queries
share many terms, so the plan first looks for sets of terms that several queries have in
common. Within a block of documents the scores of such a set are added up once, sets build on
smaller sets, and each query adds up the few sets and single terms that make it up.

Every task keeps only the best documents of each query that it has seen, so what is shuffled
depends on the number of queries and tasks and not on the number of documents that match.

Defined cases: null and blank texts hold no term; documents without an id count for the rarity
of terms but are never listed; repeated rows are listed each; equal query rows count once, and
different texts under one query id are read as one query. Queries without terms find nothing.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.terms import terms
from shoplens.operators.ranking import top_k_per_group

#: Queries answered in one pass over the documents.
QUERIES_AT_ONCE = 1000
#: Documents whose scores a task holds at a time.
BLOCK_DOCUMENTS = 256


class QueryPlan:
    """How the scores of queries are put together from those of terms and shared sets."""

    def __init__(self, queries: list[list[bytes]]) -> None:
        self.rows: dict[bytes, int] = {}
        copies: dict[tuple[int, int], int] = {}
        wanted: list[set[int]] = []
        for query in queries:
            # The second, third ... copy of a term is a member of its own.
            members = set()
            for term, count in Counter(query).items():
                row = self.rows.setdefault(term, len(self.rows))
                members |= {copies.setdefault((row, copy), len(copies)) for copy in range(count)}
            wanted.append(members)
        row_of = [row for row, _ in copies]
        self.steps: list[tuple[np.ndarray, np.ndarray]] = []
        levels: dict[int, int] = {}
        shared = defaultdict(list)
        for member, (left, right) in enumerate(_share(wanted, len(row_of)), start=len(row_of)):
            row_of.append(len(self.rows) + member - len(copies))
            levels[member] = 1 + max(levels.get(left, 0), levels.get(right, 0))
            shared[levels[member]].append((row_of[left], row_of[right], row_of[member]))
        for level in sorted(shared):
            self.steps.append(np.array(shared[level], np.int64).T)
        self.height = len(self.rows) + len(levels)
        #: Queries with terms, where each begins in ``parts``, and the rows that it adds up.
        self.filled = np.array([number for number, members in enumerate(wanted) if members], np.int64)
        self.parts = np.array([row_of[member] for members in wanted for member in sorted(members)], np.int64)
        self.starts = np.cumsum([0, *(len(wanted[number]) for number in self.filled[:-1])])

    def score(self, by_term: np.ndarray) -> np.ndarray:
        """Scores of ``filled`` queries (down) for documents (across), from those of terms."""
        rows = np.zeros((self.height, by_term.shape[1]), np.int64)
        rows[: len(by_term)] = by_term
        for left, right, both in self.steps:
            rows[both] = rows[left] + rows[right]
        return np.add.reduceat(rows[self.parts], self.starts, axis=0)


def _share(wanted: list[set[int]], first: int) -> Iterable[tuple[int, int]]:
    """Replace, again and again, the two members that most sets have in common by one new member.

    New members are numbered from ``first``, in the order in which their two parts are returned.
    """
    where: dict[int, set[int]] = defaultdict(set)
    for number, members in enumerate(wanted):
        for member in members:
            where[member].add(number)
    often = {member for member, numbers in where.items() if len(numbers) > 1}
    pairs = Counter(pair for members in wanted for pair in combinations(sorted(members & often), 2))
    queue = [(-count, pair) for pair, count in pairs.items() if count > 1]
    heapq.heapify(queue)
    made = []
    while queue:
        count, pair = heapq.heappop(queue)
        left, right = pair
        both = where[left] & where[right]
        if len(both) < -count:
            if len(both) > 1:
                heapq.heappush(queue, (-len(both), pair))
            continue
        new = first + len(made)
        made.append(pair)
        beside: Counter[int] = Counter()
        for number in both:
            wanted[number] -= {left, right}
            beside.update(wanted[number])
            wanted[number].add(new)
        where[left] -= both
        where[right] -= both
        where[new] = both
        for member, count in beside.items():
            if count > 1:
                heapq.heappush(queue, (-count, (member, new)))
    return made


def _blocks(batches: Iterator[pa.RecordBatch], rows: dict[bytes, int]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids and lengths of a block of documents, and how often each (down) holds each term (across)."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
            block = batch.slice(start, BLOCK_DOCUMENTS)
            counts = np.zeros((block.num_rows, len(rows) + 1), np.int64)
            lengths = np.zeros(block.num_rows, np.int64)
            for place, text in enumerate(block.column("text")):
                words = terms(text.as_py())
                lengths[place] = len(words)
                found = np.fromiter(map(rows.get, words, repeat(len(rows))), np.int64, len(words))
                counts[place] = np.bincount(found, minlength=len(rows) + 1)
            yield block.column("doc_id").to_pylist(), lengths, counts[:, :-1]


def corpus_counts(docs: DataFrame, rows: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each of ``rows``."""
    size = len(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for _, lengths, counts in _blocks(batches, rows):
            totals[:size] += (counts > 0).sum(axis=0)
            totals[size:] += (lengths > 0).sum(), lengths.sum()
        yield pa.RecordBatch.from_pydict({"place": np.arange(size + 2), "n": totals})

    totals = np.zeros(size + 2, np.int64)
    for row in docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        totals[row.place] = row.n
    return int(totals[size]), int(totals[size + 1]), totals[:size]


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of how rare each term is."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


class _Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, n: int) -> None:
        self.n = n
        self.floor = np.ones(queries, np.int64)
        self.found = np.empty((3, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        query, place = np.nonzero(scores >= self.floor[:, None])
        if len(query) == 0:
            return
        found = np.concatenate([self.found, [query, scores[query, place], ids[place]]], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - first
        self.found = found[:, rank < self.n]
        last = found[:, rank == self.n - 1]
        self.floor[last[0]] = last[1]


def _search(docs: DataFrame, queries: list[list[bytes]], n: int) -> DataFrame:
    plan = QueryPlan(queries)
    documents, total, holding = corpus_counts(docs, plan.rows)
    weights = term_weights(documents, holding)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(plan.filled), n)
        for ids, lengths, counts in _blocks(batches, plan.rows):
            listed = np.array([number is not None for number in ids]) & (counts.any(axis=1))
            if not listed.any():
                continue
            # 100 for a text of average length, 25 for the shortest.
            length = np.array([25 + 75 * size * documents // total for size in lengths[listed].tolist()], np.int64)
            often = counts[listed]
            by_term = weights * (1_000_000_000 * often // (1000 * often + 8 * length[:, None]))
            numbers = np.array([number for number, take in zip(ids, listed, strict=True) if take], np.int64)
            best.add(plan.score(by_term.T), numbers)
        query, score, doc_id = best.found
        yield pa.RecordBatch.from_pydict({"query": plan.filled[query], "doc_id": doc_id, "score": score})

    if not len(plan.filled):
        return docs.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    return docs.mapInArrow(find, "query long, doc_id long, score long")


def search(
    docs: DataFrame,
    queries: DataFrame,
    n: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``n`` best documents of each query: its id, ``rank`` from 1, ``doc_id`` and ``score``.

    Scores are whole numbers above 0; of equal ones, the smaller id comes first. Queries come to
    the driver in blocks of ``QUERIES_AT_ONCE``, and each block reads the documents twice: for
    the rarity of its terms, and to score.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).distinct()
    asked = asked.groupBy("id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").cast("binary").alias("text"))
    waiting = asked.orderBy("id").toLocalIterator()
    schema = f"query long, item_id {asked.schema['id'].dataType.simpleString()}"
    spark = docs.sparkSession
    found = [spark.createDataFrame([], f"query long, doc_id long, score long, {schema.split(', ', 1)[1]}")]
    while block := list(islice(waiting, QUERIES_AT_ONCE)):
        ids = spark.createDataFrame([(place, row.id) for place, row in enumerate(block)], schema)
        found.append(_search(texts, [terms(row.text) for row in block], n).join(F.broadcast(ids), "query"))
    best = top_k_per_group(reduce(DataFrame.union, found), "item_id", "score", "doc_id", n)
    return best.select(F.col("item_id").alias(query_id_col), "rank", "doc_id", "score")
