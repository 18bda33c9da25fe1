"""Ranked search against scoring every document for every query, one by one."""

import math
import re
from collections import Counter

from shoplens.llm.lexical_search import QueryPlan, search
from tests.llm.samples import SCHEMA, documents


def words(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda letter: letter.group().lower(), word) for word in found]


def ranking(docs, query, n):
    texts = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    N, L = sum(bool(text) for _, text in texts), sum(text.total() for _, text in texts)
    scores = []
    for doc_id, text in texts:
        score = 0
        for term in words(query):
            df = sum(term in other for _, other in texts)
            m = 25 + 75 * text.total() * N // L
            score += math.floor(1000 * math.log((2 * N + 2) / (2 * df + 1))) * (1000000000 * text[term] // (1000 * text[term] + 8 * m))
        if score > 0:
            scores.append((-score, doc_id))
    return [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:n], start=1)]


def test_equals_scoring_one_by_one(spark):
    rows = documents(seed=3)
    asked = [(i, " ".join((rows[i][1] or "").split()[:25])) for i in range(25)]
    asked += [(90, None), (91, "nothingofthesort"), (92, "w1 w1 W1 w2, w3"), (93, "w1 w1 w2 w3 w3"), (None, "w5")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4).selectExpr("*", "1 AS item_id", "2 AS score")
    queries = spark.createDataFrame(asked + asked[:3], "item_id long, text string")
    found = {}
    for row in search(docs, queries, n=5).orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append(tuple(row)[1:])
    wanted = {i: ranking([row[:2] for row in rows], text, 5) for i, text in asked}
    assert found == {i: best for i, best in wanted.items() if best}


def test_shared_sets_add_up_to_each_query():
    import numpy as np

    queries = [b"a b c d".split(), b"a b c e".split(), b"a b x".split(), [], b"c d a a b".split(), b"z".split()]
    plan = QueryPlan(queries)
    assert plan.steps
    by_term = np.arange(len(plan.rows) * 3).reshape(-1, 3) ** 2
    wanted = [sum(by_term[plan.rows[term]] for term in query) for query in queries if query]
    assert (plan.score(by_term) == wanted).all()
    assert plan.filled.tolist() == [0, 1, 2, 4, 5]


def test_ties_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "cat"), (2, "cat"), (2, "cat"), (1, "dog"), (None, "cat")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "Cat!"), ("r", "")], "item_id string, text string")
    assert [tuple(row)[:3] for row in search(docs, queries).orderBy("rank").collect()] == [("q", 1, 2), ("q", 2, 2), ("q", 3, 3)]
    assert search(docs, queries.limit(0)).collect() == []
    assert search(docs.limit(0), queries).collect() == []
