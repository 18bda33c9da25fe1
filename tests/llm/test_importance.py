"""Importance weights and draws against a plain computation from the definition."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from shoplens.llm.importance import Features, draw, importance_weights
from shoplens.llm.terms import terms
from tests.llm.samples import SCHEMA, documents

TARGET = "target_id long, text string"


def features(text, width):
    folded = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    runs = [" ".join(words[i : i + n]) for n in range(1, width + 1) for i in range(len(words) - n + 1)]
    return len(words), runs


def expected(docs, target, width, buckets):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    found = {doc_id: features(text, width) for doc_id, text in docs}
    s = Counter(bucket(run) for _, runs in found.values() for run in runs)
    t = Counter(bucket(run) for _, text in target for run in features(text, width)[1])
    S, T = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))

    return {i: (n, len(runs), sum(gain(bucket(run)) for run in runs)) for i, (n, runs) in found.items()}


def ranks(weights, percent, min_words):
    scores = {}
    for doc_id, (_, _, weight) in weights.items():
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        scores[doc_id] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    fit = sorted((i for i, found in weights.items() if found[0] >= min_words), key=lambda i: (-scores[i], i))
    return scores, {doc_id: rank for rank, doc_id in enumerate(fit[: percent * len(fit) // 100], start=1)}


@pytest.mark.parametrize("width, buckets", [(1, 10_000), (2, 50), (3, 997)])
def test_equals_the_definition(spark, width, buckets):
    rows = documents(seed=width)
    target = [(1, rows[3][1]), (2, rows[7][1]), (3, None), (4, "unseen words only")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr("*", "'x' AS n_words", "1 AS rank")
    weights = importance_weights(docs, spark.createDataFrame(target, TARGET), width=width, buckets=buckets)
    wanted = expected([row[:2] for row in rows], target, width, buckets)
    drawn = {row.doc_id: row for row in draw(weights, percent=30).collect()}
    assert {i: tuple(row)[1:4] for i, row in drawn.items()} == wanted
    scores, places = ranks(wanted, 30, 20)
    assert {i: row.score for i, row in drawn.items()} == scores
    assert {i: row.rank for i, row in drawn.items() if row.rank} == places and places


def test_frequent_features_change_no_bucket():
    words = terms("The cat and the dog and the cat, été 12".encode())
    plain = Features([], 3, 1000).of(words)
    assert (Features([b"the", b"the cat", b"and the"], 3, 1000).of(words) == plain).all()


def test_repeated_ids_ties_and_empty_tables(spark):
    rows = [(7, "same words here"), (7, "same words here"), (8, "same words here"), (None, "same words"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([], TARGET)
    found = draw(importance_weights(docs, target), percent=100, min_words=1).collect()
    assert len(found) == 5
    assert sorted(row.rank for row in found if row.rank) == [1, 2, 3]
    assert {row.doc_id for row in found if row.rank is None} == {None, 9}
    assert draw(importance_weights(docs.limit(0), target)).collect() == []
