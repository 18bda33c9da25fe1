import random

import numpy as np
import pytest

from shoplens.llm.toxicity import ToxicityModel, drop_toxic, learn_toxicity, score_toxicity


def best_segment(scores):
    sums = np.concatenate([[0], np.cumsum(scores)])
    return max(sums[b] - sums[a] for a in range(len(sums)) for b in range(a, len(sums)))


def test_segments_are_maximal_and_the_best_is_found():
    rng = random.Random(3)
    model = ToxicityModel(np.array([1, 2, 3], np.uint64), np.array([4.0, -2.0, 1.5]), gap=-0.5)
    values = {0: -0.5, 1: 4.0, 2: -2.0, 3: 1.5}
    for _ in range(300):
        words = np.array([rng.randrange(4) for _ in range(rng.randrange(1, 40))], np.uint64)
        scores = [values[int(word)] for word in words]
        found = model.segments(words)
        assert max((score for *_, score in found), default=0) == pytest.approx(best_segment(scores))
        for first, last, score in found:
            assert score == pytest.approx(sum(scores[first : last + 1])) and scores[first] > 0
        assert all(a[1] < b[0] for a, b in zip(found, found[1:], strict=False))


def all_segments(scores, start=0):
    """The definition: the best stretch, then those to its left and right in the same way."""
    sums = np.concatenate([[0], np.cumsum(scores)])
    pairs = [(sums[b] - sums[a], a, b) for a in range(len(scores)) for b in range(a + 1, len(sums))]
    score, a, b = max(pairs, default=(0, 0, 0))
    if score <= 0:
        return []
    return [*all_segments(scores[:a], start), (start + a, start + b - 1, score), *all_segments(scores[b:], start + b)]


def test_every_segment_is_found():
    rng = np.random.default_rng(8)
    values = rng.normal(-0.3, 2, 400)
    model = ToxicityModel(np.arange(400, dtype=np.uint64), values, gap=-0.7)
    for _ in range(200):
        words = rng.integers(0, 500, rng.integers(1, 45)).astype(np.uint64)
        scores = [values[word] if word < 400 else -0.7 for word in words.tolist()]
        found, expected = model.segments(words), all_segments(scores)
        assert [segment[:2] for segment in found] == [segment[:2] for segment in expected]
        assert [segment[2] for segment in found] == pytest.approx([segment[2] for segment in expected])


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents; the toxic ones hold a few of ten invented insults."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(600):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([5, 40, 300]))]
        if toxic := i % 6 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), f"Insult{rng.randrange(10)},")
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs += [(None, None), (700, ""), (700, "")]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [*labels, (None, 1), (3, None)], "doc_id long, toxic int"
    )


def test_held_out_documents_are_told_apart(labelled):
    docs, labels = labelled
    model = learn_toxicity(docs, labels.where("doc_id < 400"))
    found = {row.doc_id: row for row in score_toxicity(docs, model).where("doc_id BETWEEN 400 AND 599").collect()}
    right = sum((row.score >= 0.7) == (i % 6 == 0) for i, row in found.items())
    assert right >= 0.97 * len(found) == 0.97 * 200
    assert all(row.passages for i, row in found.items() if i % 6 == 0 and row.score > 0.99)
    kept = drop_toxic(docs.selectExpr("*", "1 AS score"), model)
    assert kept.columns == ["doc_id", "text", "score"] and 495 <= kept.count() <= 515


@pytest.mark.parametrize(("toxic_share", "harmless_insults"), [(0.5, 0), (0.7, 0), (0.15, 0.25)])
def test_any_share_of_toxic_labels_and_insults_in_harmless_texts(spark, toxic_share, harmless_insults):
    """Made-up documents; ten invented insults stand in toxic ones, and in some of the others."""
    rng = random.Random(6)
    docs, toxic = [], {}
    for i in range(1500):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([20, 40, 100]))]
        toxic[i] = rng.random() < toxic_share
        for _ in range(5 if toxic[i] else rng.random() < harmless_insults):
            words.insert(rng.randrange(len(words)), f"insult{rng.randrange(10)}")
        docs.append((i, " ".join(words)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(1000)], "doc_id long, toxic int")
    found = score_toxicity(docs, learn_toxicity(docs, labels)).where("doc_id >= 1000").collect()
    assert len(found) == 500 and sum((row.score >= 0.7) == toxic[row.doc_id] for row in found) >= 0.95 * 500


def test_odd_rows_and_missing_labels_have_a_result(labelled):
    docs, labels = labelled
    model = learn_toxicity(docs, labels)
    odd = score_toxicity(docs.where("doc_id IS NULL OR doc_id = 700"), model).collect()
    assert len(odd) == 3 and all(0 <= row.score < 0.7 and row.passages == [] for row in odd)
    for known in (labels.where("toxic = 0"), labels.limit(0)):
        assert score_toxicity(docs, learn_toxicity(docs, known)).agg({"score": "max"}).first()[0] == 0
    assert score_toxicity(docs.limit(0), model).collect() == []
