import random

import numpy as np
import pytest

from shoplens.llm.mixing import DomainModel, learn_domains, mix, mixing_rates


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up prose and made-up number tables, and rows without text or id."""
    rng = random.Random(6)
    prose = [" ".join(rng.choices("the of and house river walked slowly green".split(), k=60)) for _ in range(150)]
    tables = [" ".join(str(rng.randrange(9999)) for _ in range(60)) for _ in range(150)]
    rows = [*enumerate(prose + tables), (900, None), (901, ""), (None, "a lone text")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS rate")


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(i, "prose" if i < 150 else "table") for i in range(0, 300, 3)] + [(1, None), (None, "table")]
    return learn_domains(docs, spark.createDataFrame(labels, "doc_id long, kind string"), "kind")


def test_rates_meet_the_targets(docs, model):
    for weights in ({"prose": 0.8, "table": 0.2}, {"prose": 1, "table": 3}):
        rows = [row for row in mixing_rates(docs, model, weights).collect() if row.n_tokens]
        taken = [sum(row.rate * row.n_tokens * row.posteriors[k] for row in rows) for k in (0, 1)]
        assert taken[0] / sum(taken) == pytest.approx(weights["prose"] / sum(weights.values()), abs=0.02)
        assert max(taken) > 8_500 and all(0 <= row.rate <= 1 for row in rows)


def test_rates_are_the_least_squares_solution(docs, model):
    """No step within the bounds brings the domains closer to their targets."""
    weights = np.array([0.7, 0.3])
    rows = [row for row in mixing_rates(docs, model, {"prose": 0.7, "table": 0.3}).collect() if row.n_tokens]
    parts = np.array([row.posteriors for row in rows]) * np.array([[row.n_tokens] for row in rows])
    targets = weights * (parts.sum(axis=0) / weights).min()
    rates = np.ones(len(rows))
    for _ in range(3000):  # plain projected gradient over every single rate
        rates = np.clip(rates - parts @ (parts.T @ rates - targets) / (parts**2).sum(), 0, 1)
    best = np.abs(parts.T @ rates - targets).max()
    found = np.abs(parts.T @ np.array([row.rate for row in rows]) - targets).max()
    assert found <= best + 0.001 * targets.sum()


def test_takes_documents_as_often_as_their_rates_say(docs, model):
    mixed = mix(docs, mixing_rates(docs, model, {"prose": 0.8, "table": 0.2}))
    assert mixed.columns == docs.columns
    ids = [row.doc_id for row in mixed.collect()]
    assert {None, 900, 901} <= set(ids) and len(set(ids)) == len(ids)
    prose, tables = sum(i is not None and i < 150 for i in ids), sum(i is not None and 150 <= i < 300 for i in ids)
    assert prose >= 145 and 20 <= tables <= 60
    twice = mix(docs, mixing_rates(docs, model, {"prose": 1, "table": 1}, highest=2.0))
    assert twice.count() > 1.8 * docs.count()


def test_takes_an_empty_table_and_refuses_missing_domains(docs, model, spark):
    assert mixing_rates(docs.limit(0), model, {"prose": 1}).collect() == []
    with pytest.raises(ValueError, match="weight"):
        mixing_rates(docs, model, {"other": 1})
    nothing = learn_domains(docs, spark.createDataFrame([], "doc_id long, kind string"), "kind")
    assert nothing.domains == DomainModel((), None).domains
    rates = mixing_rates(docs, nothing, {"prose": 1}).collect()
    assert len(rates) == docs.count() and {row.rate for row in rates} == {1.0}
    assert mix(docs, mixing_rates(docs, nothing, {"prose": 1})).count() == docs.count()
