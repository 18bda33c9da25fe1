import numpy as np

from shoplens.llm import neighbours as module
from shoplens.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int"


def vectors(count=1500):
    """Made-up vectors around some centres, with a large group of equal ones."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16))
    found = (centres[rng.integers(0, 12, count)] + 0.4 * rng.normal(size=(count, 16))).astype(np.float32)
    found[rng.random(count) < 0.3] = found[0]
    return found


def exact(table, query, count):
    scores = [(-float(np.float64(v) @ np.float64(table[query])), i) for i, v in table.items() if i != query]
    return sorted(scores)[:count]


def test_finds_most_true_neighbours_and_all_equal_ones(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_VECTORS", 100)
    table = dict(enumerate(vectors()))
    rows = [(i, v.tolist(), 0) for i, v in table.items()]
    odd = [(9001, None, 0), (9002, [0.0] * 16, 0), (9003, [float("nan")] * 16, 0), (9004, [1.0], 0), (9005, [], 0)]
    odd += [(9006, [None] * 16, 0), (9007, [float("inf")] * 16, 0), (None, [1.0] * 16, 0)]
    frame = spark.createDataFrame(rows + odd, SCHEMA)
    found = nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), sample_vectors=900).collect()
    assert len(found) == 75 * 20
    right = 0
    for query in range(0, 1500, 20):
        own = sorted((row.rank, row.vec_id, row.score) for row in found if row.query_id == query)
        assert [rank for rank, *_ in own] == list(range(1, 21))
        assert [(-s, i) for _, i, s in own] == sorted((-s, i) for _, i, s in own)
        best = exact(table, query, 20)
        right += len({i for _, i in best} & {i for _, i, _ in own})
        if (table[query] == table[0]).all() and best[-1][0] == best[0][0]:
            assert [i for _, i in best] == [i for _, i, _ in own]
    assert right >= 0.9 * 75 * 20


def test_small_and_empty_tables_give_all_there_is(spark):
    frame = spark.createDataFrame([(i, [1.0, float(i)], 0) for i in range(5)], SCHEMA)
    found = nearest_neighbours(frame, frame.where("vec_id = 0")).collect()
    assert [(row.rank, row.vec_id) for row in sorted(found, key=lambda row: row.rank)] == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).collect() == []


def test_every_query_gets_a_full_list(spark):
    """Twenty groups far apart, in which every vector is a query and no group has enough others."""
    rng = np.random.default_rng(3)
    centres = 10 * np.eye(20)
    table = (np.repeat(centres, 12, axis=0) + 0.1 * rng.normal(size=(240, 20))).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(table)], SCHEMA)
    found = nearest_neighbours(frame, frame, sample_vectors=1000, parts=20, recall=0.3).collect()
    assert len(found) == 240 * 20 and len({(row.query_id, row.vec_id) for row in found}) == 240 * 20
    right = sum(row.vec_id // 12 == row.query_id // 12 for row in found)
    assert right >= 0.9 * 240 * 11


def test_repeated_rows_count_once(spark):
    rows = [(i, [1.0, float(i)], 0) for i in range(30)]
    frame = spark.createDataFrame(rows * 3 + [(29, [1.0, -5.0], 0)], SCHEMA)
    found = sorted((row.rank, row.vec_id, row.score) for row in nearest_neighbours(frame, frame.where("vec_id = 1")).collect())
    assert found == [(rank, 30 - rank, 31.0 - rank) for rank in range(1, 21)]
