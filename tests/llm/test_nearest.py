import numpy as np

from sluice.llm import nearest as nn


def exact(ids, x, own, k):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    score = unit @ unit[ids.index(own)]
    order = sorted((-round(s, 12), i) for s, i in zip(score, ids) if i != own)
    return [i for _, i in order[:k]]


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(1)
    left, right = rng.random(9), rng.random(7)
    order = list(nn.visit(left, right))
    total = [left[c // 7] + right[c % 7] for c in order]
    assert sorted(order) == list(range(63)) and total == sorted(total)


def test_recall_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(nn, "SHARD_ROWS", 300)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    x = centres[rng.integers(0, 20, 2000)] + rng.normal(size=(2000, 16)) * 0.4
    x[500:900] = x[500]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16),
           (5200, [1.0]), (None, rows[0][1]), rows[7], (5250, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nn.nearest(vectors, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        a, b = x[r.query_id], x[r.vec_id]
        assert np.isclose(r.score, a @ b / np.linalg.norm(a) / np.linalg.norm(b), atol=1e-12)
    assert set(found) == set(range(0, 2000, 50))
    ids = list(range(2000))
    right = sum(len(set(found[q]) & set(exact(ids, x, q, 5))) for q in found)
    assert all(len(v) == 5 for v in found.values()) and right >= 0.9 * 5 * len(found)
    assert found[550] == [500, 501, 502, 503, 504] and found[500] == [501, 502, 503, 504, 505]


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in nn.nearest(rows, "vec_id = 0").collect()] == [1]
    assert nn.nearest(rows.limit(0), "vec_id = 0").count() == 0
