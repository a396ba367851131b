import numpy as np
import pytest

from sluice.llm import mixing


def test_balance_keeps_both_totals():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 50, 999):
        size = rng.integers(0, 2000, n).astype(float).tolist()
        chance = rng.random(n).tolist()
        moved = mixing.balance(size, chance, False, rng)
        assert sum(0 < x < 1 for x in moved) <= 2
        assert sum(moved) == pytest.approx(sum(chance))
        assert np.dot(size, moved) == pytest.approx(np.dot(size, chance))
        assert set(mixing.balance(size, moved, True, rng)) <= {0.0, 1.0}


def by_hand(sizes, weights, total, most):
    """Share by weight, cap, and share the excess again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = {}, total * sum(sizes.values())
    while True:
        free = [s for s in order if s not in target]
        level = left / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    made = [(i, "x " * int(rng.pareto(1.2) * 20 + 1), "a" if i % 3 else f"s{i % 12}")
            for i in range(4000)]
    return made + [(5000 + i, "one two", None) for i in range(30)] + [(None, None, "s3"), (7, "", "e")]


def test_words_come_near_targets(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 100)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for _, _, s in rows}
    want = by_hand(sizes, (5, 2, 1), 1.5, 2.0)
    for s in sizes:
        own = [r for r in found if r._row.source == s]
        assert all(r.target == pytest.approx(want[s]) for r in own)
        assert {r.source_size for r in own} == {sizes[s]}
        taken = sum(r.size * r.copies for r in own)
        assert abs(taken - want[s]) <= max(r.size for r in own)
        assert all(0 <= r.copies <= 2 for r in own)
    again = mixing.mix(docs.repartition(7)).collect()
    key = lambda r: (r._row.doc_id or -1, r.copies)
    assert sorted(map(key, found)) == sorted(map(key, again))


def test_texts_are_not_carried_unless_kept(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    slim = mixing.mix(docs, keep=["doc_id"])
    assert slim.schema["_row"].dataType.names == ["doc_id"]
    key = lambda r: (r._row.doc_id or -1, r.size, r.source_size, r.target, r.copies)
    assert sorted(map(key, slim.collect())) == sorted(map(key, mixing.mix(docs).collect()))


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
