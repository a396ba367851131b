import numpy as np

from sluice.llm.forest import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _by_comparing_all(rows, least):
    """Links, smallest reachable id and whether it is the vector's own, from all pairs."""
    fine = {i: (np.array(v, float), label) for i, v, label in rows
            if i is not None and v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(fine)
    links = {i: set() for i, _, _ in rows}
    for i in ids:
        for j in ids:
            (a, x), (b, y) = fine[i], fine[j]
            if i != j and x == y and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                links[i].add(j)
    found = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        first = i if i is None else min(seen)
        found[i] = (len(links[i]), first, first == i)
    return found


def _found(spark, rows, **how):
    got = near_vectors(spark.createDataFrame(rows, SCHEMA), **how).collect()
    assert len(got) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got}


def _groups(count, size, spread, seed, label=lambda i: i % 3):
    """Vectors in groups around random centres."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((count, 32))
    rows = []
    for i in range(count * size):
        v = centres[i // size] + spread * rng.standard_normal(32)
        rows.append((i * 7 % (count * size), v.tolist(), label(i // size)))
    return rows


def test_links_equal_comparing_all_pairs(spark):
    rows = _groups(60, 8, 0.2, 1)
    expected = _by_comparing_all(rows, 0.93)
    assert 100 < sum(n > 0 for n, _, _ in expected.values())
    got = _found(spark, rows, leaf_rows=40)
    # Split into leaves of 40, the forest meets all but a few pairs at the threshold, and no others.
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert sum(n for n, _, _ in got.values()) >= 0.995 * sum(n for n, _, _ in expected.values())


def test_one_large_group_is_compared_in_blocks(spark):
    rows = _groups(1, 300, 0.05, 2) + [(1000 + i, v, 0) for i, v, _ in _groups(40, 2, 0.05, 3)]
    assert _found(spark, rows, leaf_rows=50) == _by_comparing_all(rows, 0.93)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], None),
            (5, None, 0), (6, [], 0), (7, [0.0, 0.0], 0), (8, [1.0, None], 0), (9, [1.0, float("nan")], 0),
            (10, [float("inf"), 1.0], 0), (11, [1.0, 0.0, 0.0], 0), (12, [1.0, 0.0], 0),
            (13, [1e30, 0.0], 0), (14, [-1.0, 0.0], 0), (None, [1.0, 0.0], 0)]
    expected = _by_comparing_all(rows, 0.93)
    assert expected[1] == (3, 1, True) and expected[13] == (3, 1, False)
    got = _found(spark, rows)
    assert got.pop(None) == (0, None, True)
    expected.pop(None)
    assert got == expected


def test_repeated_rows_and_other_columns(spark):
    rows = [(1, [1.0, 0.0], 0, "a")] * 3 + [(2, [1.0, 0.0], 0, "b")]
    docs = spark.createDataFrame(rows, SCHEMA + ", node string")
    got = sorted(map(tuple, near_vectors(docs).collect()))
    assert got == [(1, 3, 1, True)] * 3 + [(2, 3, 1, False)]


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
