import random

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import quality


def make_rows(n, seed):
    """Invented prose (label 1) and invented junk (label 0)."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(80)]
        kind = i % 8
        if kind == 0:
            words = [x.upper() + "!!" for x in words]
        elif kind == 1:
            words = [x for x in words[:10] for _ in range(8)]
        rows.append((i, " ".join(words), int(kind > 1)))
    return rows


def test_held_out_accuracy(spark):
    rows = spark.createDataFrame(make_rows(800, 1), "doc_id long, text string, quality int")
    model = quality.fit(rows, rows.select("doc_id", "quality"), fit_rows=500)
    other = spark.createDataFrame(make_rows(400, 2), "doc_id long, text string, quality int")
    found = quality.score(other, model).collect()
    right = [r.predicted == r._row.quality for r in found]
    assert len(right) == 400 and np.mean(right) > 0.97
    assert all((r.score >= 0.7) == (r.predicted == 1) and 0 <= r.score <= 1 for r in found)


def test_features_do_not_depend_on_neighbours():
    texts = ["Two words", None, "", "a a a", "É $$ 12", " \n"]
    together = quality.features(pa.array(texts))
    for text, row in zip(texts, together):
        assert np.allclose(quality.features(pa.array([text], pa.string()))[0], row)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(None, None, 1.0), (1, "", 2.0), (1, "x" * 300_000, 3.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)],
                                   "doc_id long, quality int")
    rows = quality.score(docs, quality.fit(docs, labels)).collect()
    assert sorted(r._row.score for r in rows) == [1.0, 2.0, 3.0]
    assert {r.predicted for r in rows} == {1}
    assert quality.score(docs.limit(0), quality.fit(docs, labels)).count() == 0


def test_every_labelled_document_counts(spark):
    rows = make_rows(2000, 3)
    rare = [(5000 + i, "word " * 40 + "%% " * 40, 0) for i in range(3)]
    docs = spark.createDataFrame(rows + rare, "doc_id long, text string, quality int")
    model = quality.fit(docs, docs.select("doc_id", "quality"))
    x = quality.features(pa.array([r[1] for r in rows + rare]))
    good = np.array([r[2] for r in rows + rare], bool)
    assert np.allclose(model.mean, x.mean(axis=0))
    strength = np.sort((x - model.mean) @ model.weight)
    assert model.cut == pytest.approx(strength[(~good).sum() - 1:][:2].mean())


def test_slope_is_that_of_all_pairs():
    rng = np.random.default_rng(1)
    x, weight = rng.normal(size=(300, 4)), np.array([1.0, -2.0, 0.5, 0.0])
    good = rng.random(300) < 0.6
    loss, slope, _ = quality._preferences(quality._pair_sums(x, good, np.zeros(4), weight), np.eye(4), weight)
    pairs = (x[good][:, None] - x[~good][None, :]).reshape(-1, 4)
    wrong = 1 / (1 + np.exp(pairs @ weight))
    assert loss == pytest.approx(np.logaddexp(0, -pairs @ weight).mean() + 5e-4 * weight @ weight, rel=0.01)
    assert np.allclose(slope, -(pairs * wrong[:, None]).mean(axis=0) + 1e-3 * weight, atol=0.005)
