import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sluice.llm import language_model as lm


def make_texts(n, seed):
    """Texts of two invented languages, each with its own words."""
    rng = random.Random(seed)
    return [" ".join(f"{'ab'[i % 2]}{int(rng.paretovariate(0.7)) % 3000}x" for _ in range(60))
            for i in range(n)]


@pytest.fixture(scope="module")
def scored(spark):
    texts = make_texts(300, 1) + [None, "", "Never seen", " A1X \n b1x", make_texts(1, 1)[0]]
    docs = spark.createDataFrame([(i, t, i % 5 != 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, train boolean")
    lm_common, lm.COMMON_WORDS = lm.COMMON_WORDS, 1000
    try:
        model = lm.fit(docs)
        rows = lm.score(docs, model).collect()
    finally:
        lm.COMMON_WORDS = lm_common
    return texts, model, rows


def test_counts_and_base_score_equal_brute_force(scored):
    texts, model, rows = scored
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["<end>"] for t in texts]
    count = Counter(x for i, t in enumerate(split) if i % 5 != 1 for x in t)
    total = sum(count.values())
    assert (model.tokens, model.distinct) == (total, len(count))
    assert len(rows) == len(texts)
    for r in rows:
        words = split[r._row.doc_id]
        base = sum(math.log10((count[x] + 0.5) / (total + 0.5 * (len(count) + 1))) for x in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(count[x] > 0 for x in words))
        assert r.base_score == pytest.approx(base)


def test_context_helps_on_held_out_texts(scored):
    _, _, rows = scored
    held = [r for r in rows if not r._row.train and r.n_tokens > 10]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score < 0 for r in rows)


def test_chances_sum_to_one(scored):
    _, model, _ = scored
    assert np.allclose((10.0 ** model.table()).sum(axis=1), 1)
    shared = model.counts.where("n > 0").toPandas()
    own = set(model.common[model.common_class >= 0])
    for ending, words in shared[~shared.word.isin(own)].groupby("ending"):
        size = model.class_size[ending]
        assert (words.n.sum() + model.unseen) / (size + model.unseen) == pytest.approx(1)


def test_own_words_grow_with_the_corpus_and_older_tokens_count(spark):
    # Made-up texts: the third word repeats the first, whatever stands between.
    rng = random.Random(3)
    texts = [f"{x} and {x}" for x in (f"w{rng.randrange(1200)}q" for _ in range(24000))]
    docs = spark.createDataFrame([(t, i % 5 != 1) for i, t in enumerate(texts)],
                                 "text string, train boolean")
    model = lm.fit(docs)
    assert (model.common_class >= 0).sum() > 1150
    held = lm.score(docs.where("not train"), model).agg({"score": "avg", "base_score": "avg"}).first()
    assert held[0] > held[1] + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, train boolean")
    assert lm.score(docs, lm.fit(docs)).count() == 0
