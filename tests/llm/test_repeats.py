import hashlib
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.llm.repeats import levels, remove_repeats


def brute_force(texts, window):
    """(words, removed, kept text) of each text, by comparing all windows."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(x[i:i + window]) for x in split for i in range(len(x) - window + 1))
    out = []
    for x in split:
        gone = {j for i in range(len(x) - window + 1) if seen[tuple(x[i:i + window])] > 1
                for j in range(i, i + window)}
        out.append((len(x), len(gone), " ".join(y for j, y in enumerate(x) if j not in gone)))
    return out


def compare(spark, texts, window):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r._row.doc_id: r for r in remove_repeats(docs, window).collect()}
    for i, (n, removed, kept) in enumerate(brute_force(texts, window)):
        assert (found[i].n_words, found[i].n_removed) == (n, removed)
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert found[i].text == (kept if removed else texts[i])


def test_levels_double():
    assert levels(35) == [18, 35]
    assert all(a < b <= 2 * a for a, b in zip(levels(500), levels(500)[1:]))


@pytest.mark.parametrize("window", [5, 35, 70])
def test_shared_passages(spark, window):
    passage = " ".join(f"p{i}" for i in range(window + 20))
    shorter = " ".join(f"s{i}" for i in range(window - 1))
    own = [" ".join(f"w{d}é{i}" for i in range(40)) for d in range(8)]
    texts = [f"{own[d]}\n{passage}\t{own[(d + 3) % 8]} {shorter}" for d in range(8)]
    texts += [None, "", " \n ", "one", own[0], passage, passage, "again " * 200,
              f"{passage.rsplit(' ', 10)[0]} other end", shorter]
    compare(spark, texts, window)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.one_of(st.none(), st.lists(st.sampled_from("ab"), max_size=60)
                                .map(" ".join)), min_size=1, max_size=5))
def test_random_texts(spark, texts):
    compare(spark, texts, 34)


def test_repeated_rows_empty_table_and_extra_columns(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "y"), (None, "a b", None)],
                                 "doc_id long, text string, _key string")
    rows = remove_repeats(docs).collect()
    assert sorted((r._row._key or "", r.n_removed) for r in rows) == [("", 0), ("x", 50), ("y", 50)]
    assert remove_repeats(docs.limit(0)).count() == 0
