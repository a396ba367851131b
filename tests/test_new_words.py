import re
from collections import Counter, defaultdict

import pytest

from sluice.operators import new_words as operator
from sluice.operators.new_words import new_words
from sluice.operators.text import segment_texts
from sluice.plans import text as text_plans


def _counted(texts, dictionary, min_cohesion=30):
    """New words by counting every string of every run."""
    uses, before, after, length = Counter(), defaultdict(set), defaultdict(set), 0
    for n, run in enumerate(run for text in set(texts) for run in re.findall("[\u4e00-\u9fff]+", text)):
        length += len(run)
        for i in range(len(run)):
            for k in range(i + 1, min(i + 4, len(run)) + 1):
                uses[run[i:k]] += 1
                before[run[i:k]].add(run[i - 1] if i else n)
                after[run[i:k]].add(run[k] if k < len(run) else n)
    found = {}
    for s, c in uses.items():
        if len(s) > 1 and s not in dictionary and c >= 5 and len(before[s]) >= 3 and len(after[s]) >= 3:
            cohesion = min(c * length / (uses[s[:i]] * uses[s[i:]]) for i in range(1, len(s)))
            if cohesion >= min_cohesion:
                found[s] = (c, len(before[s]), len(after[s]), pytest.approx(cohesion))
    return found


def _found(rows):
    return {r.word: tuple(r)[1:] for r in rows.select("word", "uses", "left_kinds", "right_kinds", "cohesion").collect()}


def test_small_texts(spark):
    # Made-up texts around two words, one of them known; the last text repeats.
    texts = [f"{a}区块链{b} {a}今天{b}" for a, b in ["我你", "他们", "的是", "在有", "和不", "这那", "和不"]] + ["", "区块链"]
    frame = spark.createDataFrame([(t,) for t in texts], "raw string")
    known = spark.createDataFrame([("今天",)], "word string")
    got = _found(new_words(frame, known, min_cohesion=2))
    assert got == _counted(texts, {"今天"}, 2) and set(got) == {"区块链"}
    assert new_words(frame.limit(0), known).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corpus_and_extended_dictionary(spark, data_root, tmp_path, scale):
    sf_dir, out = f"{data_root}/{scale}", str(tmp_path / "out")
    texts = [r.raw for r in text_plans.segment_json(spark, sf_dir).where("valid").collect()]
    known = {r.word for r in text_plans.dictionary_load(spark, sf_dir).collect()}
    got = _found(text_plans.new_words_job(spark, sf_dir, out))
    assert got == _counted(texts, known)
    extended = spark.read.parquet(f"{out}/dictionary")
    assert {r.word for r in extended.collect()} == known | set(got)
    for word in list(got)[:1]:
        one = spark.createDataFrame([(1, word)], "req_id long, raw string")
        assert "".join(segment_texts(one, extended).first().words) == word


def test_texts_are_read_once(spark, tmp_path):
    texts = spark.createDataFrame([("\u4e00\u4e01",), ("\u4e02",)], "raw string")
    dictionary = spark.createDataFrame([], "word string, freq long, tag string")

    def noted(batches):
        for batch in batches:
            with open(f"{tmp_path}/read", "a") as f:
                f.write("x" * len(batch))
            yield batch

    assert new_words(texts.mapInPandas(noted, "raw string"), dictionary).count() == 0
    assert (tmp_path / "read").read_text() == "xx"


def test_rare_strings_are_counted_without_their_neighbours(spark, monkeypatch):
    # Made-up text: one pair of characters among changing ones.
    texts = [f"{chr(0x5000 + i)}\u4e00\u4e01{chr(0x6000 + i)}" for i in range(9)]
    plans = {}

    def noted(df, name):
        plans[name] = df
        return df.localCheckpoint()

    monkeypatch.setattr("sluice.operators.new_words.written", noted)
    found = new_words(spark.createDataFrame([(t,) for t in texts], "raw string"),
                      spark.createDataFrame([], "word string"), min_cohesion=2)
    assert _found(found) == _counted(texts, set(), 2) and len(_found(found)) == 1
    assert plans["strings"].columns == ["s", "uses"]


def test_tasks_grow_in_number_with_the_text(spark, monkeypatch):
    texts = [f"\u4e00\u4e01{chr(0x5000 + i)}" for i in range(40)]
    rows, tasks = spark.createDataFrame([(t,) for t in texts], "raw string"), []
    strings = operator._strings
    monkeypatch.setattr(operator, "_strings", lambda runs, longest: tasks.append(runs.rdd.getNumPartitions())
                        or strings(runs, longest))
    monkeypatch.setattr(operator, "TASK_CHARACTERS", 5)
    assert _found(new_words(rows, spark.createDataFrame([], "word string"), min_cohesion=1)) == _counted(texts, set(), 1)
    assert tasks == [25, 25]
