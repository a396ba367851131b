import itertools
import json
import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators import text
from sluice.plans import text as text_plans
from sluice.tables import read_table


def _dictionary(spark, words):
    rows = [(i + 1, w, f, None) for i, (w, f) in enumerate(words)]
    return text.load_dictionary(spark.createDataFrame(
        rows, "entry_no long, word string, freq long, tag string"))


def test_most_probable_split(spark):
    dic = _dictionary(spark, [("研究", 50), ("研究生", 10), ("生命", 30), ("命", 2), ("起源", 8),
                              ("决心", 10), ("成功", 10), ("开始", 10)])
    texts = spark.createDataFrame([(1, "研究生命起源"), (2, "决心是成功的开始"), (3, ""),
                                   (4, "你好 GPU3.14，😀\n")], "req_id long, raw string")
    out = {r["req_id"]: r["words"] for r in text.segment_texts(texts, dic).collect()}
    assert out[1] == ["研究", "生命", "起源"]
    assert out[2] == ["决心", "是", "成功", "的", "开始"]
    assert out[3] == []
    assert out[4] == ["你", "好", " ", "GPU3", ".", "14", "，", "😀", "\n"]


def test_ties_go_to_the_longer_first_word(spark):
    # ab and cd at f, abc and d chosen so both splits score the same.
    dic = _dictionary(spark, [("甲乙", 4), ("丙丁", 4), ("甲乙丙", 4), ("丁", 4)])
    texts = spark.createDataFrame([(1, "甲乙丙丁")], "req_id long, raw string")
    assert text.segment_texts(texts, dic).first()["words"] == ["甲乙丙", "丁"]


def test_equal_products_of_different_frequencies_tie():
    run, matches = "甲乙丙丁", [(0, 2, 3), (2, 2, 5), (0, 3, 1), (3, 1, 15)]
    assert text.split_run(run, matches, 24) == ["甲乙丙", "丁"]


@settings(max_examples=300, deadline=None)
@given(st.text("甲乙", min_size=1, max_size=7),
       st.dictionaries(st.text("甲乙", min_size=1, max_size=4), st.sampled_from([1, 2, 3, 4, 6, 12])))
def test_split_equals_trying_all_splits(run, dictionary):
    total = sum(dictionary.values()) or 1
    n = len(run)

    def rank(cuts):
        parts = [run[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
        if any(len(p) > 1 and p not in dictionary for p in parts):
            return (-1,), parts
        chance = math.prod(Fraction(dictionary.get(p, 1), total) for p in parts)
        return (chance, [len(p) for p in parts]), parts

    every = [rank(cuts) for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
    matches = [(a, b - a, dictionary[run[a:b]]) for a in range(n) for b in range(a + 1, n + 1)
               if run[a:b] in dictionary]
    assert text.split_run(run, matches, total) == max(every, key=lambda x: x[0])[1]


def test_dictionary_later_entries_win(spark):
    rows = [(1, " 词 ", 5, "n"), (2, "词", 7, None), (3, "  ", 3, "x"), (4, "零", 0, "m")]
    dic = text.load_dictionary(spark.createDataFrame(
        rows, "entry_no long, word string, freq long, tag string"))
    got = {r["word"]: (r["freq"], r["tag"]) for r in dic.collect()}
    assert got == {"词": (7, None), "零": (0, "m")}


def test_json_bodies(spark):
    # Made-up request bodies, valid and broken.
    bodies = [(1, '{"raw":"a b","x":1}'), (2, "{}"), (3, '{"raw":null}'), (4, '{"raw":12}'),
              (5, '{"raw":[1]}'), (6, "{"), (7, '{"raw":"x"} 1'), (8, ' {"raw":"a","raw":"b"} '),
              (9, '{"raw":"\\u4e2d\\n"}'), (10, "null"), (11, '{"raw":""}')]
    df = spark.createDataFrame(bodies, "req_id long, body string")
    got = {r["req_id"]: (r["valid"], r["raw"]) for r in text.validate_requests(df).collect()}
    assert got[1] == (True, "a b") and got[8] == (True, "b") and got[9] == (True, "中\n")
    assert got[11] == (True, "")
    assert all(not got[i][0] and got[i][1] is None for i in (2, 3, 4, 5, 6, 7, 10))


def test_words_rebuild_every_text(spark, sf01):
    requests = read_table(spark, sf01, "seg_requests")
    dic = text.load_dictionary(read_table(spark, sf01, "word_freqs"))
    out = text.segmentation_results(requests, dic)
    checked = out.join(text.validate_requests(requests).select("req_id", "raw"), "req_id")
    assert out.count() == requests.count()
    assert checked.where("valid AND array_join(words, '') <> raw").count() == 0
    parsed = checked.where("valid").select(
        F.from_json("result", "raw string, words array<string>").alias("j"), "raw", "words")
    assert parsed.where("j.raw <> raw OR j.words <> words").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_word_counts_of_a_corpus(spark, data_root, tmp_path, scale):
    sf_dir, out = f"{data_root}/{scale}", str(tmp_path / "out")
    got = text_plans.corpus_words_job(spark, sf_dir, out).collect()
    segmented = [r.words for r in text_plans.segment_corpus(spark, sf_dir).collect()]
    uses, texts = Counter(w for words in segmented for w in words), Counter(w for x in segmented for w in set(x))
    assert len(got) == len(uses)
    assert {r.word: (r.uses, r.texts) for r in got} == {w: (uses[w], texts[w]) for w in uses}
    # Every line is one JSON object whose words make up its text.
    lines = [json.loads(r.value) for r in spark.read.text(f"{out}/texts").collect()]
    assert len(lines) == len(segmented)
    assert all(set(x) == {"raw", "words"} and "".join(x["words"]) == x["raw"] for x in lines)
    rejected = spark.read.parquet(f"{out}/rejects")
    assert rejected.where("reason IS NULL").count() == 0
    assert rejected.count() + len(lines) == read_table(spark, sf_dir, "seg_requests").count()


def test_keywords_equal_a_plain_count(spark, sf001):
    segmented = {r.req_id: r.words for r in text_plans.segment_corpus(spark, sf001).collect()}
    spread = Counter(w for words in segmented.values() for w in set(words))
    expected = {}
    for req_id, words in segmented.items():
        scores = [(-round(n * math.log(len(segmented) / spread[w]), 6), w, n)
                  for w, n in Counter(words).items() if len(w) > 1]
        expected |= {(req_id, i + 1): (w, n, -score) for i, (score, w, n) in enumerate(sorted(scores)[:20])}
    got = {(r.req_id, r["rank"]): (r.word, r.uses, r.score) for r in text_plans.text_keywords(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][:2] == v[:2] and abs(got[k][2] - v[2]) < 2e-6 for k, v in expected.items())


def test_pieces_that_need_no_split_stay_in_one_row(spark):
    texts = spark.createDataFrame([(1, "a, \u4e00\u4e01! b2\u4e02"), (2, ""), (3, "x y"), (4, None)],
                                  "req_id long, raw string")
    dictionary = spark.createDataFrame([("\u4e00\u4e01", 5, None)], "word string, freq long, tag string")
    found = text.segment_texts(texts, dictionary)
    assert {r.req_id: r.words for r in found.collect()} == {
        1: ["a", ",", " ", "\u4e00\u4e01", "!", " ", "b2", "\u4e02"], 2: [], 3: ["x", " ", "y"]}
    # Only runs of Han characters are exploded, so no row is made per letter or sign.
    assert "posexplode" not in found._jdf.queryExecution().toString()


def test_texts_are_not_shuffled_beside_their_words(spark):
    texts = spark.createDataFrame([(1, "\u4e2d\u6587 ab\n!"), (2, ""), (3, "\U0001f600\u4e2d\r\n")], "req_id long, raw string")
    dictionary = spark.createDataFrame([("\u4e2d\u6587", 5, None)], "word string, freq long, tag string")
    found = text_plans.texts_with_words(texts, dictionary)
    assert sorted(r.raw for r in found.collect()) == sorted(r.raw for r in texts.collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join [req_id" not in plan
