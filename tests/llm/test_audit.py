import re
from itertools import permutations

import pytest

from sluice.llm.audit import audit_filters

DOCS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int, toxic int"
COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _walked(docs, labels):
    """The audit by applying the filters one after another in every order."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    first, fails = {}, []
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}
        fails.append((i, source or "", {f for f in failed if failed[f]}))
    found = {}
    for order in map("".join, permutations("ABCDE")):
        for part in {p for _, p, _ in fails}:
            left = [(i, f) for i, p, f in fails if p == part]
            for step, own in enumerate(order, 1):
                removed = [i for i, f in left if own in f]
                left = [(i, f) for i, f in left if own not in f]
                failing = [f for _, p, f in fails if p == part and own in f]
                found[part, order, step] = [
                    len(left), len(removed), len(failing) - len(removed), sum(len(f) == 1 for f in failing),
                    len(good & set(removed)), len(toxic & set(removed)), own]
    for (part, order, step), row in found.items():
        row[-1] = sum(r[1] for (p, o, s), r in found.items() if p == part and o[s - 1] == order[step - 1])
    return {key: tuple(row) for key, row in found.items()}


def _made_up_documents():
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", "short", plain, plain + " ", "same " * 60, plain.upper(), plain + " #", "SAME # " * 60,
             "é中 " * 60, plain.replace("word", "Woé"), " \t\n", plain + " x", "x" * 300_000]
    docs = [(7 * i % 97, texts[i * i % len(texts)], ["a", "b", None, ""][i % 4]) for i in range(97)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 97, 3)] + [(500, 1, 1)]
    return docs, labels


@pytest.mark.parametrize("part_rows", [1 << 27, 40])
def test_equals_applying_filters_in_every_order(spark, part_rows):
    docs, labels = _made_up_documents()
    table = spark.createDataFrame(docs, DOCS).selectExpr("*", "1 AS mask", "'x' AS print")
    got = audit_filters(table, spark.createDataFrame(labels, LABELS), part_rows=part_rows).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in got}
    assert len(got) == 3 * 120 * 5
    assert found == _walked(docs, labels)


def test_rows_without_id_and_repeated_rows(spark):
    docs = [(None, "a", "s"), (3, "a", "s"), (3, "a", "s"), (4, "a", "s"), (None, "b", "s"), (None, "b", "s")]
    got = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(None, 1, 1)], LABELS))
    row = got.where("filter_order = 'EABCD' AND step = 1").first()
    assert (row.kept, row.removed, row.good_lost) == (4, 2, 0)


def test_empty_table(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []
