import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sluice.llm import alignment
from sluice.llm.alignment import _byte_values, align, count_links

SCHEMA = "doc_id long, text string"
FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def _compared(rows):
    """The same from whole texts, by comparing the bytes before every pair of cuts."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    value, token = _byte_values(), {i: t for t, i in a.get_vocab().items()}
    found = []
    for _, text in rows:
        whole = (" " + (text or "")).encode()
        a_ids = a.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_bytes = [bytes(value[c] for c in token[i]) for i in a_ids]
        b_bytes = [bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in b_ids]
        groups = []
        if b"".join(a_bytes) == b"".join(b_bytes) == whole:
            i = j = 0
            while i < len(a_ids):
                k, m = i + 1, j + 1
                while (x := sum(map(len, a_bytes[:k]))) != (y := sum(map(len, b_bytes[:m]))):
                    k, m = (k + 1, m) if x < y else (k, m + 1)
                groups.append((a_ids[i:k], b_ids[j:m]))
                i, j = k, m
        found.append((groups, Counter((x, y) for g, h in groups for x in g for y in h)))
    count = Counter(pair for _, links in found for pair in links)
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    return [(sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), links.total(),
             ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups),
             sum(n for p, n in links.items() if count[p] == best[p[0]]),
             sum(n * count[p] for p, n in links.items())) for groups, links in found]


TEXTS = [None, "", " ", "a", "The cat sat on the mat.", "The  cat   sat\ton\n the mat. ", " leading", "trailing ",
         "naïve façade 中文字符 emoji 🙂🙂 ok", "<|endoftext|> and <s> are </s> plain here", "x▁y", "=" * 300,
         "abcabcabc" * 20, "a b 　 c", "fi ﬁ ｆｕｌｌ", "don't we'll 12345 67.8e-9", "The cat sat on the mat.",
         "tab\t \tspace", "é ́x", "\x1c \x1c", "\r\n \r\n x", "word " * 400]


def test_equals_whole_texts(spark):
    rows = list(enumerate(TEXTS))
    got = {r.doc_id: tuple(r)[1:] for r in count_links(align(spark.createDataFrame(rows, SCHEMA), *FILES)).collect()}
    assert [got[i] for i, _ in rows] == _compared(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_whole_texts_of_a_corpus(spark, data_root, scale):
    docs = spark.read.parquet(f"{data_root}/{scale}/documents.parquet").where("length(text) < 800")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = sorted(tuple(r)[1:] for r in count_links(align(docs, *FILES)).collect())
    assert len(rows) > 30 and got == sorted(_compared(rows))


def test_very_long_text_in_one_word(spark):
    docs = spark.createDataFrame([(1, "ab" * 300_000), (None, "x")], SCHEMA)
    row = count_links(align(docs, *FILES)).where("doc_id = 1").first()
    assert row.n_a > 1000 and row.n_best == row.count_sum == row.n_links >= row.n_groups


def test_other_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "x")] * 2, SCHEMA + ", block int, groups string")
    assert [r.count_sum for r in count_links(align(docs, *FILES)).collect()] == [4, 4]
    assert count_links(align(docs.limit(0), *FILES)).collect() == []


def test_long_groups_give_the_same_links(monkeypatch):
    groups = alignment.Groups(np.array([5, 6, 5, 7]), np.array([1, 1, 2, 3]), np.array([3, 4]), np.array([3, 4]))

    def links():
        found = Counter()
        for group, pair, times in zip(*groups.links()):
            found[int(group), int(pair)] += int(times)
        return found

    one_by_one = links()
    monkeypatch.setattr(alignment, "_LARGE", 1)
    assert links() == one_by_one and one_by_one[0, (5 << 32) + 1] == 4
