import random

import numpy as np
import pytest
import xxhash

from sluice.llm.graph import components
from sluice.llm.simhash import codeword_index, near_duplicates, one_of_each, segment_keys


def brute_print(text, shingle=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [x for x in lowered.translate({i: " " for i in range(9, 14)}).split(" ") if x]
    n = min(shingle, len(words))
    grams = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] if n else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_codeword_has_equal_share():
    assert set(np.bincount(codeword_index(np.arange(1 << 23)))) == {2048}


@pytest.mark.parametrize("flips", [0, 1, 2])
def test_prints_within_two_bits_share_a_key(flips):
    rng = np.random.default_rng(flips)
    prints = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    other = prints.copy()
    for _ in range(flips):
        other ^= np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)
    many = set(zip(*segment_keys(prints.view(np.int64), True)))
    one = zip(*segment_keys(other.view(np.int64), False))
    assert {row for key, row in one if (key, row) in many} == set(range(3000))


def test_components_of_chain_star_and_ring(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, x) for x in range(200, 260)]
    links += [(300 + i, 300 + (i + 1) % 9) for i in range(9)] + [(5, 5), (260, 7), (7, 260)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {i: 100 for i in range(100, 161)} | {x: 7 for x in [7, *range(200, 261)]}
    assert found == want | {300 + i: 300 for i in range(9)}


def make_texts():
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(300)]
        texts.append(" ".join(words))
        for _ in range(4):
            words[rng.randrange(300)] = "Changed"
            texts.append("\n".join(words))
    return texts + [texts[0], None, "", "  ", "one", "ONE", "one two", "é É ü", "a b c"]


def test_groups_equal_brute_force(spark):
    texts = make_texts()
    docs = spark.createDataFrame([(i + 10, t) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    prints = {i + 10: brute_print(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(docs).collect()
    assert {r._id: r.print % 2**64 for r in rows} == prints
    assert {r._id: r.component for r in rows} == group
    assert sorted(r.doc_id for r in one_of_each(docs).collect()) == sorted(set(group.values()))


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d", 1), (3, "a b c d", 2), (3, "a b c d", 2),
                                  (None, "x y z", 3)], "doc_id long, text string, print int")
    assert sorted((r._id or 0, r.component or 0) for r in near_duplicates(docs).collect()) == [
        (0, 0), (0, 3), (3, 3), (3, 3)]
    assert sorted(map(tuple, one_of_each(docs).collect()), key=str) == [
        (3, "a b c d", 2), (None, "x y z", 3)]
    assert near_duplicates(docs.limit(0)).count() == 0
