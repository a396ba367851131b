import hashlib
import random

from sluice.llm import archive


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for runs in (0, 1, 2, 3, 7, 16):
        parts = [sorted(rng.choices(range(30), k=rng.randint(1, 20))) for _ in range(runs)]
        keys = [x for part in parts for x in part]
        starts = [sum(map(len, parts[:i])) for i in range(runs)]
        assert [keys[i] for i in archive.merge_runs(keys, starts)] == sorted(keys)


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archive, "RANGE_ROWS", 10)
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 200
    html = [None, "", long, long, "x" * 999, "x" * 999, "y" * 1000, "y" * 1000 + " ", long,
            "\r\n\r\n", "y" * 1000] + [f"page {i}\n" * 300 for i in range(40)]
    rows = [(i, f"https://www.h{i % 3}.test/a b{i % 5}?q", x) for i, x in enumerate(html)]
    rows += [(None, None, "no id"), (60, None, long[:-1]), (11, rows[11][1], rows[11][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    found = archive.capture_histories(pages).collect()
    assert len(found) == len(rows)
    order = [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id) for r in found]
    assert order == sorted(order) and order[-1][0].startswith("test,h2)/")
    payload = {i: (x or "").encode() for i, _, x in rows}
    for r in found:
        own = payload[r.page_id]
        best = max((i for i, x in payload.items() if x == own and i is not None), default=None)
        first = len(own) < 1000 or best == r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(own), hashlib.sha1(own).hexdigest())
        assert r.record_type == ("response" if first else "revisit")
        assert r.refers_to == (None if first else best)


def test_empty_table(spark):
    assert archive.capture_histories(
        spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
