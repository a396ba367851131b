import datetime as dt
import math
from collections import defaultdict

import pytest

from sluice.operators import traffic
from sluice.plans import logs as log_plans

SECOND = dt.timedelta(seconds=1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sessions_equal_a_plain_walk(spark, data_root, scale):
    sf_dir, clients, expected = f"{data_root}/{scale}", defaultdict(list), []
    for r in log_plans.log_ingest(spark, sf_dir).collect():
        clients[r.ip_address, r.user_agent].append(r)
    for client, rows in clients.items():
        last = None
        for r in sorted(rows, key=lambda r: r.ts):
            if last is None or r.ts - last > dt.timedelta(minutes=30):
                visit = [*client, r.ts, r.ts, 0, set(), 0, 0]
                expected.append(visit)
            last = visit[3] = r.ts
            visit[4] += 1
            visit[5].add(r.topic)
            visit[6] += r.status_code >= 500
            visit[7] += r.bytes_sent
    got = [(*r[:5], r.servers, r.error_count, r.bytes_total)
           for r in log_plans.client_sessions(spark, sf_dir).collect()]
    assert len(expected) > len(clients)
    assert sorted(got) == sorted((*v[:5], len(v[5]), *v[6:]) for v in expected)


def _lines(spark, requests):
    """Made-up log records of requests given as (end in seconds, latency in seconds)."""
    start = dt.datetime(2024, 5, 1)
    rows = [("web", 0, i, f'1.1.1.1 - - [{start + at * SECOND:%d/%b/%Y:%H:%M:%S} +0000] "GET /" 200 1 {took} "-" "x"')
            for i, (at, took) in enumerate(requests)]
    return spark.createDataFrame(rows, "topic string, channel_partition int, msg_offset long, value string")


def test_requests_in_progress(spark):
    # A request over three windows, two that only touch, one without length, one below a millisecond.
    requests = [(70, "65"), (10, "2"), (12, "2.000"), (12, "0"), (35, "0.0004"), (200, "-3"), (95, "0.0005")]
    got = {(r.start_timestamp - dt.datetime(2024, 5, 1)) / SECOND: (r.peak, r.mean_in_progress)
           for r in traffic.concurrency(_lines(spark, requests)).collect()}
    expected = {0: (2, 29 / 30), 30: (1, 1), 60: (1, 10 / 30), 90: (1, 0.001 / 30), 180: (0, 0)}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == peak and math.isclose(got[k][1], mean) for k, (peak, mean) in expected.items())


def test_windows_and_mean_of_all_servers(spark, data_root):
    sf_dir = f"{data_root}/odd"
    got = {(r.topic, r.start_timestamp): r for r in log_plans.log_concurrency(spark, sf_dir).collect()}
    busy, zero = defaultdict(int), dt.timedelta()
    rows = log_plans.log_ingest(spark, sf_dir).collect()
    windows = {(r.topic, r.ts - dt.timedelta(seconds=r.ts.second % 30)) for r in rows}
    assert got.keys() == windows
    for r in rows:
        begin = r.ts - dt.timedelta(milliseconds=math.floor(r.request_time + 0.5))
        at = begin - dt.timedelta(seconds=begin.second % 30, microseconds=begin.microsecond)
        while at < r.ts:
            busy[r.topic, at] += max(zero, min(r.ts, at + 30 * SECOND) - max(begin, at)) / SECOND
            at += 30 * SECOND
    for key, r in got.items():
        assert math.isclose(r.mean_in_progress, busy[key] / 30, abs_tol=1e-9)
        assert r.mean_in_progress <= r.peak


def _visits(spark, seconds, gap_minutes=30):
    """Start, end and number of requests of the visits that one client's requests at these seconds give."""
    start = dt.datetime(2024, 5, 1)
    lines = _lines(spark, [(at, "1") for at in seconds])
    return sorted(((r.started_at - start) / SECOND, (r.ended_at - start) / SECOND, r.requests)
                  for r in traffic.client_sessions(lines.unionByName(lines), gap_minutes).collect())


def test_visits_end_after_more_than_the_gap(spark):
    # All lines are delivered twice. Exactly half an hour continues a visit, also at the start of an hour.
    assert _visits(spark, [0, 1800, 3600, 5401, 5401, 7200, 9001]) == [(0, 3600, 3), (5401, 7200, 3), (9001, 9001, 1)]
    assert _visits(spark, [5, 5, 6], gap_minutes=0) == [(5, 5, 2), (6, 6, 1)]


def test_log_lines_are_read_once_for_visits(spark, tmp_path):
    def noted(batches):
        for batch in batches:
            with open(f"{tmp_path}/read", "a") as f:
                f.write("x" * len(batch))
            yield batch

    lines = _lines(spark, [(0, "1"), (5000, "1")])
    assert len(traffic.client_sessions(lines.mapInPandas(noted, lines.schema)).collect()) == 2
    assert (tmp_path / "read").read_text() == "xx"
