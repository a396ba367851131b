import datetime as dt
import re

import numpy as np
import pytest

from sluice.operators.upsert import VersionedTable
from sluice.session import fresh_folder
from sluice.sources import files
from sluice.streaming import jobs, service


def _line(second, ms=10, size=5):
    # A made-up access-log line.
    time = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=second)
    return f'10.0.0.1 - - [{time:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" 200 {size} {ms / 1000:.3f} "-" "a"'


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _write(spark, path, lines):
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(path)


def test_every_line_is_archived_and_accounted_for(spark):
    root = fresh_folder(spark, "service-test")
    # Late lines (2 and 3 come after 100), a line twice, and made-up broken ones, over three restarts.
    written = {"a": [[_line(1), _line(1), "", _line(40)], [_line(100), _line(2), "broken\r"], [_line(3), _line(101)]],
               "b": [[_line(1000)], [_line(1001) + "\r", "\r"], [_line(1100)]]}
    for i in range(3):
        for topic, parts in written.items():
            _write(spark, f"{root}/logs/{topic}/part{i}", parts[i])
        lines = files.follow_log_folder(spark, f"{root}/logs/*/*", carriage_returns=True)
        _run(jobs.run_collector(lines, f"{root}/channel", f"{root}/state/collector",
                                topic_from_path=r"/([^/]+)/part\d/[^/]*$"))
        for query in service.start_readers(spark, root, available_now=True):
            _run(query)
    sent = sorted((topic, line) for topic, parts in written.items() for part in parts for line in part)
    published = spark.read.parquet(f"{root}/channel")
    assert sorted((r.topic, r.value) for r in published.collect()) == sent
    assert published.select("topic", "channel_partition", "msg_offset").distinct().count() == len(sent)
    archived = spark.read.option("lineSep", "\n").text(f"{root}/archive")
    assert sorted((r.topic, r.value) for r in archived.collect()) == sent


def test_balance_of_all_jobs(spark):
    root = fresh_folder(spark, "balance-test")
    lines = [_line(1), "", _line(40), _line(100), _line(2), "x", _line(101), _line(102)]
    # One file per server, as the collector of the service expects them.
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{root}/logs/web")
    spark.createDataFrame([("x",)], "value string").coalesce(1).write.text(f"{root}/logs/bad")
    _run(service.start_collector(spark, f"{root}/logs", root, available_now=True))
    for query in service.start_readers(spark, root, available_now=True):
        _run(query)
    found = sorted(map(tuple, service.balance(spark, f"{root}/logs", root).collect()))
    assert found == [("bad", 1, 1, 1, 0, 0, 0, 0), ("web", 8, 8, 2, 1, 3, 2, 2)]


def test_lines_have_the_same_offsets_whoever_publishes_them(spark):
    root = fresh_folder(spark, "offsets-test")
    _write(spark, f"{root}/logs/a", [f"line {i % 7}" for i in range(25_000)])
    for name in ("one", "two"):
        lines = files.follow_log_folder(spark, f"{root}/logs/*")
        _run(jobs.run_collector(lines, f"{root}/{name}", f"{root}/{name}-state"))
    one, two = (spark.read.parquet(f"{root}/{name}").drop("arrived_at") for name in ("one", "two"))
    assert one.exceptAll(two).count() == two.exceptAll(one).count() == 0
    ordered = [r.value for r in one.orderBy("msg_offset").collect()]
    assert ordered == [f"line {i % 7}" for i in range(25_000)]


STATS = "topic string, start_timestamp timestamp, request_count long, max_request_time double, total long"
ROWS = [(i, 10 * i - 70 * (i % 9 == 0), i % 13) for i in range(60)]


def _python_input(query):
    """The columns that the last batch of a stream handed to Python."""
    return re.findall(r"(\w+)#", re.search(r"_unseen\(([^)]*)\)", query._jsq.explainInternal(False))[1])
