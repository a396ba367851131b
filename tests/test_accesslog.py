import datetime as dt

from pyspark.sql import functions as F

from sluice.operators import logs

# Made-up access-log lines for the parser.
GOOD = [
    '10.0.0.1 - - [25/Jul/2023:03:28:20 +0800] "POST / HTTP/1.1" 200 87 0.010 "-" "agent/1"',
    '10.0.0.2 - u7 [25/Jul/2023:03:28:29 +0800] "GET /a?b=1 HTTP/1.1" 404 0 0.020 '
    '"http://example.test/" "-"',
    '2001:db8::1 - - [25/Jul/2023:03:28:29 +0000] "GET / HTTP/1.1" 200 1 0.000 "" ""',
]
BAD = [
    "",
    '10.0.0.1 - - [25/Jul/2023:03:28:20 +0800] "POST / HTTP/1.1" 200 87 "-" "agent/1"',
    '10.0.0.1 - - [25/Jul/2023:03:28:20 +0800] "" 200 87 0.010 "-" "agent/1"',
    '10.0.0.1 - - [25/Jul/2023:03:28:20 +0800] "POST / HTTP/1.1" 20 87 0.010 "-" "agent/1"',
    '10.0.0.1 - - [25/Jul/2023:03:28:20 +0800] "POST / HTTP/1.1" 200 - 0.010 "-" "agent/1"',
    '10.0.0.1 - - [25/Jul/2023:03:28:20 +0800] "POST / HTTP/1.1" 200 2147483648 0.010 "-" "a"',
    '10.0.0.1 - - [25/Foo/2023:03:28:20 +0800] "POST / HTTP/1.1" 200 87 0.010 "-" "agent/1"',
    '10.0.0.1 - - [5/Jul/2023:03:28:20 +0800] "POST / HTTP/1.1" 200 87 0.010 "-" "agent/1"',
    '10.0.0.1 - - [25/Jul/2023:03:28:20 +0800] "POST / HTTP/1.1" 200 87 0.010 "-" "agent/1" x',
    '10.0.0.1 - - [31/Feb/2023:03:28:20 +0800] "POST / HTTP/1.1" 200 87 0.010 "-" "agent/1"',
    '10.0.0.1 - - [25/Jul/2023:03:28:20 +0800] "POST / HTTP/1.1" 200 87 0.010 "-" "agent/1"\r',
    None,
]


def _records(spark, values):
    rows = [("web01-access", 0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, channel_partition int, msg_offset long, "
                                       "value string")


def test_valid_lines_parse_to_typed_rows(spark):
    rows = {r["msg_offset"]: r for r in logs.access_log_rows(_records(spark, GOOD)).collect()}
    assert len(rows) == 3
    first = rows[0]
    assert first["ip_address"] == "10.0.0.1"
    assert first["ts"] == dt.datetime(2023, 7, 24, 19, 28, 20)
    assert first["request_line"] == "POST / HTTP/1.1"
    assert (first["status_code"], first["bytes_sent"], first["request_time"]) == (200, 87, 10.0)
    assert first["referrer"] is None and first["user_agent"] == "agent/1"
    second = rows[1]
    assert second["referrer"] == "http://example.test/" and second["user_agent"] == "-"
    assert second["request_time"] == 20.0
    third = rows[2]
    assert third["referrer"] == "" and third["user_agent"] == "" and third["request_time"] == 0.0


def test_every_bad_line_is_rejected_with_a_reason(spark):
    records = _records(spark, BAD)
    assert logs.access_log_rows(records).count() == 0
    rejects = logs.access_log_rejects(records).collect()
    assert len(rejects) == len(BAD)
    assert all(r["reason"] for r in rejects)
    null_row = [r for r in rejects if r["msg_offset"] == len(BAD) - 1][0]
    assert null_row["value"] is None


def test_fail_mode_stops_on_a_bad_line(spark):
    import pytest
    with pytest.raises(Exception):
        logs.access_log_rows(_records(spark, GOOD + BAD[:1]), on_error="fail").collect()


def test_ingest_and_rejects_partition_the_records(spark, sf01):
    from sluice.tables import read_table
    records = logs.distinct_records(read_table(spark, sf01, "log_lines"))
    good = logs.access_log_rows(records).select(*logs.RECORD_KEY)
    bad = logs.access_log_rejects(records).select(*logs.RECORD_KEY)
    assert good.count() + bad.count() == records.count()
    assert good.join(bad, logs.RECORD_KEY).count() == 0
    assert bad.where(F.col("reason").isNull()).count() == 0
