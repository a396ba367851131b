import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sluice.operators import bars, indicators, logs, signals
from sluice.session import fresh_folder
from sluice.sources import files
from sluice.streaming import signals as signal_stream
from sluice.tables import read_table

STATS = ("start_timestamp timestamp, end_timestamp timestamp, request_count bigint, "
         "min_request_time double, max_request_time double, mean_request_time double, "
         "std_dev_request_time double")


def _line(second, ms):
    # A made-up access-log line at 2024-01-01 00:00:<second> UTC.
    t = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=second)
    return (f'10.0.0.1 - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" 200 1 '
            f'{ms / 1000:.3f} "-" "a"')


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _write_bar_files(spark, sf_dir, folder):
    lines = read_table(spark, sf_dir, "bar_lines")
    texts = lines.groupBy("file_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
        "\n").alias("text"))
    for r in texts.select("file_id").orderBy("file_id").collect():
        texts.where(F.col("file_id") == r["file_id"]).select("text").coalesce(1).write.text(
            f"{folder}/f{r['file_id']:08d}")


def test_signal_stream_equals_batch(spark, sf001):
    root = fresh_folder(spark, "signal-test")
    _write_bar_files(spark, sf001, f"{root}/files")
    blocks = files.bar_file_blocks(spark, f"{root}/files/*", max_files_per_trigger=2,
                                   file_id=F.regexp_extract("file_path", r"/f(\d+)/", 1).cast("long"))
    _run(signal_stream.run_signal_job(blocks, f"{root}/out", f"{root}/ckpt", console=None))
    streamed = spark.read.parquet(f"{root}/out/rows").select(
        "time", "zone", "subject_matter", "position", "text")
    lines = read_table(spark, sf001, "bar_lines")
    batch = signals.signals(indicators.bar_indicators(bars.accepted_series(bars.parse_bars(lines))))
    assert sorted(streamed.drop("text").collect()) == sorted(batch.collect())
    assert streamed.count() > 0


def test_followed_folder_keeps_lines_as_written(spark):
    root = fresh_folder(spark, "follow-test")
    # Made-up log file content with a CRLF line, an empty line and a lone CR.
    content = ["first", "second\r", "", "third\r\r", "a\rb"]
    spark.createDataFrame([("\n".join(content),)], "value string").coalesce(1).write.text(
        f"{root}/logs/web01-access")
    stream = files.follow_log_folder(spark, f"{root}/logs/*")
    _run(stream.select("value").writeStream.format("parquet").trigger(availableNow=True)
         .option("checkpointLocation", f"{root}/ckpt").option("path", f"{root}/out").start())
    got = sorted(r["value"] for r in spark.read.parquet(f"{root}/out").collect())
    assert got == sorted(["first", "second", "", "third\r", "a\rb"])


def test_bar_reject_stream_equals_batch(spark, sf001):
    root = fresh_folder(spark, "bar-rejects-test")
    _write_bar_files(spark, sf001, f"{root}/files")
    blocks = files.bar_file_blocks(spark, f"{root}/files/*",
                                   file_id=F.regexp_extract("file_path", r"/f(\d+)/", 1).cast("long"))
    _run(signal_stream.run_bar_rejects(blocks, f"{root}/out", f"{root}/ckpt"))
    streamed = spark.read.parquet(f"{root}/out").select("file_id", "line_no", "line", "reason")
    batch = bars.bar_rejects(read_table(spark, sf001, "bar_lines"))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_records_without_key_stop_the_job(spark):
    rows = spark.createDataFrame([(None, "t", 0)], "msg_offset long, topic string, channel_partition int")
    with pytest.raises(Exception, match="without"):
        logs.distinct_records(rows).collect()


class _State:
    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_series_sends_each_new_bar_once():
    state = _State()

    def advance(ends):
        new = pd.DataFrame({"stock_code": "A", "file_id": 1, "line_no": range(len(ends)), "end_us": ends,
                            "zone": "+08:00", "high": 3.0, "low": 1.0, "close": 2.0})
        return pd.concat(signal_stream.advance_series(("A",), iter([new]), state))

    first = advance(range(100))
    assert len(first) == 100 and first["in_order"].all() and not first["earlier"].any()
    second = advance([98, 100, 101])
    assert second["earlier"].sum() == signal_stream.KEPT
    new = second[~second["earlier"]]
    assert new["in_order"].tolist() == [False, True, True]
    assert new["pos"].tolist() == [100, 101, 102] and new["latest_us"].tolist() == [99, 99, 100]


def test_series_of_several_stocks_advance_together():
    together, alone = _State(), {"A": _State(), "B": _State(), "C": _State()}
    batches = [[("B", 5), ("A", 7), ("B", 4), ("A", 8)], [("A", 8), ("C", 1), ("A", 9)], [("B", 6), ("C", 2)]]
    for batch in batches:
        new = pd.DataFrame(batch, columns=["stock_code", "end_us"]).assign(
            file_id=1, line_no=range(len(batch)), zone="Z", high=3.0, low=1.0, close=2.0)
        found = pd.concat(signal_stream.advance_series((0,), iter([new]), together))
        parts = [pd.concat(signal_stream.advance_series((0,), iter([new[new["stock_code"] == code]]), alone[code]))
                 for code in new["stock_code"].unique()]
        assert sorted(found.itertuples(index=False)) == sorted(pd.concat(parts)[found.columns].itertuples(index=False))
    assert found[~found["earlier"]].set_index("stock_code")["pos"].to_dict() == {"B": 2, "C": 2}
