"""The whole log service: collector, archive and statistics over one channel.

The collector publishes each line of the servers' log files once.  The archive job and the
statistics job read the channel with progress of their own.  All files lie below one folder:
``channel``, ``archive``, ``windows`` (the result table), ``rejects``, ``late`` and the jobs' ``state``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.archive import read_archive
from sluice.sources import channel, files
from sluice.streaming import jobs
from sluice.streaming.log_stats import emit_to_folder, run_window_stats

WINDOWS = ("topic string, start_timestamp timestamp, end_timestamp timestamp, request_count bigint, "
           "min_request_time double, max_request_time double, mean_request_time double, "
           "std_dev_request_time double")
KEYS = "topic string, channel_partition int, msg_offset bigint"


def start_collector(spark: SparkSession, log_folder: str, root: str, available_now: bool = False) -> StreamingQuery:
    """Publish new lines of ``<log_folder>/<topic>/*``, exactly as written."""
    lines = files.follow_log_folder(spark, f"{log_folder.rstrip('/')}/*/*", carriage_returns=True)
    return jobs.run_collector(lines, f"{root}/channel", f"{root}/state/collector", available_now=available_now)


def start_readers(spark: SparkSession, root: str, available_now: bool = False,
                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the archive and the statistics of each topic over the published lines."""
    records = channel.folder_records(spark, f"{root}/channel", max_files_per_trigger=max_files_per_trigger)
    return [
        jobs.run_archive(records, f"{root}/archive", f"{root}/state/archive", available_now=available_now),
        run_window_stats(records, None, f"{root}/state/carry", f"{root}/state/stats", order_col="msg_offset",
                         emit=emit_to_folder(f"{root}/windows"), quarantine=emit_to_folder(f"{root}/rejects"),
                         late=emit_to_folder(f"{root}/late"), available_now=available_now)]


def balance(spark: SparkSession, log_folder: str, root: str) -> DataFrame:
    """Where the lines of each topic went, counted from what the jobs wrote.

    Once all jobs have read everything, archived = lines = rejected + late + pending + counted.
    ``pending`` are rows of windows not closed yet.
    """
    def tally(rows: DataFrame, **sums: Column) -> DataFrame:
        return rows.groupBy("topic").agg(*[value.cast("long").alias(name) for name, value in sums.items()])

    def written(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{root}/{name}")

    one = F.count(F.lit(1))
    lines = files.read_log_folder(spark, f"{log_folder.rstrip('/')}/*/*").select(
        F.regexp_extract("file_path", r"/([^/]+)/[^/]*$", 1).alias("topic"))
    last = written("state/carry/open", "topic string, batch int")
    last = last.join(last.sparkSession.read.schema("batch int").parquet(f"{root}/state/carry/top").agg(
        F.max("batch").alias("batch")), "batch")
    found = tally(lines, lines=one)
    for part in (tally(read_archive(spark, f"{root}/archive"), archived=one),
                 tally(written("rejects", KEYS), rejected=one), tally(written("late", KEYS), late=one),
                 tally(last, pending=one),
                 tally(written("windows", WINDOWS), counted=F.sum("request_count"), windows=one)):
        found = found.join(part, "topic", "left")
    return found.na.fill(0).select("topic", "lines", "archived", "rejected", "late", "pending", "counted", "windows")
