"""Log jobs over a folder of input tables, each returning a DataFrame.

Every function takes the session and ``tables_dir``, the folder holding
``log_lines.parquet``, ``offset_commits.parquet`` and
``latency_stats.parquet``.  Jobs that write (the archive and the result
table) write below a fresh folder of the session's checkpoint folder unless
a path is given, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import archive, channel, lateness, logs, traffic, upsert
from sluice.session import fresh_folder
from sluice.tables import read_table, written

DEFAULT_TOPIC = "web01-access"


def _records(spark: SparkSession, tables_dir: str, with_order: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines", with_order=with_order)


def log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every distinct, valid access-log record."""
    return logs.distinct_records(logs.access_log_rows(_records(spark, tables_dir)))


def log_rejects(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write distinct records whose line fails validation, with the reason, to a quarantine table."""
    rejects = logs.distinct_records(logs.access_log_rejects(_records(spark, tables_dir)))
    return written(rejects, "log-rejects", path)


def log_window_stats(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                     size: str = "30 seconds") -> DataFrame:
    """Latency statistics per window over the valid records of one topic."""
    return logs.window_stats(logs.valid_topic_rows(_records(spark, tables_dir), topic), size)


def log_window_stats_hourly(spark: SparkSession, tables_dir: str,
                            topic: str = DEFAULT_TOPIC) -> DataFrame:
    return log_window_stats(spark, tables_dir, topic, size="3600 seconds")


def log_window_stats_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window statistics of every topic at once, each topic windowed on its own."""
    rows = logs.valid_topic_rows(_records(spark, tables_dir), None, fields=("ts", "request_time"))
    return logs.window_stats(rows, by=["topic"])


def log_path_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow and failing pages of every server."""
    return logs.path_stats(_records(spark, tables_dir))


def client_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of every client over all servers."""
    return traffic.client_sessions(_records(spark, tables_dir), gap_minutes)


def log_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests in progress at once, per server and 30 seconds."""
    return traffic.concurrency(_records(spark, tables_dir))


def example_measures() -> dict[str, Column]:
    """Extra window measures: total bytes sent and server errors."""
    return {
        "bytes_total": F.sum(F.col("bytes_sent").cast("bigint")),
        "error_count": F.count_if(F.col("status_code") >= 500).cast("bigint"),
    }


def log_window_custom(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                      measures: dict[str, Column] | None = None) -> DataFrame:
    """Window statistics plus user-supplied aggregate measures over the same rows."""
    measures = example_measures() if measures is None else measures
    rows = logs.valid_topic_rows(_records(spark, tables_dir), topic,
                                 fields=("ts", "request_time", "bytes_sent", "status_code"))
    return logs.window_stats(rows, measures=measures)


def log_window_status_mix(spark: SparkSession, tables_dir: str,
                          topic: str = DEFAULT_TOPIC) -> DataFrame:
    rows = logs.valid_topic_rows(_records(spark, tables_dir), topic, fields=("ts", "status_code"))
    return logs.status_mix(rows)


def log_window_latency_quantiles(spark: SparkSession, tables_dir: str,
                                 topic: str = DEFAULT_TOPIC) -> DataFrame:
    rows = logs.valid_topic_rows(_records(spark, tables_dir), topic)
    return logs.latency_quantiles(rows)


def log_window_distinct_clients_approx(spark: SparkSession, tables_dir: str,
                                       topic: str = DEFAULT_TOPIC) -> DataFrame:
    rows = logs.valid_topic_rows(_records(spark, tables_dir), topic, fields=("ts", "ip_address"))
    return logs.distinct_clients(rows)


def log_late_drop(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Valid records the statistics stream drops as late, in delivery order."""
    return lateness.late_rows(_records(spark, tables_dir, with_order=True), topic)


def watermark_divergence(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                         batch_rows: int = 100) -> DataFrame:
    """Late rows that a stream with batches of ``batch_rows`` records would still count."""
    return lateness.watermark_divergence(_records(spark, tables_dir), read_table(spark, tables_dir, "log_deliveries"),
                                         topic, batch_rows)


def log_channel_read(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return channel.read_topic(_records(spark, tables_dir), topic)


def log_channel_resume(spark: SparkSession, tables_dir: str, group: str = "stats-web",
                       topic: str = DEFAULT_TOPIC) -> DataFrame:
    commits = read_table(spark, tables_dir, "offset_commits")
    return channel.resume_topic(_records(spark, tables_dir), commits, group, topic)


def channel_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    commits = read_table(spark, tables_dir, "offset_commits")
    return channel.channel_lag(_records(spark, tables_dir), commits)


def result_table(spark: SparkSession, tables_dir: str, path: str | None = None
                 ) -> upsert.VersionedTable:
    """A result table seeded with the rows of ``latency_stats``."""
    table = upsert.VersionedTable(spark, path or fresh_folder(spark, "latency-stats"))
    table.create_if_absent(read_table(spark, tables_dir, "latency_stats"))
    return table


def stats_upsert(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                 path: str | None = None) -> DataFrame:
    """The result table after upserting one topic's window statistics."""
    table = result_table(spark, tables_dir, path)
    table.upsert(log_window_stats(spark, tables_dir, topic))
    return table.read()


def log_archive(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Archive every distinct record, then read the archive back."""
    path = path or fresh_folder(spark, "log-archive")
    records = logs.distinct_records(_records(spark, tables_dir))
    archive.write_archive(records, path)
    return archive.read_archive(spark, path)


def archive_month_stats(spark: SparkSession, archive_path: str, topic: str = DEFAULT_TOPIC,
                        year: int = 2026, month: int = 12, size: str = "30 seconds") -> DataFrame:
    """Window statistics of one server and month, reading only that month's folder."""
    lines = archive.read_archive(spark, archive_path, topic, year, month)
    rows = logs.access_log_rows(lines.withColumnRenamed("line", "value"), keep=[])
    return logs.window_stats(rows, size)


def archive_backfill_stats(spark: SparkSession, archive_path: str, table: upsert.VersionedTable,
                           topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Rebuild one server's statistics from its whole archive and upsert them."""
    lines = archive.read_archive(spark, archive_path, topic)
    rows = logs.access_log_rows(lines.withColumnRenamed("line", "value"), keep=[])
    table.upsert(logs.window_stats(rows))
    return table.read()
