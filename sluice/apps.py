"""Entry points of the long-running jobs, as functions and as a command line.

    python -m sluice.apps log-stats --brokers b1:9092 --topic web01-access \\
        --group stats-web --table hdfs:///results/latency_stats --state hdfs:///jobs/stats
    python -m sluice.apps log-archive --brokers b1:9092 --topic web01-access \\
        --group archive-web --archive hdfs:///archive/logs --state hdfs:///jobs/archive
    python -m sluice.apps log-collect --logs /var/log/web --channel hdfs:///channel \\
        --state hdfs:///jobs/collect
    python -m sluice.apps trading-signals --bars hdfs:///incoming/bars \\
        --out hdfs:///signals --state hdfs:///jobs/signals
    python -m sluice.apps corpus-words --requests hdfs:///requests.parquet \\
        --dictionary hdfs:///words.parquet --out hdfs:///segmented/2024-05-01

Each streaming job keeps its checkpoint under ``--state`` and resumes from it.
``corpus-words`` runs once and needs a new ``--out`` folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.upsert import VersionedTable
from sluice.plans.text import segment_to_folder
from sluice.session import build_session
from sluice.sources import channel, files
from sluice.streaming import jobs
from sluice.streaming import signals as signal_jobs


def start_log_stats(spark: SparkSession, brokers: str, topic: str, group: str, table_path: str,
                    state: str) -> StreamingQuery:
    """Statistics of one topic, read from the earliest offset, upserted per closed window."""
    records = channel.kafka_records(spark, brokers, topic, group=group)
    # Delivery order: the record timestamp, then partition and offset where it ties.
    records = records.withColumn("seq", F.unix_micros("arrived_at"))
    table = VersionedTable(spark, table_path)
    return jobs.run_log_stats_job(records, topic, table, f"{state}/stream",
                                  f"{state}/quarantine", order_col="seq",
                                  available_now=False)


def start_log_archive(spark: SparkSession, brokers: str, topic: str, group: str, archive: str,
                      state: str) -> StreamingQuery:
    """Raw lines of one topic into the archive layout, each record once."""
    records = channel.kafka_records(spark, brokers, topic, group=group)
    return jobs.run_archive(records, archive, f"{state}/stream", available_now=False)


def start_log_collect(spark: SparkSession, log_folder: str, channel_path: str, state: str,
                      brokers: str | None = None) -> StreamingQuery:
    """Publish new lines of ``<log_folder>/<topic>/*`` to their topics."""
    lines = files.follow_log_folder(spark, f"{log_folder.rstrip('/')}/*/*")
    if brokers:
        routed = lines.select(F.regexp_extract("file_path", r"/([^/]+)/[^/]*$", 1)
                              .alias("topic"), "value")
        return channel.publish_to_kafka(routed, brokers, f"{state}/stream").start()
    return jobs.run_collector(lines, channel_path, f"{state}/stream", available_now=False)


def start_trading_signals(spark: SparkSession, bar_folder: str, out: str, state: str,
                          roll_seconds: int = 300) -> StreamingQuery:
    """Signals from bar files appearing in ``bar_folder``, to rolling files and the console.

    Output files are closed at least every ``roll_seconds``; rejected bar
    lines go to ``<out>/rejects``.
    """
    blocks = files.bar_file_blocks(spark, f"{bar_folder.rstrip('/')}/*")
    signal_jobs.run_bar_rejects(blocks, f"{out}/rejects", f"{state}/rejects",
                                available_now=False, trigger_seconds=roll_seconds)
    return signal_jobs.run_signal_job(blocks, out, f"{state}/signals", available_now=False,
                                      roll_seconds=roll_seconds)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice.apps")
    sub = parser.add_subparsers(dest="job", required=True)
    stats = sub.add_parser("log-stats")
    archive = sub.add_parser("log-archive")
    for p in (stats, archive):
        p.add_argument("--brokers", required=True)
        p.add_argument("--topic", required=True)
        p.add_argument("--group", required=True)
        p.add_argument("--state", required=True)
    stats.add_argument("--table", required=True)
    archive.add_argument("--archive", required=True)
    collect = sub.add_parser("log-collect")
    collect.add_argument("--logs", required=True)
    collect.add_argument("--channel", required=True)
    collect.add_argument("--state", required=True)
    collect.add_argument("--brokers")
    bars = sub.add_parser("trading-signals")
    bars.add_argument("--bars", required=True)
    bars.add_argument("--out", required=True)
    bars.add_argument("--state", required=True)
    words = sub.add_parser("corpus-words")
    words.add_argument("--requests", required=True)
    words.add_argument("--dictionary", required=True)
    words.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(f"sluice-{args.job}")
    if args.job == "corpus-words":
        segment_to_folder(spark.read.parquet(args.requests), spark.read.parquet(args.dictionary), args.out)
        return
    if args.job == "log-stats":
        query = start_log_stats(spark, args.brokers, args.topic, args.group, args.table,
                                args.state)
    elif args.job == "log-archive":
        query = start_log_archive(spark, args.brokers, args.topic, args.group, args.archive,
                                  args.state)
    elif args.job == "log-collect":
        query = start_log_collect(spark, args.logs, args.channel, args.state, args.brokers)
    else:
        query = start_trading_signals(spark, args.bars, args.out, args.state)
    query.awaitTermination()


if __name__ == "__main__":
    main()
