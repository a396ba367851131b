"""Streaming jobs over the log channel, log folders and request bodies.

Each job keeps a checkpoint, so a restart continues where the last
committed micro-batch ended.  Outputs written per micro-batch go to
``<path>/batch=<id>`` and are overwritten when a batch is replayed, or use
Spark's file sink, which commits each batch once; either way nothing is
written twice and nothing half-written becomes visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import logs, text
from sluice.operators.archive import PARTITION_COLUMNS, archive_layout
from sluice.operators.upsert import VersionedTable
from sluice.sources.channel import publish_to_folder
from sluice.streaming.copies import first_copies, in_spans, unseen
from sluice.streaming.log_stats import emit_to_folder, run_window_stats


def _trigger(writer, available_now: bool, seconds: int):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{seconds} seconds")


def run_log_stats_job(records: DataFrame, topic: str, table: VersionedTable, checkpoint: str,
                      quarantine_path: str, order_col: str = "seq",
                      available_now: bool = True) -> StreamingQuery:
    """Statistics stream that upserts each closed window into the result table.

    Invalid lines go to the quarantine folder with their reason.  The upsert
    replaces the measures of a window already present and is idempotent, so
    a replayed batch changes nothing.
    """
    table.create_if_absent()

    def upsert(stats: DataFrame, batch_id: int) -> None:
        if stats.take(1):
            table.upsert(stats)

    return run_window_stats(records, topic, f"{checkpoint}/carry", f"{checkpoint}/stream",
                            emit=upsert, quarantine=emit_to_folder(quarantine_path),
                            order_col=order_col, available_now=available_now)


def run_archive(records: DataFrame, path: str, checkpoint: str, zone: str = "UTC",
                max_lines: int = 100_000, available_now: bool = True,
                trigger_seconds: int = 60) -> StreamingQuery:
    """Archive every record once, raw, under topic/year/month by arrival time.

    Copies of a record are dropped by ``unseen``, which gets no more of it than its key, folder and line.  The file
    sink commits each batch once and readers of the archive root see committed files only.
    """
    laid_out = archive_layout(in_spans(records), zone=zone, keep=["channel_partition", "msg_offset", "_span"])
    writer = (unseen(laid_out).select(*PARTITION_COLUMNS, "line").writeStream.format("text")
              .partitionBy(*PARTITION_COLUMNS)
              .option("maxRecordsPerFile", max_lines).option("lineSep", "\n")
              .option("checkpointLocation", checkpoint).option("path", path))
    return _trigger(writer, available_now, trigger_seconds).start()


def run_ingest(records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
               available_now: bool = True, trigger_seconds: int = 10) -> StreamingQuery:
    """Append typed access-log rows to a table and invalid lines to a quarantine.

    Each record is handled once, at its first copy.  Both outputs of a batch
    are written by batch id, so a replay rewrites the same files.
    """
    deduped = first_copies(records)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Only rejected lines are kept as text beside their fields.
        parsed = logs.with_parsed(batch).select(
            *logs.RECORD_KEY, *logs.PARSED_FIELDS, F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
            "reason").persist()
        parsed.where(F.col("reason").isNull()).select(
            *logs.RECORD_KEY, *logs.PARSED_FIELDS).write.mode("overwrite").parquet(
            f"{table_path}/batch={batch_id}")
        parsed.where(F.col("reason").isNotNull()).select(
            *logs.RECORD_KEY, "value", "reason").write.mode("overwrite").parquet(
            f"{quarantine_path}/batch={batch_id}")
        parsed.unpersist()

    writer = deduped.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, trigger_seconds).start()


def run_collector(lines: DataFrame, channel_path: str, checkpoint: str,
                  topic_from_path: str = r"/([^/]+)/[^/]*$",
                  available_now: bool = True, trigger_seconds: int = 5) -> StreamingQuery:
    """Publish each new line of followed log files to its server's topic.

    ``lines`` comes from ``follow_log_folder``; the topic is taken from the
    file's folder name.  Lines are published unchanged as UTF-8 values.
    """
    routed = lines.withColumn("topic", F.regexp_extract("file_path", topic_from_path, 1))
    writer = publish_to_folder(routed, channel_path, checkpoint)
    return _trigger(writer, available_now, trigger_seconds).start()


def run_segmentation(requests: DataFrame, dictionary: DataFrame, out_path: str,
                     quarantine_path: str, checkpoint: str, available_now: bool = True,
                     trigger_seconds: int = 5) -> StreamingQuery:
    """Answer each request body once, writing JSON lines per micro-batch.

    The dictionary is fixed for the run.  Invalid bodies go to the
    quarantine folder with their reason.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        answers = text.segmentation_results(batch, dictionary)
        answers.write.mode("overwrite").json(f"{out_path}/batch={batch_id}")
        rejects = text.validate_requests(batch).where("NOT valid").select("req_id", "body",
                                                                          "reason")
        rejects.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        batch.unpersist()

    writer = requests.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, trigger_seconds).start()


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    schema = "req_id long, valid boolean, words array<string>, result string"
    return spark.read.schema(schema).json(path).drop("batch")
