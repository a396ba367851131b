"""The late-row rule of the statistics stream, evaluated in batch.

Rows are taken in delivery order.  For a row r, M(r) is the largest event
time among valid records delivered before r.  r is late, and not counted,
when the end of its window plus the delay is at or before M(r).  A record
counts at its first copy.

M(r) is a running maximum over the whole delivery order.  It is computed by
``running_aggregate`` in two levels, so no single task holds all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.logs import RECORD_KEY, access_log_rows, distinct_records, with_parsed
from sluice.operators.scan import running_aggregate


def first_copies(records: DataFrame, order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Valid records once each, at the position of their first copy.

    Adds ``_pos``, a struct of the ``order`` columns of the first copy.
    """
    rows = access_log_rows(records, keep=[*RECORD_KEY, *order]).select(
        *RECORD_KEY, F.struct(*order).alias("_pos"), *fields)
    firsts = rows.groupBy(*RECORD_KEY).agg(
        F.min("_pos").alias("_pos"), *[F.first(f).alias(f) for f in fields])
    return firsts


def with_max_seen(rows: DataFrame, pos_chunk: Column, by: Sequence[str] = ()) -> DataFrame:
    """Add ``max_seen_ts``: the largest ``ts`` of rows before each row in ``_pos``."""
    return running_aggregate(rows, by, ["_pos"], chunk=pos_chunk, value=F.col("ts"),
                             how="max", out="max_seen_ts")


def mark_late(rows: DataFrame, size_seconds: int = 30, delay_seconds: int = 5) -> DataFrame:
    """Add ``window_start`` and ``late`` from ``ts`` and ``max_seen_ts``."""
    window = F.window("ts", f"{size_seconds} seconds")
    closes_at = window.end + F.make_dt_interval(secs=F.lit(delay_seconds))
    return rows.withColumn("window_start", window.start).withColumn(
        "late", F.coalesce(closes_at <= F.col("max_seen_ts"), F.lit(False)))


def late_rows(records: DataFrame, topic: str, order: Sequence[str] = ("_file", "_row"),
              size_seconds: int = 30, delay_seconds: int = 5,
              chunk_rows: int = 1 << 20) -> DataFrame:
    """Valid records of ``topic`` that the statistics stream drops as late."""
    order = list(order)
    firsts = first_copies(records.where(F.col("topic") == topic), order, ["ts"])
    chunk = F.struct(*[F.col(f"_pos.{c}") for c in order[:-1]],
                     F.floor(F.col(f"_pos.{order[-1]}") / chunk_rows).alias("_c"))
    marked = mark_late(with_max_seen(firsts, chunk), size_seconds, delay_seconds)
    return marked.where("late").select(*RECORD_KEY, "ts", "window_start", "max_seen_ts")


def watermark_divergence(records: DataFrame, deliveries: DataFrame, topic: str, batch_rows: int = 100,
                         size_seconds: int = 30, delay_seconds: int = 5, chunk_rows: int = 1 << 16) -> DataFrame:
    """Per window, rows that are late by the rule above, and how many of them a micro-batch watermark counts.

    A stream that judges lateness by micro-batch compares the rows of batch k with the
    largest event time of batches 0 to k-2, so a large batch lets late rows in.  Batches
    hold ``batch_rows`` records, valid or not, in the order of ``delivery_seq`` of
    ``deliveries``.  Records absent there are left out.

    Both rules need a running maximum: one over records, one over the batches' maxima.
    Returns start_timestamp, dropped and still_counted for windows with late rows.
    """
    placed = deliveries.where(F.col("topic") == topic).groupBy(*RECORD_KEY).agg(F.min("delivery_seq").alias("_seq"))
    parsed = with_parsed(distinct_records(records.where(F.col("topic") == topic)))
    rows = parsed.select(*RECORD_KEY, F.when(F.col("reason").isNull(), F.col("ts")).alias("ts")).join(
        placed, list(RECORD_KEY)).select("_seq", "channel_partition", "msg_offset", "ts")
    numbered = running_aggregate(rows, [], ["_seq", "channel_partition", "msg_offset"],
                                 F.floor(F.col("_seq") / chunk_rows), F.lit(1), "sum", "_n").select("_n", "ts")
    numbered = numbered.withColumn("_batch", F.floor(F.col("_n") / batch_rows))
    seen = running_aggregate(numbered, [], ["_n"], F.floor(F.col("_n") / chunk_rows), F.col("ts"), "max",
                             "max_seen_ts")
    late = mark_late(seen.where("ts IS NOT NULL"), size_seconds, delay_seconds).where("late")
    batches = numbered.groupBy("_batch").agg(F.max("ts").alias("_top"))
    watermarks = running_aggregate(batches, [], ["_batch"], F.floor(F.col("_batch") / chunk_rows), F.col("_top"),
                                   "max", "_seen").select((F.col("_batch") + 1).alias("_batch"), "_seen")
    closes_at = F.col("window_start") + F.make_dt_interval(secs=F.lit(size_seconds + delay_seconds))
    dropped = F.coalesce(closes_at <= F.col("_seen"), F.lit(False))
    return late.join(watermarks, "_batch", "left").groupBy(F.col("window_start").alias("start_timestamp")).agg(
        F.count(F.lit(1)).alias("dropped"), F.count_if(~dropped).alias("still_counted"))
