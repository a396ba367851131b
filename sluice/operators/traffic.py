"""Visits of clients, and requests in progress at once, from access-log records.

Both are running aggregates in two levels, so one client or server that causes a
large share of all requests is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.logs import RECORD_KEY, access_log_rows, distinct_records, request_path
from sluice.operators.scan import running_aggregate
from sluice.tables import written

HOUR_US = 3_600_000_000
#: Requests count as no longer than this, about 3,000 years, which keeps times within 64 bits.
LONGEST_MS = 1e14


def client_sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a client's requests over all topics without a break of more than the gap.

    A client is an address with a user agent, both as written.
    """
    client, gap = ["ip_address", "user_agent"], gap_minutes * 60_000_000
    by_slot = [*client, "slot"]
    # Requests of one slot are less than the gap apart, so visits consist of whole slots.
    at = F.unix_micros("ts")
    rows = written(access_log_rows(records).select(
        *RECORD_KEY, *client, "ts", (at - F.pmod(at, F.lit(max(gap, 1)))).alias("slot"), request_path().alias("path"),
        "status_code", "bytes_sent"), "requests")
    slots = written(rows.groupBy(*by_slot).agg(F.min("ts").alias("first"), F.max("ts").alias("last")).withColumn(
        "id", F.monotonically_increasing_id()), "slots")
    # However busy a client is, its slots are few.
    seen = running_aggregate(slots, client, ["slot"], F.year("first"), F.col("last"), "max", "_last")
    pause = F.unix_micros("first") - F.unix_micros("_last")
    opening = F.when(F.coalesce(pause > gap, F.lit(True)), F.struct(F.col("first").alias("started_at"), "id"))
    visits = written(running_aggregate(seen, client, ["slot"], F.year("first"), opening, "max", "_visit",
                                       inclusive=True).select(
        *by_slot, "last", "id", "_visit.started_at", F.col("_visit.id").alias("visit")), "visits")
    placed = distinct_records(rows.drop("ts"), by_slot).join(visits.select(*by_slot, "last", "visit"), by_slot)
    found = placed.groupBy("visit").agg(
        F.max("last").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
        F.count_distinct("topic").alias("servers"), F.count_distinct("path").alias("paths"),
        F.count_if(F.col("status_code") >= 500).alias("error_count"),
        F.sum(F.col("bytes_sent").cast("bigint")).alias("bytes_total"))
    return visits.where("id = visit").select(*client, "started_at", "visit").join(found, "visit").drop("visit")


def concurrency(records: DataFrame, size_seconds: int = 30) -> DataFrame:
    """Per topic and window with log lines, the peak and the mean number of requests in progress.

    A line is logged when its request ends, so a request is in progress from
    ``ts`` less its latency, in whole milliseconds, up to ``ts``.  Each request gives
    two changes of the number in progress, however many windows it spans.
    """
    size = size_seconds * 1_000_000
    rows = distinct_records(access_log_rows(records).select(*RECORD_KEY, "ts", "request_time"))
    end = F.unix_micros("ts")
    took = F.round(F.least("request_time", F.lit(LONGEST_MS))).cast("bigint") * 1000

    def change(at, by, window):
        return F.struct(at.alias("at"), F.lit(by).alias("by"), F.lit(window).alias("window"))

    changes = F.array(change(end - F.pmod(end, F.lit(size)), 0, True), F.when(took > 0, change(end - took, 1, False)),
                      F.when(took > 0, change(end, -1, False)))
    steps = rows.select("topic", F.explode(F.array_compact(changes)).alias("_c")).groupBy("topic", "_c.at").agg(
        F.sum("_c.by").alias("by"), F.max("_c.window").alias("window"))
    active = running_aggregate(steps, ["topic"], ["at"], F.floor(F.col("at") / HOUR_US), F.col("by"), "sum", "active",
                               inclusive=True)
    # The number at the window's start holds for all of it, each later change for the rest of it.
    start = F.col("at") - F.pmod("at", F.lit(size))
    busy = F.when(F.col("at") == start, F.col("active") * size).otherwise(F.col("by") * (start + size - F.col("at")))
    return active.groupBy("topic", F.timestamp_micros(start).alias("start_timestamp")).agg(
        F.max("active").alias("peak"), (F.sum(busy) / size).alias("mean_in_progress"),
        F.max("window").alias("_listed")).where("_listed").drop("_listed")
