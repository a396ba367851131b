"""Access-log ingestion and event-time window statistics (batch).

Records come from the log channel with columns ``topic``,
``channel_partition``, ``msg_offset``, ``arrived_at`` and ``value``.  Rows
equal in (topic, channel_partition, msg_offset) are copies of one record
delivered more than once; every job counts a record once.

Parsing is a narrow projection.  Deduplication is one shuffle on the record
key of a few narrow columns, and the window aggregation is combined map-side,
so its shuffle carries one partial row per window and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.accesslog import PARSED_FIELDS, with_log_fields

RECORD_KEY = ["topic", "channel_partition", "msg_offset"]

STATS_COLUMNS = ["start_timestamp", "end_timestamp", "request_count", "min_request_time",
                 "max_request_time", "mean_request_time", "std_dev_request_time"]


def distinct_records(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per record key; copies of a record are identical.

    Rows that are joined ``by`` some columns next are shuffled and sorted by these, so the join does neither again.
    """
    keyed = with_record_key(df)
    if not by:
        return keyed.dropDuplicates(RECORD_KEY)
    keys = [*by, *RECORD_KEY]
    return keyed.repartition(*by).groupBy(*keys).agg(*[F.first(c).alias(c) for c in df.columns if c not in keys])


def with_record_key(df: DataFrame) -> DataFrame:
    """Fail on records without a full key: they would all pass for copies of one record."""
    missing = F.concat(F.lit("log record without "), F.lit(", ".join(RECORD_KEY)))
    whole = F.col("topic").isNotNull() & F.col("channel_partition").isNotNull()
    return df.withColumn("msg_offset", F.when(whole & F.col("msg_offset").isNotNull(),
                                              F.col("msg_offset")).otherwise(
        F.raise_error(missing).cast("long")))


def with_parsed(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed fields and ``reason`` (NULL for a valid line)."""
    return with_log_fields(df, value_col)


def access_log_rows(df: DataFrame, keep: Sequence[str] = RECORD_KEY,
                    on_error: str = "drop") -> DataFrame:
    """Typed access-log rows of the valid lines of ``df``.

    ``on_error`` is ``"drop"`` (invalid lines are left out; see
    ``access_log_rejects`` for them) or ``"fail"`` (the first invalid line
    stops the job with its reason).
    """
    parsed = with_parsed(df)
    if on_error == "fail":
        check = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid access-log line: "), F.col("reason"))))
        # The check is part of a kept column, so column pruning cannot remove
        # it, and no filter runs before it.
        return parsed.withColumn("ip_address", F.when(check, F.col("ip_address"))).select(
            *keep, *PARSED_FIELDS)
    if on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parsed.where(F.col("reason").isNull()).select(*keep, *PARSED_FIELDS)


def access_log_rejects(df: DataFrame, keep: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Lines that fail validation, unchanged, with the reason."""
    return with_parsed(df).where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def window_stats(rows: DataFrame, size: str = "30 seconds", by: Sequence[str] = (),
                 measures: dict[str, Column] | None = None,
                 time_col: str = "ts", value_col: str = "request_time") -> DataFrame:
    """Latency statistics per epoch-aligned tumbling window of ``size``.

    One row per (``by``, window) holding at least one row: request count,
    minimum, maximum and mean latency and its population standard deviation
    (0 for one row).  ``measures`` adds named aggregate columns computed over
    the same rows.
    """
    extra = [col.alias(name) for name, col in (measures or {}).items()]
    latency = F.col(value_col)
    grouped = rows.groupBy(*by, F.window(time_col, size).alias("_w")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.min(latency).alias("min_request_time"),
        F.max(latency).alias("max_request_time"),
        F.avg(latency).alias("mean_request_time"),
        F.stddev_pop(latency).alias("std_dev_request_time"),
        *extra)
    return grouped.select(
        *by, F.col("_w.start").alias("start_timestamp"), F.col("_w.end").alias("end_timestamp"),
        "request_count", "min_request_time", "max_request_time", "mean_request_time",
        F.greatest(F.col("std_dev_request_time"), F.lit(0.0)).alias("std_dev_request_time"),
        *(measures or {}).keys())


def valid_topic_rows(records: DataFrame, topic: str | None,
                     fields: Sequence[str] = ("ts", "request_time")) -> DataFrame:
    """Valid, deduplicated rows of one topic (all topics when ``topic`` is None).

    Lines are parsed before deduplication so the shuffle moves only the key
    and the requested fields, not the raw text.
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    rows = access_log_rows(records, keep=RECORD_KEY).select(*RECORD_KEY, *fields)
    return distinct_records(rows)


def status_mix(rows: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Request counts per window by status class (2xx, 3xx, 4xx, 5xx, other)."""
    status = F.col("status_code")

    def in_range(lo: int, hi: int) -> Column:
        return F.count_if(status.between(lo, hi)).cast("bigint")

    out = rows.groupBy(F.window("ts", size).alias("_w")).agg(
        in_range(200, 299).alias("n_2xx"), in_range(300, 399).alias("n_3xx"),
        in_range(400, 499).alias("n_4xx"), in_range(500, 599).alias("n_5xx"),
        F.count_if(~status.between(200, 599)).cast("bigint").alias("n_other"))
    return out.select(F.col("_w.start").alias("start_timestamp"),
                      "n_2xx", "n_3xx", "n_4xx", "n_5xx", "n_other")


def latency_quantiles(rows: DataFrame, size: str = "30 seconds",
                      quantiles: Sequence[float] = (0.5, 0.95, 0.99),
                      accuracy: int = 10000) -> DataFrame:
    """Approximate latency quantiles per window; rank error about 1/accuracy."""
    names = [f"p{round(q * 100):d}" for q in quantiles]
    out = rows.groupBy(F.window("ts", size).alias("_w")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.percentile_approx("request_time", list(quantiles), accuracy).alias("_q"))
    return out.select(F.col("_w.start").alias("start_timestamp"), "request_count",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_clients(rows: DataFrame, size: str = "30 seconds", rsd: float = 0.01) -> DataFrame:
    """Request count and estimated distinct client addresses per window (HyperLogLog++)."""
    out = rows.groupBy(F.window("ts", size).alias("_w")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.approx_count_distinct("ip_address", rsd).alias("distinct_clients"))
    return out.select(F.col("_w.start").alias("start_timestamp"), "request_count",
                      "distinct_clients")


def request_path() -> Column:
    """What follows the first space of the request line, up to the next space or question mark.

    A request line without a space is a path itself.
    """
    return F.when(F.col("request_line").contains(" "),
                  F.regexp_extract("request_line", "^[^ ]* ([^ ?]*)", 1)).otherwise(F.col("request_line"))


def path_stats(records: DataFrame) -> DataFrame:
    """Requests, server errors, bytes and latency per topic and request path, compared as written."""
    rows = access_log_rows(records).select(*RECORD_KEY, request_path().alias("path"), "status_code", "bytes_sent",
                                           "request_time")
    return distinct_records(rows).groupBy("topic", "path").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col("status_code") >= 500).cast("bigint").alias("error_count"),
        F.sum(F.col("bytes_sent").cast("bigint")).alias("bytes_total"),
        F.avg("request_time").alias("mean_request_time"), F.max("request_time").alias("max_request_time"))
