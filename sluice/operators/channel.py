"""Log channel bookkeeping: reading a topic, consumer restart points and lag.

``offset_commits`` holds the commit log of the consumer groups: a commit
names the next offset the group will read in a partition.  The restart point
of a group in a partition is its latest commit by time, ties going to the
larger offset, even when that commit moved backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.logs import RECORD_KEY, distinct_records
from sluice.operators.scan import running_aggregate

CHANNEL_COLUMNS = ["topic", "channel_partition", "msg_offset", "arrived_at", "value"]
BROADCAST_POINTS = 100_000
PARTITION_KEY = ["topic", "channel_partition"]


def read_topic(records: DataFrame, topic: str) -> DataFrame:
    """Every record of ``topic`` once, values exactly as stored."""
    return distinct_records(records.where(F.col("topic") == topic).select(*CHANNEL_COLUMNS))


def restart_points(commits: DataFrame, group: str | None = None) -> DataFrame:
    """(group_id, topic, channel_partition, committed_offset) of the latest commit.

    The result has one row per group and partition, so its size is bounded by
    the channel layout, not by the number of records or commits.
    """
    if group is not None:
        commits = commits.where(F.col("group_id") == group)
    return commits.groupBy("group_id", *PARTITION_KEY).agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
        .alias("committed_offset"))


def resume_topic(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Records of ``topic`` at or after the group's restart point per partition."""
    points = restart_points(commits.where(F.col("topic") == topic), group).drop("group_id")
    # One row per partition of the topic; broadcast while that count is small.
    if points.count() <= BROADCAST_POINTS:
        points = F.broadcast(points)
    joined = read_topic(records, topic).join(points, PARTITION_KEY, "left")
    return joined.where(F.col("committed_offset").isNull()
                        | (F.col("msg_offset") >= F.col("committed_offset"))
                        ).select(*CHANNEL_COLUMNS)


def channel_lag(records: DataFrame, commits: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Records left to read per consumer group and partition.

    Each restart point becomes a marker placed among the partition's records
    by offset; a running count of records before each marker gives the
    records already behind it, so no range join or per-group copy of the
    records is needed.
    """
    keys = distinct_records(records.select(*RECORD_KEY))
    points = restart_points(commits)
    totals = keys.groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("_total"))

    events = keys.select(*PARTITION_KEY, "msg_offset", F.lit(1).alias("_kind"),
                         F.lit(None).cast("string").alias("group_id")).unionByName(
        points.select(*PARTITION_KEY, F.col("committed_offset").alias("msg_offset"),
                      F.lit(0).alias("_kind"), "group_id"))
    counted = running_aggregate(
        events, PARTITION_KEY, ["msg_offset", "_kind"],
        chunk=F.floor(F.col("msg_offset") / chunk_offsets),
        value=F.col("_kind").cast("long"), how="sum", out="_before")
    behind = counted.where(F.col("_kind") == 0).select(
        "group_id", *PARTITION_KEY, F.col("msg_offset").alias("committed_offset"), "_before")

    # Every group is reported for every partition.  Both lists are bounded by
    # the channel configuration, so they are gathered on a single row and
    # paired there.
    part_type = "struct<topic:string,channel_partition:int>"
    lists = commits.select("group_id", F.lit(None).cast(part_type).alias("_part")).unionByName(
        totals.select(F.lit(None).cast("string").alias("group_id"),
                      F.struct(*PARTITION_KEY).cast(part_type).alias("_part")))
    pairs = (lists.agg(F.collect_set("group_id").alias("_groups"),
                       F.collect_set("_part").alias("_parts"))
             .select(F.explode("_groups").alias("group_id"), "_parts")
             .select("group_id", F.explode("_parts").alias("_p"))
             .select("group_id", "_p.topic", "_p.channel_partition"))

    out = (pairs.join(totals, PARTITION_KEY, "left")
           .join(behind, ["group_id", *PARTITION_KEY], "left"))
    return out.select(
        "group_id", *PARTITION_KEY, "committed_offset",
        (F.col("_total") - F.coalesce(F.col("_before"), F.lit(0))).cast("bigint").alias("lag"))
