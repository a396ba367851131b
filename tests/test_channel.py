import datetime as dt

from sluice.operators import channel

T0 = dt.datetime(2026, 12, 31, 23, 59)


def _records(spark, rows):
    return spark.createDataFrame(
        [(off, "web01-access", part, at, val) for part, off, at, val in rows],
        "msg_offset long, topic string, channel_partition int, arrived_at timestamp, value string")


def test_restart_points_take_latest_commit(spark):
    commits = spark.createDataFrame([
        ("stats-web", "web01-access", 0, 5, T0),
        ("stats-web", "web01-access", 0, 2, T0 + dt.timedelta(minutes=1)),   # moved backwards
        ("stats-web", "web01-access", 1, 3, T0),
        ("stats-web", "web01-access", 1, 4, T0),                             # same time: larger wins
        ("archive-web", "web01-access", 0, 1, T0),
    ], "group_id string, topic string, channel_partition int, committed_offset long, "
       "committed_at timestamp")
    records = _records(spark, [(p, o, T0, f"{p}-{o}") for p in (0, 1, 2) for o in range(6)]
                       + [(0, 3, T0, "0-3")])  # a repeated record
    resumed = sorted((r["channel_partition"], r["msg_offset"])
                     for r in channel.resume_topic(records, commits, "stats-web",
                                                   "web01-access").collect())
    assert resumed == [(0, 2), (0, 3), (0, 4), (0, 5), (1, 4), (1, 5)] + [(2, o) for o in range(6)]
    lag = {(r["group_id"], r["channel_partition"]): (r["committed_offset"], r["lag"])
           for r in channel.channel_lag(records, commits).collect()}
    assert lag[("stats-web", 0)] == (2, 4) and lag[("stats-web", 1)] == (4, 2)
    assert lag[("stats-web", 2)] == (None, 6) and lag[("archive-web", 1)] == (None, 6)
    assert lag[("archive-web", 0)] == (1, 5) and len(lag) == 6
