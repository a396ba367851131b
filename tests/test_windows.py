import datetime as dt

import duckdb
import pytest

from sluice.operators import logs
from sluice.plans import logs as log_plans
from sluice.plans import oracles


def _rows(spark, pairs):
    base = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(base + dt.timedelta(seconds=s), float(ms)) for s, ms in pairs],
        "ts timestamp, request_time double")


def test_population_deviation_is_zero_for_equal_rows(spark):
    out = logs.window_stats(_rows(spark, [(1, 1001.0), (2, 1001.0), (3, 1001.0)])).collect()
    assert len(out) == 1
    assert out[0]["std_dev_request_time"] == 0.0
    assert out[0]["request_count"] == 3


def test_windows_are_epoch_aligned_and_empty_ones_absent(spark):
    out = logs.window_stats(_rows(spark, [(1, 10), (29, 20), (95, 5)])).orderBy(
        "start_timestamp").collect()
    assert [r["start_timestamp"].second + 60 * r["start_timestamp"].minute for r in out] == [0, 90]
    first = out[0]
    assert (first["request_count"], first["min_request_time"], first["max_request_time"],
            first["mean_request_time"], first["std_dev_request_time"]) == (2, 10, 20, 15, 5)
    assert first["end_timestamp"] - first["start_timestamp"] == dt.timedelta(seconds=30)


def _duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["log_lines", "offset_commits", "word_freqs"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def _same(spark_rows, duck_rows):
    def norm(row):
        return tuple(round(v, 6) if isinstance(v, float) else
                     (v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v)
                     for v in row)
    return sorted(map(norm, spark_rows)) == sorted(map(norm, duck_rows))


@pytest.mark.parametrize("name,sql", [
    ("log_window_stats", oracles.LOG_WINDOW_STATS),
    ("log_window_stats_hourly", oracles.LOG_WINDOW_STATS_HOURLY),
    ("log_window_stats_by_server", oracles.LOG_WINDOW_STATS_BY_SERVER),
    ("log_window_custom", oracles.LOG_WINDOW_CUSTOM),
    ("log_window_status_mix", oracles.LOG_WINDOW_STATUS_MIX),
    ("log_channel_resume", oracles.LOG_CHANNEL_RESUME),
    ("channel_lag", oracles.CHANNEL_LAG),
])
def test_log_jobs_match_duckdb(spark, sf01, name, sql):
    got = getattr(log_plans, name)(spark, sf01).collect()
    assert _same(got, _duck(sf01).execute(sql).fetchall())


def test_odd_tables_match_duckdb(spark, data_root):
    odd = f"{data_root}/odd"
    got = log_plans.log_window_stats(spark, odd).collect()
    assert _same(got, _duck(odd).execute(oracles.LOG_WINDOW_STATS).fetchall())


def test_quantiles_within_rank_error(spark, sf001):
    rows = logs.valid_topic_rows(log_plans._records(spark, sf001), "web01-access").collect()
    by_window = {}
    for r in rows:
        start = r["ts"].replace(second=r["ts"].second - r["ts"].second % 30, microsecond=0)
        by_window.setdefault(start, []).append(r["request_time"])
    out = log_plans.log_window_latency_quantiles(spark, sf001).collect()
    assert len(out) == len(by_window)
    for r in out:
        values = by_window[r["start_timestamp"]]
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n
