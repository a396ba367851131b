import datetime as dt
import random

from sluice.operators import bars
from sluice.operators.logs import access_log_rows, distinct_records, path_stats
from sluice.operators.trades import pair_trades
from sluice.plans import bars as bar_plans

START = dt.datetime(2024, 1, 1)


def _walked(signals):
    """Trades by going through each stock's signals one after another."""
    found, opened = [], {}
    for code, pos, time, position, close in sorted(signals):
        if position == "long":
            opened.setdefault(code, (pos, time, close))
        elif code in opened:
            start, entry, price = opened.pop(code)
            found.append((code, entry, price, time, close, pos - start, close / price - 1 if price else None))
    return found + [(code, time, price, None, None, None, None) for code, (_, time, price) in opened.items()]


def test_trades_equal_a_plain_walk(spark):
    rng = random.Random(1)
    rows = []
    for code in "ABCDE":
        for pos in sorted(rng.sample(range(1, 2000), 300)):
            rows.append((code, pos, START + dt.timedelta(minutes=pos), rng.choice(["long", "short"]),
                         rng.choice([0.0, 1.5, 2.25, 7.0])))
    rows += [("ONE", 1, START, "long", 1.0), ("NONE", 1, START, "short", 1.0)]
    table = spark.createDataFrame(rows, "stock_code string, pos long, time timestamp, position string, close double")
    # Chunks of 100 bars: most trades of a stock start in one chunk and end in another.
    got = pair_trades(table, chunk_rows=100).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_walked(rows), key=str)


def test_backtest_of_the_strategy_equals_a_walk_over_its_signals(spark, sf01):
    found = bar_plans.indicator_table(spark, sf01)
    signals = bar_plans.signals.signals(found, keep=("pos", "close")).select(
        "subject_matter", "pos", "time", "position", "close")
    got = bar_plans.signal_backtest(spark, sf01).collect()
    assert got and sorted(map(tuple, got), key=str) == sorted(_walked(map(tuple, signals.collect())), key=str)


def test_resampled_bars(spark):
    def bar(minute, *prices):
        return ("S", START + dt.timedelta(minutes=minute), *map(float, prices))

    rows = [bar(15, 5, 9, 4, 6, 10), bar(1, 1, 2, 0.5, 1.5, 20), bar(16, 7, 8, 6, 7, 1), bar(46, 3, 3, 3, 3, 3)]
    table = spark.createDataFrame(rows, "stock_code string, end_time timestamp, open double, high double, "
                                        "low double, close double, volume double")
    got = sorted(map(tuple, bars.resample(table).collect()))
    assert got == [("S", START + dt.timedelta(minutes=15), 1.0, 9.0, 0.5, 6.0, 30.0, 2),
                   ("S", START + dt.timedelta(minutes=30), 7.0, 8.0, 6.0, 7.0, 1.0, 1),
                   ("S", START + dt.timedelta(minutes=60), 3.0, 3.0, 3.0, 3.0, 3.0, 1)]


def test_resampling_keeps_volume_and_number_of_bars(spark, sf001):
    accepted = bar_plans.accepted_bars(spark, sf001)
    got = bar_plans.bar_resample(spark, sf001).selectExpr("sum(bars)", "round(sum(volume), 3)").first()
    assert tuple(got) == tuple(accepted.selectExpr("count(*)", "round(sum(volume), 3)").first())


def test_path_stats_equal_a_plain_count(spark, data_root):
    records = spark.read.parquet(f"{data_root}/odd/log_lines.parquet")
    expected = {}
    for r in distinct_records(access_log_rows(records)).collect():
        path = r.request_line
        if " " in path:
            path = path.split(" ", 1)[1].split(" ")[0].split("?")[0]
        expected.setdefault((r.topic, path), []).append(r)
    got = path_stats(records).collect()
    assert len(got) == len(expected)
    for r in got:
        rows = expected[r.topic, r.path]
        assert (r.request_count, r.error_count, r.bytes_total, r.max_request_time) == (
            len(rows), sum(x.status_code >= 500 for x in rows), sum(x.bytes_sent for x in rows),
            max(x.request_time for x in rows))
        assert abs(r.mean_request_time - sum(x.request_time for x in rows) / len(rows)) < 1e-6
