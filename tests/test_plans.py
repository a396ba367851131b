"""Plan checks: filters reach the scan, no Python in the batch log and signal paths."""

import contextlib
import datetime as dt
import io

from sluice.functions.report import signal_report
from sluice.operators import indicators
from sluice.plans import bars as bar_plans
from sluice.plans import logs as log_plans


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_log_window_stats_pushes_topic_and_prunes_columns(spark, sf001):
    plan = _plan(log_plans.log_window_stats(spark, sf001))
    assert "EqualTo(topic,web01-access)" in plan
    assert "arrived_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert plan.count("Exchange") <= 4
    assert "Python" not in plan and "ArrowEval" not in plan


def test_signal_path_has_no_python(spark, sf001):
    plan = _plan(bar_plans.trading_signals(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_frames_list_closes_oldest_first(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("S", base + dt.timedelta(minutes=i), i + 1, float(i), float(i), float(i))
            for i in range(50)]
    series = spark.createDataFrame(rows, "stock_code string, end_time timestamp, pos long, "
                                         "high double, low double, close double")
    out = {r["end_time"]: r for r in indicators.bar_frames(series).collect()}
    first, tenth, last = out[base], out[base + dt.timedelta(minutes=9)], \
        out[base + dt.timedelta(minutes=49)]
    assert (first["frame_size"], first["closes"]) == (1, [0.0])
    assert (tenth["frame_size"], tenth["closes"]) == (10, [float(i) for i in range(10)])
    assert last["frame_size"] == 43 and last["closes"] == [float(i) for i in range(7, 50)]


def test_report_text(spark):
    rows = [(dt.datetime(2023, 3, 1, 1, 32), "+08:00", "UP", "long"),
            (dt.datetime(2023, 3, 1, 1, 32, 5, 250000), "Asia/Shanghai", "DN", "short"),
            (dt.datetime(2023, 3, 1, 1, 32, 0, 123456), "Z", "ZZ", "long")]
    df = spark.createDataFrame(rows, "time timestamp, zone string, s string, p string")
    out = [r[0] for r in df.select(signal_report(df.time, df.zone, df.s, df.p)).collect()]
    assert out[0] == ("Trading signal{\n  Time: 2023-03-01T09:32+08:00\n  Subject matter: UP\n"
                      "  Position: long\n}")
    assert "  Time: 2023-03-01T09:32:05.250+08:00[Asia/Shanghai]\n" in out[1]
    assert "  Time: 2023-03-01T01:32:00.123456Z\n" in out[2]
