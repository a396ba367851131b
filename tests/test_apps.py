from pyspark.sql import functions as F

from sluice import apps
from sluice.operators import bars, indicators, signals
from sluice.session import fresh_folder
from sluice.tables import read_table


def test_trading_signal_entry_point(spark, sf001):
    root = fresh_folder(spark, "apps-test")
    lines = read_table(spark, sf001, "bar_lines")
    texts = lines.groupBy("file_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
        "\n").alias("text"))
    for r in texts.select("file_id").orderBy("file_id").collect():
        texts.where(F.col("file_id") == r["file_id"]).select("text").coalesce(1).write.text(
            f"{root}/bars/desk_{r['file_id']:06d}")
    query = apps.start_trading_signals(spark, f"{root}/bars", f"{root}/out", f"{root}/state",
                                       roll_seconds=1)
    query.processAllAvailable()
    for q in spark.streams.active:
        q.processAllAvailable()
        q.stop()
    got = spark.read.parquet(f"{root}/out/rows").select("time", "zone", "subject_matter",
                                                         "position")
    batch = signals.signals(indicators.bar_indicators(bars.accepted_series(bars.parse_bars(lines))))
    assert sorted(got.collect()) == sorted(batch.collect())
    rejects = spark.read.parquet(f"{root}/out/rejects").count()
    assert rejects == bars.bar_rejects(lines).count()


def test_command_line_needs_a_job():
    import pytest
    with pytest.raises(SystemExit):
        apps.main([])
