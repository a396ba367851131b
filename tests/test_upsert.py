import datetime as dt

from sluice.operators.upsert import VersionedTable, merge_window_stats
from sluice.session import fresh_folder


def _stats(spark, rows):
    base = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=s + 30), n, 1.0, 2.0, 1.5, 0.5)
         for s, n in rows],
        "start_timestamp timestamp, end_timestamp timestamp, request_count long, "
        "min_request_time double, max_request_time double, mean_request_time double, "
        "std_dev_request_time double")


def test_upsert_replaces_and_is_idempotent(spark):
    table = VersionedTable(spark, fresh_folder(spark, "upsert-test"))
    first = _stats(spark, [(0, 1)])
    table.create_if_absent(first.selectExpr("7L AS id", "*"))
    batch = _stats(spark, [(0, 5), (30, 6)])
    table.upsert(batch)
    table.upsert(batch)
    rows = sorted((r["id"], r["request_count"]) for r in table.read().collect())
    assert rows == [(7, 5), (8, 6)]


def test_stopped_write_is_invisible(spark):
    table = VersionedTable(spark, fresh_folder(spark, "upsert-test"))
    table.create_if_absent(_stats(spark, [(0, 1)]).selectExpr("1L AS id", "*"))
    batch = _stats(spark, [(30, 2), (60, 3)])
    table.stage(merge_window_stats(table.read(), batch).where("id = 1"))
    assert table.read().count() == 1
    table.upsert(batch)
    assert sorted(r["id"] for r in table.read().collect()) == [1, 2, 3]


def test_upsert_computes_the_new_rows_once(spark, tmp_path):
    rows = _stats(spark, [(0, 1), (30, 2)])

    def noted(batches):
        for batch in batches:
            with open(f"{tmp_path}/read", "a") as f:
                f.write("x" * len(batch))
            yield batch

    table = VersionedTable(spark, fresh_folder(spark, "upsert-test"))
    table.upsert(rows.mapInPandas(noted, rows.schema))
    assert table.read().count() == 2
    assert (tmp_path / "read").read_text() == "xx"
