import datetime as dt

from sluice.operators import bars

# A made-up bar file: comments, a header, two blocks of two stocks.
FILE = ["# comment", "Bar period:\t1min", "",
        "2023-03-01T09:30+08:00", "UP\t10\t10\t9\t10\t100", "DN\t20\t21\t20\t20\t100", "",
        "2023-03-01T09:31:00+08:00", "UP\t10\t20\t10\t11\t150", "DN\t20\t20\t10\t19\t150", ""]


def _lines(spark, files):
    rows = [(fid, i + 1, line) for fid, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id long, line_no int, line string")


def test_sample_file_gives_four_bars(spark):
    out = bars.parse_bars(_lines(spark, {1: FILE})).orderBy("line_no").collect()
    assert len(out) == 4
    assert [r["stock_code"] for r in out] == ["UP", "DN", "UP", "DN"]
    assert out[0]["end_time"] == dt.datetime(2023, 3, 1, 1, 31)
    assert out[2]["end_time"] == dt.datetime(2023, 3, 1, 1, 32)
    assert out[0]["zone"] == "+08:00" and out[0]["period_seconds"] == 60
    assert (out[3]["open"], out[3]["high"], out[3]["low"], out[3]["close"]) == (20, 20, 10, 19)


def test_accepted_variants(spark):
    variants = {
        2: ["Bar period:\t1sec", "", "2023-03-01T09:30+08:00[Asia/Shanghai]", "A\t1\t1\t1\t1\t1"],
        3: ["Bar period:\t15min\r", "\r", "2023-03-01T09:30Z\r", "A\t1\t1\t1\t1\t1\r", "\r"],
        4: ["Bar period:\t1min", "", "", "2023-03-01T09:30+08:00", "# inside", "A\t1\t1\t1\t1\t1"],
    }
    out = {r["file_id"]: r for r in bars.parse_bars(_lines(spark, variants)).collect()}
    assert out[2]["zone"] == "Asia/Shanghai" and out[2]["end_time"] == dt.datetime(2023, 3, 1, 1, 30, 1)
    assert out[3]["zone"] == "Z" and out[3]["end_time"] == dt.datetime(2023, 3, 1, 9, 45)
    assert out[4]["end_time"] == dt.datetime(2023, 3, 1, 1, 31)
    assert bars.bar_rejects(_lines(spark, variants)).count() == 0


def test_rejected_variants(spark):
    bad = {
        5: ["Bar period:\t5min"],
        6: ["Bar period: 1min"],
        7: ["Bar period:\t1min", "", "2023-03-01T09:30+08:00", "A\t1\t1\t1\t1", "B\t1\t1\t1\t1\t1\t1",
            "C\t1\tN/A\t1\t1\t1"],
        8: ["Bar period:\t1min", "", "2023-03-01T09:30", "A\t1\t1\t1\t1\t1"],
        9: ["Bar period:\t1min", "", "2023-03-01T09:30+08:00", ""],
        10: ["2023-03-01T09:30+08:00", "A\t1\t1\t1\t1\t1"],
    }
    lines = _lines(spark, bad)
    assert bars.parse_bars(lines).count() == 0
    rejected = {(r["file_id"], r["line_no"]) for r in bars.bar_rejects(lines).collect()}
    assert rejected == {(5, 1), (6, 1), (7, 4), (7, 5), (7, 6), (8, 3), (8, 4), (9, 3), (10, 2)}


def test_blocks_and_periods(spark):
    lines = _lines(spark, {1: FILE, 2: ["   ", "", "2023-03-01T09:30+08:00", "A\t1\t1\t1\t1\t1"]})
    blocks = {(r["file_id"], r["first_line_no"]): r for r in bars.cut_blocks(lines).collect()}
    assert set(blocks) == {(1, 2), (1, 4), (1, 8), (2, 3)}
    assert blocks[(1, 4)]["text"] == "2023-03-01T09:30+08:00\nUP\t10\t10\t9\t10\t100\nDN\t20\t21\t20\t20\t100"
    periods = {(r["file_id"], r["first_line_no"]): r["period_seconds"]
               for r in bars.period_blocks(lines).collect()}
    assert periods == {(1, 4): 60, (1, 8): 60, (2, 3): None}


def test_repeated_block_is_out_of_order(spark):
    repeated = FILE + FILE[3:7]
    checked = bars.order_check(bars.parse_bars(_lines(spark, {1: repeated}))).orderBy("line_no")
    assert [r["in_order"] for r in checked.collect()] == [True] * 4 + [False] * 2
