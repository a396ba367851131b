"""Single bad inputs, all made up, must neither stop a job nor pass as valid."""

import pytest
from pyspark.sql import functions as F

from sluice.functions.bartext import start_time
from sluice.operators.indicators import level_code
from sluice.operators.text import json_text
from sluice.sources.files import _strip


def test_text_after_a_json_value_is_invalid(spark):
    bodies = {'{"raw":"a"}': True, ' {"raw":"a"}\n': True, '{"raw":"a"}]': False,
              '{"raw":"a"}] junk': False, '{"raw":"a"},0]': False, '{"raw":"a"} x': False}
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.j.valid for r in rows.select("body", json_text(F.col("body")).alias("j"))
            .collect()} == bodies


def test_unknown_region_is_no_start_time(spark):
    lines = {"2027-01-01T09:30+08:00[Asia/Shanghai]": True, "2027-01-01T09:30:15+08:00": True,
             "2027-01-01T09:30+08:00[Foo/Bar]": False, "2027-01-01T09:30:15.5Z[Nowhere]": False}
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.t.ts is not None for r in
            rows.select("line", start_time(F.col("line")).alias("t")).collect()} == lines


@pytest.mark.parametrize("price, code", [(1e15, 1), (1e21, 1), (1e30, 2)])
def test_large_prices_do_not_stop_indicators(spark, price, code):
    row = spark.createDataFrame([(price, 0.0, price)], "close double, lo double, hi double")
    assert row.select(level_code(F.col("close"), F.col("lo"), F.col("hi"), 80)).first()[0] == code


def test_no_break_space_is_no_white_space():
    assert _strip(" x \r") == " x"
