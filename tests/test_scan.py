import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators.scan import running_aggregate


def test_running_aggregates_equal_plain_windows(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), i, rng.randint(-50, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    w = Window.partitionBy("k").orderBy("o")
    for how, fn in (("sum", F.sum), ("max", F.max), ("min", F.min)):
        for inclusive in (False, True):
            frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
            expected = df.select("k", "o", fn("v").over(frame).alias("x"))
            if how == "sum":
                expected = expected.fillna(0, ["x"])
            got = running_aggregate(df, ["k"], ["o"], chunk=F.floor(F.col("o") / 37),
                                    value=F.col("v"), how=how, out="x", inclusive=inclusive)
            assert sorted(got.select("k", "o", "x").collect()) == sorted(expected.collect())
