"""Words that texts use but a dictionary lacks, found from how strings of Han characters occur.

A string is taken for a word if it is frequent, if its parts stand together far more
often than by chance, and if many different characters stand before and after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.text import HAN_RUN
from sluice.tables import written

#: A task cuts runs of so many characters in all into strings, which bounds what it counts at once.
TASK_CHARACTERS = 1_000_000


def _strings(runs: DataFrame, longest: int) -> DataFrame:
    """Every string of up to ``longest`` characters at each place of each run, with its neighbours: times, s, before, after.

    A space stands for the start or the end of the run.  Each place is cut out of its run once, with
    no more around it than is needed, so long runs take time in proportion to their length.
    """
    framed = F.concat(F.lit(" "), "run", F.lit(" "))
    places = runs.select("times", F.explode(F.regexp_extract_all(
        framed, F.lit(f"(?=(.{{3,{longest + 2}}}))"), F.lit(1))).alias("_p"))
    return places.select("times", "_p", F.explode(F.sequence(F.lit(1), F.length("_p") - 2)).alias("_n")).selectExpr(
        "times", "substring(_p, 2, _n) AS s", "left(_p, 1) AS before", "substring(_p, _n + 2, 1) AS after")


def new_words(texts: DataFrame, dictionary: DataFrame, longest: int = 4, min_uses: int = 5, min_kinds: int = 3,
              min_cohesion: float = 30.0) -> DataFrame:
    """New words of the column ``raw``: word, uses, left_kinds, right_kinds and cohesion.

    Equal texts count once.  The kinds are the different characters before and after the
    word, where each start or end of a run of Han characters counts as one of its own.
    Cohesion is how many times more often the word occurs than its parts would meet by
    chance, for the cut into two parts that gives the least.
    """
    runs = written(texts.select("raw").distinct().select(
        F.explode(F.regexp_extract_all("raw", F.lit(HAN_RUN), F.lit(0))).alias("run")).groupBy("run").agg(
        F.count(F.lit(1)).alias("times")), "runs")
    length = runs.agg(F.sum(F.length("run") * F.col("times"))).first()[0] or 0
    # Spark sizes tasks by the bytes they read, but each character gives several strings.
    if length > TASK_CHARACTERS * runs.sparkSession.sparkContext.defaultParallelism:
        runs = runs.repartition(length // TASK_CHARACTERS + 1)

    # The parts of a word are used at least as often as the word, so rare strings are needed no more.
    counts = written(_strings(runs, longest).groupBy("s").agg(F.sum("times").alias("uses")).where(
        F.col("uses") >= min_uses), "strings")
    found = counts.where(F.length("s") > 1).withColumnRenamed("s", "word")
    found = found.join(dictionary.select("word"), "word", "left_anti")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("cut")).select(
        "*", F.expr("left(word, cut)").alias("a"), F.expr("substring(word, cut + 1)").alias("b"))
    parts = counts.where(F.length("s") < longest)
    cuts = cuts.join(parts.select(F.col("s").alias("a"), F.col("uses").alias("_a")), "a").join(
        parts.select(F.col("s").alias("b"), F.col("uses").alias("_b")), "b")
    chance = F.col("_a").cast("double") * F.col("_b")
    close = written(cuts.groupBy("word", "uses").agg(
        F.min(F.col("uses").cast("double") * length / chance).alias("cohesion")).where(
        F.col("cohesion") >= min_cohesion), "close-strings")

    def kinds(side: str):
        edge = F.col(side) == " "
        return F.count_distinct(F.when(~edge, F.col(side))) + F.sum(F.when(edge, F.col("times")).otherwise(0))

    # Only strings that hold together need their neighbours counted.
    around = _strings(runs, longest).where(F.length("s") > 1).join(close, F.col("s") == F.col("word"))
    return around.groupBy("word", "uses", "cohesion").agg(
        kinds("before").alias("left_kinds"), kinds("after").alias("right_kinds")).where(
        (F.col("left_kinds") >= min_kinds) & (F.col("right_kinds") >= min_kinds)).select(
        "word", "uses", "left_kinds", "right_kinds", "cohesion")
