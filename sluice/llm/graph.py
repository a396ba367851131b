"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest of all it knows."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                       F.col("least").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select("b", "least")
    return least.union(moved).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: (node, component).

    ``links`` has long columns ``a`` and ``b``.  All links are moved in two
    steps per round until every component is a star around its smallest node,
    which takes a number of rounds that grows with the logarithm of its size.
    The smallest neighbour is a partial aggregate that is joined back, so no
    node needs all its neighbours in one task.  Each round is written to the
    shared checkpoint folder.
    """
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        seen, state = state, now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                                     F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first()
        if state == seen:
            stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(now.select("b", "b").distinct())
        now = stored(_smaller_to_least(_larger_to_least(now)), "links")
