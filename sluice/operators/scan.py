"""Running aggregates and bounded look-back frames that stay parallel under skew.

A window function partitioned by a key sends every row of that key to one
task.  When one key (a log topic, a bar file, a stock) can hold a large share
of all rows, that task becomes the job.  The helpers here split each key's
ordered rows into chunks and work in two levels:

* ``running_aggregate``: aggregate each chunk (map-side combined), carry the
  running total across chunks on the small per-chunk table, then finish the
  running aggregate inside each chunk and add the carry.
* ``with_halo``: for frames that look back a bounded number of rows, copy the
  last rows of each chunk into the next one, so every chunk can evaluate its
  frames alone.

Chunks are defined by an expression that never decreases along the order,
for example ``line_no div 65536`` or the row's hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                      chunk: Column, value: Column, how: str, out: str,
                      inclusive: bool = False) -> DataFrame:
    """Add ``out``: the running ``how`` (sum, max or min) of ``value``.

    The aggregate covers the rows of the same ``keys`` before this row in
    ``order`` (and the row itself when ``inclusive``).  ``chunk`` must not
    decrease along ``order`` within a key.  Rows with no earlier rows get
    NULL for max and min, and 0 for sum.

    One window pass over (keys, chunk) gives each row its running value
    inside the chunk and the chunk's total; the totals (one row per chunk)
    are carried across chunks and joined back on (keys, chunk), which the
    window output is already partitioned by.  The input is read once.
    """
    agg, combine = _AGGS[how]
    keys = list(keys)
    base = df.withColumn("_chunk", chunk).withColumn("_v", value)
    part = Window.partitionBy(*keys, "_chunk")
    inner = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    step = base.select("*", agg("_v").over(inner).alias("_inner"),
                       agg("_v").over(part).alias("_chunk_agg"))
    per_chunk = step.groupBy(*keys, "_chunk").agg(F.first("_chunk_agg").alias("_chunk_agg"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, "_chunk", agg("_chunk_agg").over(before).alias("_carry"))
    joined = step.join(carry, on=[*keys, "_chunk"], how="left")
    return joined.withColumn(out, combine(F.col("_carry"), F.col("_inner"))).drop(
        "_chunk", "_v", "_carry", "_inner", "_chunk_agg")


def with_halo(df: DataFrame, pos: str, chunk_rows: int, halo: int) -> DataFrame:
    """Split rows into chunks of ``chunk_rows`` by the 1-based position ``pos``.

    Adds ``_chunk`` and ``_halo``.  The last ``halo`` rows of every chunk are
    also emitted into the next chunk with ``_halo`` true (one pass, no
    union), so a window partitioned by (key, ``_chunk``) sees up to ``halo``
    earlier rows of the key.  Drop the halo rows after evaluating the frames.
    """
    if halo >= chunk_rows:
        raise ValueError("halo must be shorter than a chunk")
    idx = F.col(pos) - 1
    in_tail = F.pmod(idx, F.lit(chunk_rows)) >= chunk_rows - halo
    shifts = F.filter(F.array(F.lit(0), F.when(in_tail, F.lit(1))), lambda x: x.isNotNull())
    return (df.select("*", F.explode(shifts).alias("_shift"))
            .withColumn("_chunk", F.floor(idx / chunk_rows) + F.col("_shift"))
            .withColumn("_halo", F.col("_shift") == 1).drop("_shift"))
