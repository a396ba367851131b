"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words by its weight.  A source's documents
are taken at the rate target / size: all of them as often as the whole part of
the rate says, and once more those that a sample picks.

The sample is drawn by the cube method.  Every document starts with the fraction
of the rate as its chance.  Chances then move in directions that change neither
the sum of chances nor the sum of chance times words, until all but two are 0 or
1.  So both the number of documents and of words stay as they were.  With two
totals to keep, three documents always leave a direction to move in.

Documents are dealt into blocks of bounded size, also within one large source.
What a block leaves open is dealt into blocks again, until one block per source
is left.  Its last two documents are rounded to come nearest to the target.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm import words as w
from sluice.llm.tables import carrying, content_key, stored

BLOCK_ROWS = 1000
BLOCK_WORDS = 2_000_000
BROADCAST_SOURCES = 100_000


def balance(size: list[float], chance: list[float], last: bool,
            rng: np.random.Generator) -> list[float]:
    """Move chances to 0 or 1, keeping their sum and their sum weighted by size.

    Leaves up to two open, unless ``last`` is set.
    """
    chance, draws = list(chance), rng.random(len(size) + 1).tolist()
    waiting = [i for i, x in enumerate(chance) if 0 < x < 1][::-1]
    live: list[int] = []
    while True:
        while waiting and len(live) < 3:
            live.append(waiting.pop())
        if len(live) < 3:
            break
        a, b, c = (size[i] for i in live)
        way = (c - b, a - c, b - a) if (a != b or b != c) else (1, -1, 0)
        ahead = min((1 - chance[i] if u > 0 else chance[i]) / abs(u)
                    for i, u in zip(live, way) if u)
        back = min((chance[i] if u > 0 else 1 - chance[i]) / abs(u)
                   for i, u in zip(live, way) if u)
        move = ahead if draws.pop() * (ahead + back) < back else -back
        for i, u in zip(live, way):
            x = chance[i] + move * u
            chance[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        live = [i for i in live if 0 < chance[i] < 1]
    if last and live:
        want = sum(size[i] * chance[i] for i in live)
        count = sum(chance[i] for i in live)
        picks = [[k >> j & 1 for j in range(len(live))] for k in range(1 << len(live))]
        best = min(picks, key=lambda p: (abs(sum(size[i] * x for i, x in zip(live, p)) - want),
                                         abs(sum(p) - count)))
        for i, x in zip(live, best):
            chance[i] = float(x)
    return chance


def _balance_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("_key", "ascending"), ("size", "ascending")])
    first = block.slice(0, 1).to_pylist()[0]
    rng = np.random.default_rng([first["rank"], first["block"], first["blocks"]])
    chance = balance(block.column("size").to_pylist(), block.column("chance").to_pylist(),
                     first["blocks"] == 1, rng)
    at = block.schema.get_field_index("chance")
    return block.set_column(at, "chance", pa.array(chance, pa.float64()))


def _sizes(text: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.slices(batch, text):
                yield pa.record_batch([*part.columns[:3], np.diff(w.split(texts).first)],
                                      ["_key", "source", "_row", "size"])
    return count


def targets(sources: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Add ``rank`` and ``target`` to sources (source, source_size, n).

    Sources in order of their name, null last, have the weights in turn.  They
    share ``total`` times all words by weight.  No target exceeds ``most`` times
    its source; what is over is shared again among the others.  ``sources`` has
    one row per source, which is sorted in one task.
    """
    ranked = sources.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("rank") % len(weights) + 1).cast("int")).cast("double")
    ranked = ranked.select("*", weight.alias("weight"), (F.col("source_size") * most).alias("cap"))
    # Sources reach their cap in order of cap / weight.  The level is the common
    # words per weight of those that stay below it.
    fill = F.col("cap") / F.col("weight")
    by_fill = Window.orderBy(fill, "rank")
    open_from = ranked.select(
        fill.alias("fill"), "rank",
        ((F.sum("source_size").over(Window.partitionBy()) * total
          - F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0.0)))
         / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))).alias("level"))
    level = open_from.where("level <= fill").agg(F.min_by("level", F.struct("fill", "rank"))
                                                 .alias("level"))
    return ranked.join(F.broadcast(level)).select(
        "source", "source_size", "n", "rank",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5,
        most: float = 2.0, row_id: str = "doc_id", text: str = "text",
        source: str = "source", keep: Sequence[str] | None = None) -> DataFrame:
    """Decide how often each row is taken.

    Returns ``_row`` (a struct of all columns, or of those in ``keep``), ``size`` (words of
    the text; null has none), ``source_size``, ``target`` (both of the row's source) and
    ``copies``, which is at most ``most`` rounded up.  Rows without words count
    as documents of size 0.  Results depend on ids and texts only, so reruns agree.

    Each text is read once.  Without the text in ``keep``, only its size goes on from there.
    """
    columns = keep or ["*"]
    kept = docs.select(*columns)
    own = [] if text in kept.columns else [F.col(text).alias("_text")]
    rows = docs.select(content_key(row_id, text).alias("_key"), F.col(source).alias("source"),
                       F.struct(*columns).alias("_row"), *own)
    rows = rows.mapInArrow(_sizes("_text" if own else f"_row.{text}"),
                           carrying(kept.schema, "_key long, source string, _row, size long"))
    return _taken(stored(rows, "sizes"), kept.schema, weights, total, most)


def _taken(rows: DataFrame, kind: T.StructType, weights: tuple[float, ...], total: float,
           most: float) -> DataFrame:
    counted = stored(rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")), "source-sizes")
    sources = stored(targets(counted, weights, total, most), "sources").alias("s")
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("source_size") / BLOCK_WORDS,
                               F.lit(1)))
    now = rows.alias("d").join(sources, F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "_key", "_row", "size", "source_size", "target", F.col("rank").cast("long").alias("rank"),
        F.floor(rate).alias("copies"), (rate - F.floor(rate)).alias("chance"),
        blocks.cast("long").alias("blocks"))
    schema = carrying(kind, "_key long, _row, size long, source_size long, target double, rank long, "
                            "copies long, chance double, blocks long, block long")
    done = []
    while True:
        now = now.withColumn("block", F.pmod(F.xxhash64("_key", "blocks"), "blocks"))
        now = stored(now.groupBy("rank", "block").applyInArrow(_balance_block, schema), "mix")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(now.where(~is_open))
        more = now.agg(F.max("blocks")).first()[0]
        if more is None or more == 1:
            break
        # Each block leaves two documents at most.
        now = now.where(is_open).drop("block").withColumn(
            "blocks", F.ceil(F.col("blocks") * 2 / BLOCK_ROWS).cast("long"))
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out.select("_row", "size", "source_size", "target",
                      (F.col("copies") + F.col("chance").cast("long")).alias("copies"))
