"""How text filters interact: what each of them removes, in every order they can be applied.

Five filters judge each text: few words (A), few distinct words (B), many
capitals (C), markup characters (D) and a text that a smaller id has too (E).

Finding repeated texts would shuffle all of them.  A counting Bloom filter comes first:
each text counts in two slots given by its hash.  Counts are summed within tasks and
then merged.  A text with a slot of its own has no copy.  Only texts whose slots are
both shared are shuffled and compared in full.  If a table has more texts
than one filter of bounded size can tell apart, texts are dealt into parts
by hash, each with its own filter.

What a filter removes in a given order depends only on which filters a document fails,
so documents are counted once per set of failed filters, and all orders are
derived from these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm import words as w
from sluice.llm.tables import stored
from sluice.tables import written

FILTERS = "ABCDE"
PART_ROWS = 1 << 27
SLOTS_PER_ROW = 8
_BITMAP = 32768
_CAPITAL, _MARKUP, _FIRST_BYTE = (np.zeros(256, bool) for _ in range(3))
_CAPITAL[65:91] = True
_MARKUP[list(b"#$%&*|")] = True
_FIRST_BYTE[[*range(128), *range(192, 256)]] = True


def _distinct(text: w.Words) -> np.ndarray:
    """Number of distinct words of each document."""
    n = len(text.first) - 1
    bits = np.uint64(n.bit_length())
    # The document's number in the upper bits, and as much of the word's hash as there is room for.
    seen = np.unique((text.documents().astype(np.uint64) << (np.uint64(64) - bits)) | (text.hashes() >> bits))
    return np.bincount((seen >> (np.uint64(64) - bits)).astype(np.int64), minlength=n)


def _failed(min_words: int, distinct_percent: int, capital_percent: int):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.slices(batch):
                text = w.split(texts)
                size = pc.binary_length(texts).to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])

                def count(kind: np.ndarray) -> np.ndarray:
                    total = np.concatenate([[0], np.cumsum(kind[text.data], dtype=np.int64)])
                    return np.diff(total[ends])

                n = np.diff(text.first)
                mask = ((n < min_words) + 2 * (100 * _distinct(text) < distinct_percent * n)
                        + 4 * (100 * count(_CAPITAL) > capital_percent * count(_FIRST_BYTE))
                        + 8 * (count(_MARKUP) > 0))
                yield pa.record_batch([*(part.column(c) for c in ("id", "part", "print")),
                                       pa.array(mask, pa.int32())], ["id", "part", "print", "mask"])
    return judge


def _shared_slots(prints: DataFrame, rows: int):
    """A function telling whether both slots of a text's hash are shared with other texts."""
    slots = 1 << (SLOTS_PER_ROW * max(rows, 4096) - 1).bit_length()
    at = F.array_distinct(F.array(F.col("print").bitwiseAND(slots - 1),
                                  F.shiftrightunsigned("print", 32).bitwiseAND(slots - 1)))
    shared = prints.select(F.explode(at).alias("at")).groupBy("at").count().where("count > 1")
    maps = shared.groupBy((F.col("at") / _BITMAP).cast("long").alias("map")).agg(
        F.bitmap_construct_agg(F.col("at") % _BITMAP).alias("bits")).toArrow()
    bits = np.zeros((max(1, slots // _BITMAP), _BITMAP // 8), np.uint8)
    for number, found in zip(maps.column("map").to_pylist(), maps.column("bits")):
        bits[number] = np.frombuffer(found.as_buffer(), np.uint8)
    sent = prints.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def is_shared(column: pd.Series) -> pd.Series:
        value, found = column.to_numpy().astype(np.uint64), True
        for slot in (value, value >> np.uint64(32)):
            slot = (slot & np.uint64(slots - 1)).astype(np.int64)
            found = found & (sent.value[slot >> 3] >> (slot & 7) & 1).astype(bool)
        return pd.Series(found)
    return is_shared


def _later_copies(texts: DataFrame, judged: DataFrame, rows: int) -> DataFrame:
    """``judged`` with ``copy``: whether a smaller id has the same text."""
    is_shared = _shared_slots(judged.select("print"), rows)
    firsts = texts.where(is_shared("print")).groupBy("text").agg(
        F.min("id").alias("first"), F.first("print").alias("same"))
    first = judged["id"].eqNullSafe(firsts["first"]) & (judged["print"] == firsts["same"])
    return judged.withColumn("shared", is_shared("print")).join(
        firsts.select("first", "same"), first, "left").select(
        "id", "part", "mask", (F.col("shared") & F.col("same").isNull()).alias("copy"))


def judge(docs: DataFrame, part: str = "source", min_words: int = 50, distinct_percent: int = 65,
          capital_percent: int = 5, part_rows: int = PART_ROWS) -> DataFrame:
    """Which filters each document fails: (id, part, mask), with bit 0 for A to bit 4 for E.

    ``docs`` has doc_id, text and the column that ``part`` names.  A null text
    is empty and a null part an empty string.  Of equal texts the smallest id passes E.  Rows
    without id come after all others; if none has an id, all pass.  Rows that repeat in id and text
    stand for one document and pass or fail together.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").alias("id"), text.alias("text"), F.xxhash64(text).alias("print"),
                        F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"))
    kind = texts.select("id", "part", "print").schema.simpleString()[7:-1]
    judged = stored(texts.mapInArrow(_failed(min_words, distinct_percent, capital_percent),
                                     f"{kind}, mask: int"), "judged")
    rows = judged.count()
    parts = -(-rows // part_rows)
    if parts <= 1:
        found = _later_copies(texts, judged, rows)
    else:
        dealt = F.pmod("print", F.lit(parts)).cast("int").alias("dealt")
        texts = written(texts.select("id", "text", "print", dealt), "texts", parts=("dealt",))
        judged = written(judged.select("*", dealt), "judged", parts=("dealt",))
        found = None
        for i in range(parts):
            one = _later_copies(texts.where(F.col("dealt") == i), judged.where(F.col("dealt") == i), part_rows)
            found = one if found is None else found.union(one)
    return found.select("id", "part", (F.col("mask") + F.when(F.col("copy"), 16).otherwise(0)).alias("mask"))


def interactions(counts: DataFrame, filters: str = FILTERS, sums: tuple[str, ...] = ()) -> DataFrame:
    """What each filter does at each step of every order.

    ``counts`` has ``part``, ``mask`` and ``documents``, the number of documents of
    that part that fail exactly the filters in ``mask``, and the further numbers named in ``sums``.  Returns
    one row per part, ``filter_order`` and ``step`` with the documents ``kept`` after
    the step, ``removed`` in it, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing this filter only), ``<name>_lost`` for each of
    ``sums``, and ``shapley``, the removed ones summed over all orders.
    """
    steps = []
    for order in map("".join, permutations(filters)):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << filters.index(name)
            steps.append(F.struct(F.lit(order).alias("filter_order"), F.lit(step).alias("step"),
                                  F.lit(own).alias("own"), F.lit(before).alias("before")))
            before |= own
    mask, own, before = F.col("mask"), F.col("own"), F.col("before")
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(before) != 0

    def total(when: Column, value: str | Column = "documents") -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.sum(F.when(when, value).otherwise(0)).cast("long")

    # Of all orders, a filter comes first among the k that a document fails in one of k.
    firsts = F.col("documents") * (factorial(len(filters)) / F.greatest(F.bit_count("mask"), F.lit(1))).cast("long")
    return counts.select("*", F.inline(F.array(*steps))).groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(mask == own).alias("unique_fails"),
        *[total(fails & ~gone, name).alias(f"{name}_lost") for name in sums],
        total(fails, firsts).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source", **limits: int) -> DataFrame:
    """``interactions`` of the five filters over ``docs``, with the good and toxic documents lost.

    ``labels`` has doc_id, quality and toxic; a document is good or toxic if any of its labels
    says 1.  ``limits`` are those of ``judge``.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = judge(docs, part, **limits).join(marks, "id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("documents"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])
    return interactions(stored(counts, "failures"), sums=("good", "toxic"))
