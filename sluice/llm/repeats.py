"""Removal of word sequences that occur more than once in a corpus.

A window of ``window`` consecutive words is repeated if its word sequence
starts at any other place, in another document or the same one.  Words covered
by a repeated window are removed.

Repeats are found level by level, from short sequences to long ones:

1. In each window, one run of half the length is chosen by its hash.  Equal
   windows choose the same run, so a window can only be repeated if its chosen
   run is.  One run in about ten words is enough to stand for all windows.
2. Windows whose run is repeated are extended to twice that length, again and
   again, until they have the full length or none survives.

At full length, neighbouring windows with the same chosen run are compared as
one span first, and window by window only where the whole span is not repeated.
Within a slice of rows, a sequence seen twice is known to be repeated; only one
of its places is compared further.  A passage that a third of all documents
share therefore reaches its task once per slice, not once per document.

Null and empty texts have no words.  Texts shorter than a window stay as they
are.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm import words as w
from sluice.llm.tables import carrying, content_key

SHORTEST = 16


def levels(window: int) -> list[int]:
    """Run lengths from short to ``window``, each at most twice the one before."""
    found = [window]
    while found[0] > 2 * SHORTEST:
        found.insert(0, (found[0] + 1) // 2)
    return found


class _Slice:
    """Word hashes of a slice of documents, and the windows inside single documents."""

    def __init__(self, part: pa.RecordBatch, texts: pa.Array, window: int):
        text = w.split(texts)
        self.first, self.window = text.first, window
        self.hashes = text.hashes()
        self.keys = part.column("_key").to_numpy(zero_copy_only=False)
        starts = np.arange(max(0, len(self.hashes) - window + 1))
        ends = np.repeat(self.first[1:], np.diff(self.first))
        self.starts = starts[starts + window <= ends[:len(starts)]]

    def choose(self, length: int) -> np.ndarray:
        """For each window, the place of its run of ``length`` words with the smallest hash."""
        if not len(self.starts):
            return self.starts
        runs = w.gram_hashes(self.hashes, length)
        view = np.lib.stride_tricks.sliding_window_view(runs, self.window - length + 1)
        return self.starts + view[self.starts].argmin(axis=1)

    def keep_repeated(self, length: int, places: pa.ListArray) -> np.ndarray:
        """Keep the windows whose chosen run was found repeated; return their runs."""
        chosen = self.choose(length)
        known = np.zeros(len(self.hashes) + 1, bool)
        known[places.flatten().to_numpy(zero_copy_only=False)
              + np.repeat(self.first[:-1], np.diff(places.offsets.to_numpy()))] = True
        keep = known[chosen]
        self.starts = self.starts[keep]
        return chosen[keep]

    def located(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document key and word number in the document of each place."""
        owner = np.searchsorted(self.first, at, "right") - 1
        return self.keys[owner], (at - self.first[owner]).astype(np.int32)


def _changes(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))[:len(values)]


def _combined(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes to compare further, whether each is repeated here, and whether that settles it.

    Settled places get a hash of their own, so that they spread over all tasks.
    """
    _, first, which, count = np.unique(hashes, return_index=True, return_inverse=True,
                                       return_counts=True)
    repeated = count[which] > 1
    settled = repeated.copy()
    settled[first] = False
    own = w.mix(hashes + np.arange(1, len(hashes) + 1, dtype=np.uint64))
    return np.where(settled, own, hashes).view(np.int64), repeated, settled


def _short_runs(text: str, window: int, before: int | None, length: int) -> Callable:
    """Rows of the runs of ``length`` words that open windows choose."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.slices(batch, text):
                found = _Slice(part, texts, window)
                if before:
                    found.keep_repeated(before, part.column("places"))
                at = found.choose(length)
                at = at[_changes(at)]
                hashes, repeated, _ = _combined(w.gram_hashes(found.hashes, length)[at])
                keys, place = found.located(at)
                yield pa.record_batch([hashes, keys, place, repeated],
                                      ["hash", "_key", "place", "repeated"])
    return find


def _spans(text: str, window: int, before: int | None) -> Callable:
    """Rows of spans: neighbouring open windows that chose the same run, with their hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.slices(batch, text):
                found = _Slice(part, texts, window)
                chosen = (found.keep_repeated(before, part.column("places")) if before
                          else found.starts)
                lo = _changes(chosen)
                hi = np.append(lo[1:], len(chosen))[:len(lo)]
                starts = found.starts
                spans = w.span_hashes(found.hashes, starts[lo], starts[hi - 1] + window)
                hashes, repeated, settled = _combined(spans)
                state = repeated.astype(np.int32) + settled
                keys, place = found.located(starts[lo])
                each = w.gram_hashes(found.hashes, window)[starts].view(np.int64)
                yield pa.record_batch(
                    [hashes, keys, place, state,
                     pa.ListArray.from_arrays(np.append(lo, len(chosen)).astype(np.int32), each)],
                    ["hash", "_key", "place", "state", "windows"])
    return find


def _places(texts: DataFrame, text: str, window: int) -> DataFrame:
    """Per text key, the word ranges [lo, hi) that repeated windows cover."""
    same = Window.partitionBy("hash")
    count = F.count(F.lit(1)).over(same)
    source, before = texts, None
    for length in levels(window)[:-1]:
        runs = source.mapInArrow(_short_runs(text, window, before, length),
                                 "hash long, _key long, place int, repeated boolean")
        found = runs.select("_key", "place", (F.col("repeated") | (count > 1)).alias("again"))
        places = found.where("again").groupBy("_key").agg(F.collect_set("place").alias("places"))
        source, before = texts.join(places, "_key"), length
    # state: 0 seen once in its slice, 1 repeated there, 2 repeated and settled.  The three uses
    # below share one shuffle, so all need the same columns.
    spans = source.mapInArrow(_spans(text, window, before), "hash long, _key long, place int, "
                              "state int, windows array<long>")
    spans = spans.select("*", ((F.col("state") > 0) | (count > 1)).alias("again"),
                         (F.col("_key") == F.min("_key").over(same)).alias("first"))
    whole = spans.where("again").select(
        "_key", F.col("place").alias("lo"),
        (F.col("place") + F.size("windows") + (window - 1)).alias("hi"))
    # Every different span takes part with its windows, as other spans may hold some of them.
    single = spans.where("first and state < 2").select(
        "_key", "place", "again", F.posexplode("windows").alias("nth", "window"))
    seen = single.groupBy("window").agg(F.count("place").alias("n")).where("n > 1")
    parts = single.where("not again").join(seen, "window").select(
        "_key", (F.col("place") + F.col("nth")).alias("lo"),
        (F.col("place") + F.col("nth") + window).alias("hi"))
    return whole.union(parts).groupBy("_key").agg(
        F.collect_set(F.struct("lo", "hi")).alias("covered"))


def _cut(source: str) -> Callable:
    """Remove the covered words of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.slices(batch, source):
                text = w.split(texts)
                covered = part.column("covered")
                ranges = covered.flatten()
                base = np.repeat(text.first[:-1], np.diff(covered.offsets.to_numpy()))
                step = np.zeros(len(text.start) + 1, np.int64)
                np.add.at(step, ranges.field("lo").to_numpy() + base, 1)
                np.add.at(step, ranges.field("hi").to_numpy() + base, -1)
                stay = np.cumsum(step)[:-1] == 0
                n_kept = np.diff(np.concatenate(([0], np.cumsum(stay)))[text.first])
                removed = np.diff(text.first) - n_kept
                raw = text.data.tobytes()
                words = [raw[a:b] for a, b in zip(text.start[stay].tolist(),
                                                  text.end[stay].tolist())]
                joined = [b" ".join(words[hi - n:hi])
                          for n, hi in zip(n_kept.tolist(), np.cumsum(n_kept).tolist())]
                kept = pc.if_else(pa.array(removed > 0), pa.array(joined).cast(pa.string()),
                                  texts.cast(pa.string()))
                digests = [hashlib.sha256(x).hexdigest() for x in joined]
                yield pa.record_batch([part.column("_row"), kept, np.diff(text.first), removed,
                                       pa.array(digests, pa.string())],
                                      ["_row", "text", "n_words", "n_removed", "kept_sha256"])
    return cut


def remove_repeats(docs: DataFrame, window: int = 35, row_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Remove the words that repeated windows of ``window`` words cover.

    Returns one row per row of ``docs``: ``_row`` (a struct of all its columns),
    ``text`` (the words left, joined by single spaces; the unchanged text if
    none was removed), ``n_words``, ``n_removed`` and ``kept_sha256``, the
    SHA-256 of the words left, joined by single spaces.

    Equal rows count as different places, so their windows are repeated.
    """
    rows = docs.select(content_key(row_id, text).alias("_key"), F.struct("*").alias("_row"))
    covered = _places(rows, f"_row.{text}", window)
    joined = rows.join(covered, "_key", "left").withColumn(
        "covered", F.coalesce("covered", F.expr("cast(array() as array<struct<lo:int,hi:int>>)")))
    return joined.mapInArrow(_cut(f"_row.{text}"), carrying(
        docs.schema, "_row, text string, n_words long, n_removed long, kept_sha256 string"))
