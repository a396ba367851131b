"""Nearest vectors by cosine with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised by its own codebook.  A
pair of centroids is a cell, so two small codebooks give many cells.  For a query,
a heap visits cells in order of the summed distance of its halves to their
centroids, until the cells hold a given share of all vectors.  These are then
ranked by their exact cosine.

The codebooks come from a bounded sample.  So does the share: for vectors of the
sample with known neighbours, it is measured how far a search has to go to meet
them.  Vectors in clear groups need a small share, random ones a large one.

Cells are packed into shards of bounded size; a cell with very many vectors is
split over several.  Queries go to the shards that hold their cells.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import stored

FIT_ROWS = 20_000
CENTROIDS = 32
RECALL = 0.97
SHARD_ROWS = 8192
QUERY_ROWS = 4096


@dataclass
class Index:
    """Codebooks of both halves and the share of vectors that a search visits."""

    left: np.ndarray
    right: np.ndarray
    share: float

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        half = self.left.shape[1]
        return _squared(unit[:, :half], self.left), _squared(unit[:, half:], self.right)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = self.distances(vectors)
        return left.argmin(axis=1) * len(self.right) + right.argmin(axis=1)


def _squared(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(axis=1)


def visit(left: np.ndarray, right: np.ndarray) -> Iterator[int]:
    """Cells in order of the summed distance of a query's halves to their centroids."""
    a, b = np.argsort(left, kind="stable").tolist(), np.argsort(right, kind="stable").tolist()
    left, right = left[a].tolist(), right[b].tolist()
    heap = [(left[0] + right[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield a[i] * len(b) + b[j]
        # Each pair is reached in one way: along its row from the row's first pair.
        if j + 1 < len(b):
            heapq.heappush(heap, (left[i] + right[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (left[i + 1] + right[0], i + 1, 0))


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    centroids = x[rng.choice(len(x), size, replace=False)]
    for _ in range(12):
        own = _squared(x, centroids).argmin(axis=1)
        count = np.bincount(own, minlength=size)
        total = np.zeros_like(centroids)
        np.add.at(total, own, x)
        centroids = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centroids)
    return centroids


def _fit(x: np.ndarray, k: int) -> Index:
    rng = np.random.default_rng(0)
    half, size = x.shape[1] // 2, max(1, min(CENTROIDS, len(x) // 8))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    index = Index(_codebook(unit[:, :half], size, rng), _codebook(unit[:, half:], size, rng), 1.0)
    cells = index.cells(x)
    count = np.bincount(cells, minlength=size * size)
    tried = rng.choice(len(x), min(300, len(x)), replace=False)
    left, right = index.distances(x[tried])
    needed = []
    for i, row, a, b in zip(tried, unit[tried] @ unit.T, left, right):
        row[i] = -2
        order = np.fromiter(visit(a, b), np.int64)
        gone = np.empty(len(order))
        gone[order] = np.cumsum(count[order])
        needed += (gone[cells[np.argsort(-row)[:k]]] / len(x)).tolist()
    index.share = float(np.quantile(needed, RECALL, method="higher"))
    return index


def _nearest_in_shard(k: int, cells: int):
    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if shard.num_rows and queries.num_rows:
            x, q = _matrix(shard.column("embedding")), _matrix(queries.column("embedding"))
            ids = shard.column("vec_id").to_numpy()
            # Summed row by row, so equal vectors have equal scores.
            length, own_length = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
            cell = shard.column("cell").to_numpy()
            for i, (own, visited) in enumerate(zip(queries.column("query_id").to_pylist(),
                                                   queries.column("cells").to_pylist())):
                open_cell = np.zeros(cells, bool)
                open_cell[visited] = True
                at = np.flatnonzero(open_cell[cell] & (ids != own))
                rough = (x[at] @ q[i]) / (length[at] * own_length[i])
                if len(at) > k:
                    at = at[rough >= np.partition(rough, -k)[-k] - 1e-9]
                score = (x[at] * q[i]).sum(axis=1) / (length[at] * own_length[i])
                best = np.lexsort((ids[at], -score))[:k]
                out[0] += [own] * len(best)
                out[1] += ids[at][best].tolist()
                out[2] += score[best].tolist()
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                         pa.array(out[2], pa.float64())], ["query_id", "vec_id", "score"])
    return search


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(
        len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) rows that have a direction and the usual length."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & fine).distinct()
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0))


def nearest(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding; the result query_id, ``rank`` from 1,
    vec_id and ``score`` (the cosine).  Ties go to the smaller id.  Vectors that
    are null, zero, of unusual length or hold null or non-finite numbers take no
    part.  Repeated rows count once.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors), "vectors")
    kind = "query_id long, vec_id long, score double"
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = _fit(_matrix(sample.column("embedding")), k)
    cells = len(index.left) * len(index.right)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = index.cells(_matrix(batch.column("embedding")))
                yield pa.record_batch([*batch.columns, own], [*batch.schema.names, "cell"])

    # Of equal vectors only those with the smallest ids can be among the nearest.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    entries = rows.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
    entries = stored(entries.drop("nth").mapInArrow(
        assign, "vec_id long, embedding array<double>, cell long"), "index")
    count = np.zeros(cells, np.int64)
    for row in entries.groupBy("cell").count().collect():
        count[row.cell] = row["count"]
    # Shards are filled cell by cell; first and last shard of each cell.
    first = (np.cumsum(count) - count) // SHARD_ROWS
    parts = -(-count // SHARD_ROWS)
    shards = [list(range(f, f + max(1, n))) for f, n in zip(first.tolist(), parts.tolist())]
    enough = index.share * count.sum()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row, shard, visited = [], [], []
            for i, (a, b) in enumerate(zip(*index.distances(_matrix(batch.column("embedding"))))):
                met, by_shard = 0, {}
                for cell in visit(a, b):
                    if met >= enough and met > k:
                        break
                    met += count[cell]
                    for s in shards[cell] if count[cell] else ():
                        by_shard.setdefault(s, []).append(cell)
                row += [i] * len(by_shard)
                shard += by_shard
                visited += by_shard.values()
            yield pa.record_batch([*(c.take(pa.array(row, pa.int64())) for c in batch.columns),
                                   pa.array(shard, pa.int64()), pa.array(visited, pa.list_(pa.int32()))],
                                  ["query_id", "embedding", "shard", "cells"])

    queries = rows.where(is_query)
    blocks = queries.count() // QUERY_ROWS + 1
    routed = queries.mapInArrow(route, "query_id long, embedding array<double>, shard long, "
                                "cells array<int>").withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    places = spark.createDataFrame([(c, int(first[c]), int(parts[c])) for c in range(cells)],
                                   "cell long, first long, parts long")
    placed = entries.join(F.broadcast(places), "cell").select(
        "vec_id", "embedding", "cell",
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).alias("shard"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = placed.groupBy("shard", "block").cogroup(routed.groupBy("shard", "block")).applyInArrow(
        _nearest_in_shard(k, cells), kind)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().select("query_id", F.row_number().over(best).alias("rank"), "vec_id",
                                   "score").where(F.col("rank") <= k)
