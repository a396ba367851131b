"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits vectors by their place along a random direction, again and again,
until a node holds few vectors of any one label.  Vectors close to a split go to both sides.
Two vectors are compared if they share a leaf in any tree, so a pair that one
tree separates is met in another.

Equal vectors are compared once, with their number.  A pair counts in the first
leaf that both share, and each leaf returns, per vector, how many it links with and one
link that ties it to the others.  So the number of rows follows the number of
vectors, also where thousands are close to each other.  A leaf that splits cannot
make smaller is compared in blocks, two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.graph import components
from sluice.llm.tables import stored

FIT_ROWS = 200_000
DEPTH = 24


@dataclass
class Tree:
    """Directions by level, and where each inner node is cut; children of n are 2n and 2n + 1."""

    directions: np.ndarray
    nodes: np.ndarray
    cuts: np.ndarray
    margin: float

    def leaves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they fall into; a row near a cut has several."""
        place = units @ self.directions.T
        rows, nodes = np.arange(len(units)), np.ones(len(units), np.int64)
        found = []
        for level in range(len(self.directions)):
            at = np.searchsorted(self.nodes, nodes)
            inner = self.nodes[np.minimum(at, len(self.nodes) - 1)] == nodes
            found.append((rows[~inner], nodes[~inner]))
            rows, nodes, cut = rows[inner], nodes[inner], self.cuts[at[inner]]
            left = place[rows, level] <= cut + self.margin
            right = place[rows, level] > cut - self.margin
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        found.append((rows, nodes))
        return np.concatenate([r for r, _ in found]), np.concatenate([n for _, n in found])


def _grow(units: np.ndarray, labels: np.ndarray, limit: float, margin: float, seed: int) -> Tree:
    """A tree whose leaves hold at most ``limit`` vectors of a label, where splits achieve that."""
    directions = np.random.default_rng(seed).standard_normal((DEPTH, units.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    place = units @ directions.T
    cuts, todo = {}, [(1, 0, np.arange(len(units)))]
    while todo:
        node, level, rows = todo.pop()
        if level == DEPTH or np.bincount(labels[rows]).max() <= limit:
            continue
        along = np.sort(place[rows, level])
        tried = along[(len(rows) * np.arange(0.3, 0.71, 0.05)).astype(int)]
        near = np.searchsorted(along, tried + margin) - np.searchsorted(along, tried - margin)
        cut = tried[near.argmin()]
        left = rows[place[rows, level] <= cut + margin]
        right = rows[place[rows, level] > cut - margin]
        if max(len(left), len(right)) < 0.85 * len(rows):
            cuts[node] = cut
            todo += [(2 * node, level + 1, left), (2 * node + 1, level + 1, right)]
    nodes = np.array(sorted(cuts) or [0], np.int64)
    return Tree(directions, nodes, np.array([cuts.get(n, 0.0) for n in nodes.tolist()]), margin)


def _fit(sample: pa.Table, size: int, least: float, trees: int, limit: float
         ) -> tuple[list[Tree], dict[tuple[int, int], int]]:
    """Trees fitted to a sample, and the number of blocks of leaves that stay too large."""
    units = _units(sample.column("embedding"), size)
    kinds, labels = np.unique(sample.column("kind").to_numpy(), return_inverse=True)
    # Half the usual distance, along a random direction, of two vectors at the threshold.
    margin = np.sqrt((2 - 2 * least) / size) / 2
    forest = [_grow(units, labels, max(limit, 8), margin, seed) for seed in range(trees)]
    row, leaf = _leaves(forest, units)
    places, count = np.unique(np.stack([leaf, labels[row]]), axis=1, return_counts=True)
    blocks = np.ceil(count / max(limit, 1e-9)).astype(int)
    return forest, {(int(places[0, i]), int(kinds[places[1, i]])): int(blocks[i])
                    for i in np.flatnonzero(blocks > 1)}


def _units(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of length one, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    length = column.value_lengths().to_numpy(zero_copy_only=False)
    x = np.zeros((len(column), size))
    x[np.arange(size) < length[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    # Scaled first, so that squares of very large or small numbers stay finite.
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(least: float, size: int):
    """Per leaf: how many vectors each vector links with, and one link of each to its group."""
    def links(key: tuple, rows: pa.Table) -> pa.Table:
        leaf, low, high = (k.as_py() for k in key[1:])
        x = _units(rows.column("embedding"), size)
        near = np.zeros((len(x), len(x)), bool)
        for at in range(0, len(x), 512):
            near[at:at + 512] = x[at:at + 512] @ x.T >= least
        np.fill_diagonal(near, False)
        if low != high:
            side = rows.column("side").to_numpy()
            near &= side[:, None] != side
        some = np.flatnonzero(near.any(axis=1))
        near, together = near[np.ix_(some, some)], {}
        for i, leaves in enumerate(rows.column("leaves").take(pa.array(some)).to_pylist()):
            for other in leaves:
                if other < leaf:
                    together.setdefault(other, []).append(i)
        for met in together.values():
            near[np.ix_(met, met)] = False
        root = np.full(len(some), -1)
        for start in np.flatnonzero(near.any(axis=1)).tolist():
            todo = [start] if root[start] < 0 else []
            while todo:
                new = np.flatnonzero(near[todo.pop()] & (root < 0))
                root[new] = start
                todo += new.tolist()
        out = np.flatnonzero(root >= 0)
        node, copies = (rows.column(c).to_numpy()[some] for c in ("node", "copies"))
        return pa.table([node[out], node[root[out]], (near @ copies)[out]], ["node", "root", "links"])
    return links


def _placed(trees: list[Tree], crowded: dict[tuple[int, int], int], size: int):
    """Find the leaves of each vector, and the pairs of blocks that it belongs to in them."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row, leaf = _leaves(trees, _units(batch.column("embedding"), size))
            node, kind = (batch.column(c).to_numpy() for c in ("node", "kind"))
            blocks = np.array([crowded.get(k, 1) for k in zip(leaf.tolist(), kind[row].tolist())])
            side, entry = node[row] % blocks, np.repeat(np.arange(len(row)), blocks)
            other = np.arange(len(entry)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            places = pa.StructArray.from_arrays(
                [pa.array(c) for c in (leaf[entry], np.minimum(side[entry], other),
                                       np.maximum(side[entry], other), side[entry])],
                ["leaf", "low", "high", "side"])
            ends = np.arange(batch.num_rows + 1)
            yield pa.record_batch(
                [*batch.columns,
                 pa.ListArray.from_arrays(np.searchsorted(row, ends).astype(np.int32), leaf),
                 pa.ListArray.from_arrays(np.searchsorted(row[entry], ends).astype(np.int32), places)],
                [*batch.schema.names, "leaves", "places"])
    return place


def _leaves(trees: list[Tree], units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) pairs of all trees in order; leaf numbers tell trees apart."""
    found = [tree.leaves(units) for tree in trees]
    row = np.concatenate([rows for rows, _ in found])
    leaf = np.concatenate([(i << DEPTH + 1) + nodes for i, (_, nodes) in enumerate(found)])
    order = np.lexsort((leaf, row))
    return row[order], leaf[order]


def near_vectors(vectors: DataFrame, least: float = 0.93, trees: int = 8, leaf_rows: int = 2048
                 ) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    ``vectors`` has vec_id, embedding and label.  Returns one row per row:
    vec_id, ``n_links`` (how many others it links with), ``component_id`` (the
    smallest vec_id it reaches by links) and ``kept`` (whether that is its own).

    Every link returned is verified in double precision.  A pair is missed if all trees
    separate it, which for a pair just at the threshold happens in about 3% of the
    splits of one tree.  The trees are fitted to ``FIT_ROWS`` vectors at most.

    Rows without id or label, and vectors that are null, empty, zero or hold null or
    non-finite numbers, link with nothing and are kept.  Vectors of different
    length do not link.  Rows that repeat count each.  Other columns are left out.
    """
    spark = vectors.sparkSession
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine & F.exists(
        "embedding", lambda x: x != 0)
    kind = F.xxhash64("label", F.size("embedding"))
    rows = vectors.select("vec_id", "embedding", kind.alias("kind"), F.when(
        usable, F.xxhash64("embedding", "label")).alias("node"))
    alone = rows.where("node IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                              F.col("vec_id").alias("component_id"),
                                              F.lit(True).alias("kept"))
    rows = rows.where("node IS NOT NULL")
    distinct = stored(rows.groupBy("node").agg(
        F.first("kind").alias("kind"), F.first("embedding").alias("embedding"),
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")), "vectors")
    total = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("size")).first()
    if not total.n:
        return alone
    # Nodes are hashes, so a range of them is a random sample.
    share = min(1.0, FIT_ROWS / total.n)
    sample = distinct.where(F.pmod("node", F.lit(1 << 30)) < int(share * (1 << 30))).select(
        "kind", "embedding").toArrow()
    forest, crowded = _fit(sample, total.size, least, trees, leaf_rows * share)
    placed = distinct.select("node", "kind", "embedding", "copies").mapInArrow(
        _placed(forest, crowded, total.size),
        f"{distinct.select('node', 'kind', 'embedding', 'copies').schema.simpleString()[7:-1]}, "
        "leaves: array<long>, places: array<struct<leaf: long, low: long, high: long, side: long>>")
    links = stored(placed.select("node", "kind", "embedding", "copies", "leaves", F.inline("places"))
                   .groupBy("kind", "leaf", "low", "high").applyInArrow(
                       _compare(least, total.size), "node long, root long, links long"), "links")
    groups = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    count = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = distinct.join(count, "node", "left").join(groups, "node", "left").select(
        "node", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    least_id = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = found.join(least_id, "component").select("node", "n_links", "component_id")
    return rows.select("vec_id", "node").join(found, "node").select(
        "vec_id", "n_links", "component_id",
        (F.col("vec_id") == F.col("component_id")).alias("kept")).union(alone)
