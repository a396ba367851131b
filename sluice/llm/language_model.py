"""A log-bilinear language model, and the log-probabilities it gives to texts.

Tokens are the words of a text with A-Z in lower case, then one end token.  Each
token belongs to a class: every word above a least count has one of its own, and
rarer words share classes by their last letters.  The chance of a token is

    P(class | classes of the CONTEXT tokens before) * P(token | class).

The first factor is a log-bilinear model.  The vectors of the classes before, each
weighted by its distance, add up to one vector, and its product with the vector of a
class to come is that class's score.  Training is noise-contrastive estimation: the
model learns to tell the class that follows from classes drawn by overall frequency,
which are shared by a batch, so that scores are one matrix product.

For normalised chances, classes of similar frequency form groups, which have vectors
trained in the same way.  The chance of a class is that of its group among all groups
times its own within the group.  Both come from matrix products, one per group, whose cost
grows with the square root of the number of classes.

All training texts take part, in rounds of growing size.  In a round each task
learns from about TASK_TOKENS tokens in small batches, and the vectors of all tasks
are averaged, weighted by how much each task had to say about them.

The least count grows with the tokens to the power of two thirds.  So the number of own
classes grows with the corpus, but stays below OWN times the cube root of its tokens.  That
also bounds the vectors and words that pass through the driver.

The second factor comes from exact word counts over the whole corpus.  In each
class all words that the corpus lacks count as one token, so chances sum to one.

The most frequent words' counts, a table of fixed size, go to every task; those
of other words are joined by their hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import words as w
from sluice.llm.tables import stored

ENDING_CLASSES = 256
COMMON_WORDS = 1 << 18
LEAST_COUNT = 5
OWN = 500
WIDTH = 16
CONTEXT = 3
#: Sixteenths of the training texts in each round.
ROUNDS = ((0, 1), (1, 4), (4, 16))
RATE = 0.3
NOISE = 64
TASK_TOKENS = 8_000_000
#: Smaller corpora are gone through several times.
FEW_TOKENS = 2_000_000
END = 1
_HELD = 4 << 20
_BATCH = 4096
_SCORED = 1 << 16
_BLOCK = 1024


class Network:
    """Vectors of classes before, distances, classes to come and their groups, one below the other.

    There is one more class before than to come: the start of a text.  Classes to come stand in
    order of frequency, ``width`` to a group.  The last number of their vectors is a bias.
    """

    def __init__(self, count: np.ndarray) -> None:
        self.size = n = len(count)
        order = np.argsort(-count, kind="stable")
        self.place = np.empty(n, np.int32)
        self.place[order] = np.arange(n)
        self.width = int(np.ceil(np.sqrt(n)))
        chance = count[order] / count.sum()
        groups = np.add.reduceat(chance, np.arange(0, n, self.width))
        self.after = n + 1 + CONTEXT
        #: First row and log frequency of classes and of groups.
        self.levels = [(self.after, np.log(chance).astype(np.float32)),
                       (self.after + n, np.log(groups).astype(np.float32))]
        rng = np.random.default_rng(0)
        self.weights = np.zeros((self.after + n + len(groups), WIDTH), np.float32)
        self.weights[:n + 1] = rng.normal(0, 0.1, (n + 1, WIDTH))
        self.weights[n + 1:self.after] = 1
        for first, often in self.levels:
            self.weights[first:first + len(often), -1] = often
        self.square = np.ones(len(self.weights), np.float32)

    def _context(self, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.weights[before]
        total = np.einsum("kbw,kw->bw", vectors, self.weights[self.size + 1:self.after])
        total[:, -1] = 1
        return vectors, total

    def score(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """log10 P(class | classes before); ``before`` has a row per distance."""
        out = np.empty(len(after))
        (first, often), (top, groups) = self.levels
        for lo in range(0, len(after), _SCORED):
            _, context = self._context(before[:, lo:lo + _SCORED])
            group, member = np.divmod(self.place[after[lo:lo + _SCORED]], self.width)
            found = _log_chance(context @ self.weights[top:top + len(groups)].T, group)
            order, starts = _groups(group)
            for own in np.split(order, starts[1:]):
                row = first + group[own[0]] * self.width
                vectors = self.weights[row:min(row + self.width, first + len(often))]
                found[own] += _log_chance(context[own] @ vectors.T, member[own])
            out[lo:lo + _SCORED] = found
        return out / np.log(10)

    def _move(self, rows: np.ndarray, slope: np.ndarray) -> None:
        """One step of the Adagrad method, with one rate per vector; rows may repeat."""
        order, first = _groups(rows)
        rows, slope = rows[order[first]], _sums(slope[order], first)
        self.square[rows] += np.einsum("ij,ij->i", slope, slope)
        self.weights[rows] += RATE * slope / np.sqrt(self.square[rows])[:, None]

    def learn(self, before: np.ndarray, after: np.ndarray, rng: np.random.Generator) -> None:
        """Tell the classes ``after``, and their groups, from NOISE drawn ones."""
        vectors, context = self._context(before)
        back, moves = np.zeros_like(context), []
        place = self.place[after]
        for (first, often), real in zip(self.levels, (place, place // self.width)):
            ends = np.cumsum(np.exp(often, dtype=np.float64))
            noise = np.minimum(np.searchsorted(ends, rng.random(NOISE) * ends[-1]), len(often) - 1)
            real_vectors, noise_vectors = self.weights[first + real], self.weights[first + noise]
            expected = often + np.float32(np.log(NOISE))
            up = _chance(expected[real] - np.einsum("bw,bw->b", context, real_vectors))[:, None]
            down = _chance(context @ noise_vectors.T - expected[noise])
            back += up * real_vectors - down @ noise_vectors
            moves.append((np.concatenate([first + real, first + noise]),
                          np.concatenate([up * context, -down.T @ context])))
        back[:, -1] = 0
        distance = self.weights[self.size + 1:self.after].copy()
        moves.append((np.arange(self.size + 1, self.after), np.einsum("kbw,bw->kw", vectors, back)))
        moves.append((before.ravel(), (back * distance[:, None, :]).reshape(-1, WIDTH)))
        for rows, slope in moves:
            self._move(rows, slope)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _log_chance(score: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log of each row's chance of its ``own`` column, all columns together having 1."""
    score -= score.max(axis=1, keepdims=True)
    return score[np.arange(len(own)), own] - np.log(np.exp(score).sum(axis=1))


def _sums(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of groups of rows; pairs of numbers are added as one complex number, which is faster."""
    return np.add.reduceat(rows.view(np.complex64), first, axis=0).view(np.float32)


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal values together, and where each group starts in it."""
    order = np.argsort(values)
    ordered = values[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


@dataclass
class Model:
    """Word counts, classes and vectors; ``common`` words are sorted by hash."""

    counts: DataFrame
    tokens: int
    distinct: int
    common: np.ndarray
    common_count: np.ndarray
    common_class: np.ndarray
    class_size: np.ndarray
    unseen: float
    network: Network

    def table(self) -> np.ndarray:
        """log10 P(class | first class of a text), one row per first class; the last has none."""
        n = self.network.size
        before = np.full((CONTEXT, (n + 1) * n), n)
        before[0] = np.repeat(np.arange(n + 1), n)
        return self.network.score(before, np.tile(np.arange(n), n + 1)).reshape(n + 1, n)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of each token, and the place of each text's end token."""
    text = w.split(texts, lower=True)
    last = text.data[text.end - 1].astype(np.uint64)
    for back in (2, 3):
        at = text.end - back
        last = last * np.uint64(256) + np.where(at >= text.start, text.data[at], 0).astype(np.uint64)
    ending = (w.mix(last) % np.uint64(ENDING_CLASSES)).astype(np.int32)
    ends = text.first[1:]
    return (np.insert(text.hashes().view(np.int64), ends, END), np.insert(ending, ends, 0),
            ends + np.arange(len(ends)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (word, ending, n, total): counts in training texts and in all."""
    held: list[tuple] = []

    def summed() -> pa.RecordBatch:
        word, ending, train = (np.concatenate(x) for x in zip(*held))
        held.clear()
        word, first, which = np.unique(word, return_index=True, return_inverse=True)
        return pa.record_batch([word, ending[first], np.bincount(which, train).astype(np.int64),
                                np.bincount(which)], ["word", "ending", "n", "total"])

    for batch in batches:
        for part, texts in w.slices(batch):
            word, ending, ends = _tokens(texts)
            train = part.column("train").to_numpy(zero_copy_only=False).astype(bool)
            held.append((word, ending, np.repeat(train, np.diff(ends, prepend=-1))))
            if sum(len(x[0]) for x in held) > _HELD:
                yield summed()
    if held:
        yield summed()


def _lookup(common: np.ndarray, classes: np.ndarray, word: np.ndarray, ending: np.ndarray,
            size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each word among the common ones, whether it is one, and its class."""
    at = np.minimum(np.searchsorted(common, word), len(common) - 1)
    found = common[at] == word
    own = np.where(found, classes[at], -1)
    return at, found, np.where(own >= 0, own, size - ENDING_CLASSES + ending)


def _previous(classes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Classes of the tokens before each, one row per distance; ``size`` stands before a text."""
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(classes)) - np.repeat(starts, np.diff(ends, prepend=-1))
    return np.stack([np.where(place >= k, np.roll(classes, k), size) for k in range(1, CONTEXT + 1)])


def _learn(common: np.ndarray, classes: np.ndarray, network: Network, passes: int) -> Callable:
    """Learn from texts; rows (block, sums) hold vectors times their weight, weight and its square."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, old, held = np.random.default_rng(0), network.square.copy(), []

        def use() -> None:
            before, after = (np.concatenate(x, axis=-1) for x in zip(*held))
            held.clear()
            for _ in range(passes):
                order = rng.permutation(len(after))
                for lo in range(0, len(order), _BATCH):
                    part = order[lo:lo + _BATCH]
                    network.learn(before[:, part], after[part], rng)

        for batch in batches:
            for _, texts in w.slices(batch):
                word, ending, ends = _tokens(texts)
                own = _lookup(common, classes, word, ending, network.size)[2].astype(np.int32)
                held.append((_previous(own, ends, network.size).astype(np.int32), own))
                if sum(len(x[1]) for x in held) > _HELD:
                    use()
        if held:
            use()
        gain = (network.square - old)[:, None]
        for lo in range(0, len(gain), _BLOCK):
            part = gain[lo:lo + _BLOCK]
            if part.any():
                sums = np.hstack([network.weights[lo:lo + _BLOCK] * part, part, part * part])
                yield pa.record_batch([[lo], [sums.astype(np.float32).tobytes()]], ["block", "sums"])
    return learn


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums")):
            total[block] = total.get(block, 0) + np.frombuffer(sums.as_buffer(), np.float32)
    for block, sums in total.items():
        yield pa.record_batch([[block], [sums.tobytes()]], ["block", "sums"])


def _train(docs: DataFrame, common: np.ndarray, classes: np.ndarray, network: Network,
           tokens: int) -> None:
    passes = int(np.ceil(np.sqrt(FEW_TOKENS / max(tokens, 1))))
    part = F.pmod(F.xxhash64("text"), F.lit(16))
    for lo, hi in ROUNDS:
        texts = docs.where(F.col("train") & (part >= lo) & (part < hi)).select("text")
        # Each task has its own copy of the vectors, so tasks are made of many tokens.
        learned = texts.coalesce(int(tokens * (hi - lo) / 16 / TASK_TOKENS) + 1).mapInArrow(
            _learn(common, classes, network, passes), "block long, sums binary")
        found = learned.repartition("block").mapInArrow(_add_blocks, "block long, sums binary")
        for block, sums in zip(*found.toArrow().to_pydict().values()):
            sums = np.frombuffer(sums, np.float32).reshape(-1, WIDTH + 2)
            known = np.flatnonzero(sums[:, WIDTH] > 0)
            mean = sums[known] / sums[known, WIDTH, None]
            network.weights[block + known] = mean[:, :WIDTH]
            network.square[block + known] += mean[:, WIDTH + 1]


def fit(docs: DataFrame) -> Model:
    """Count and learn from all rows of ``docs`` (text, train) whose ``train`` is true."""
    spark = docs.sparkSession
    counts = docs.mapInArrow(_count_words, "word long, ending int, n long, total long")
    counts = stored(counts.groupBy("word").agg(F.first("ending").alias("ending"),
                                               F.sum("n").alias("n"), F.sum("total").alias("total")),
                    "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    least = max(LEAST_COUNT, int(tokens ** (2 / 3) / OWN))
    frequent = F.col("n") >= least
    top = counts.orderBy(F.desc(frequent), F.desc("total"), "word").limit(
        max(COMMON_WORDS, counts.where(frequent).count())).toArrow().to_pydict()
    word, n = np.array([END, *top["word"]]), np.array([0, *top["n"]])
    word, first = np.unique(word[::-1], return_index=True)
    n = n[::-1][first]
    classes = np.full(len(word), -1)
    classes[n >= least] = np.arange((n >= least).sum())

    # Words that have no class of their own share one with others of their ending.
    own = spark.createDataFrame([(int(x),) for x in word[classes >= 0]] or [(END,)], "word long")
    shared = counts.where("n > 0").join(F.broadcast(own), "word", "left_anti")
    by_ending = shared.groupBy("ending").agg(F.sum("n").alias("n"),
                                             F.sum((F.col("n") == 1).cast("long")).alias("once"))
    class_size, once = np.zeros(ENDING_CLASSES), 0
    for row in by_ending.collect():
        class_size[row.ending], once = row.n, once + row.once
    network = Network(np.append(n[n >= least], class_size) + 0.5)
    _train(docs, word, classes, network, tokens)
    return Model(counts, tokens, distinct, word, n, classes, class_size,
                 max(0.5, once / ENDING_CLASSES), network)


def _score(model: dict) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = Model(counts=None, **model)
        size, row = m.network.size, TaskContext.get().partitionId() << 40
        base_of = np.log10(m.common_count + 0.5)
        inside = np.log10(np.where(m.common_count > 0, m.common_count, m.unseen))
        inside = np.where(m.common_class >= 0, 0, inside)
        shared = np.append(np.zeros(size - ENDING_CLASSES), -np.log10(m.class_size + m.unseen))
        every = np.log10(m.tokens + 0.5 * (m.distinct + 1))
        for batch in batches:
            for part, texts in w.slices(batch):
                word, ending, ends = _tokens(texts)
                at, found, own = _lookup(m.common, m.common_class, word, ending, size)
                chance = (m.network.score(_previous(own, ends, size), own) + shared[own]
                          + np.where(found, inside[at], 0))
                starts = np.append(0, ends[:-1] + 1)
                total = lambda x: np.add.reduceat(x, starts)
                rare = np.append(0, np.cumsum(~found))[np.append(starts, len(word))]
                yield pa.record_batch([
                    row + np.arange(len(texts)), part.column("_row"), np.diff(ends, prepend=-1),
                    total((found & (m.common_count[at] > 0)).astype(np.int64)),
                    total(np.where(found, base_of[at], 0) - every), total(chance),
                    pa.ListArray.from_arrays(rare.astype(np.int32), word[~found]),
                ], ["_nth", "_row", "n_tokens", "n_known", "base_score", "score", "rare"])
                row += len(texts)
    return score


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """log10 probability of every text.

    Returns ``_row`` (a struct of the other columns), ``n_tokens``, ``n_known``
    (tokens that the corpus has), ``base_score`` (by word frequency alone, with
    half a count added to each word) and ``score`` (by the model).  Null and
    empty texts hold the end token only.
    """
    rest = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*rest).alias("_row"), F.col(text).alias("text"))
    kind = rows.select("_row").schema["_row"].dataType.simpleString()
    small = {k: v for k, v in vars(model).items() if k != "counts"}
    first = stored(rows.mapInArrow(_score(small), f"_nth long, _row {kind}, n_tokens long, "
                                   "n_known long, base_score double, score double, "
                                   "rare array<long>"), "scores")
    rare = first.select("_nth", F.explode("rare").alias("word")).join(
        model.counts.where("n > 0").select("word", "n"), "word", "left")
    sums = rare.groupBy("_nth").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("base"),
        F.sum(F.log10(F.coalesce("n", F.lit(model.unseen)))).alias("own"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return first.drop("rare").join(sums, "_nth", "left").select(
        "_row", "n_tokens", (F.col("n_known") + zero("more")).alias("n_known"),
        (F.col("base_score") + zero("base")).alias("base_score"),
        (F.col("score") + zero("own")).alias("score"))
