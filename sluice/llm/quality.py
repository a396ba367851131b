"""Document quality scores learned from preferences between pairs of documents.

A Bradley-Terry model gives every document a strength, a weighted sum of text
features.  The chance that one document is preferred to another is the logistic
function of the difference of their strengths.  Each labelled good document is
preferred to each labelled bad one; the weights minimise the logistic loss over
all such pairs.

Strengths have no natural zero.  The cut between good and bad is the quantile of
the labelled documents' strengths at the share of bad ones.  Scores are shifted
so that this cut has the score ``threshold``.

Features come from the bytes and words of the whole text: how often capitals,
digits, symbols and other bytes occur, how long words are, and how much
repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import words as w
from sluice.llm.tables import carrying, stored

THRESHOLD = 0.7
_STEPS = 25
_SHRINK = 1e-3
#: Documents whose strengths lie in the same quarter are taken together, as are those beyond 32.
_BINS, _BINS_PER_UNIT = 256, 4
BROADCAST_LABELS = 2_000_000
_PROSE = [ord(c) for c in ".,;:'\"()?-"]
#: The class of each byte: 0 other, 1 capital, 2 digit, 3 symbol, 4 punctuation, 5 not ASCII.
_CLASS = np.zeros(256, np.int64)
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 3
_CLASS[_PROSE] = 4
_CLASS[128:] = 5


@dataclass
class Model:
    """Feature means and weights, and the strength that separates good from bad."""

    mean: np.ndarray
    weight: np.ndarray
    cut: float
    threshold: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; at least ``threshold`` just where the cut is reached."""
        over = (x - self.mean) @ self.weight - self.cut
        shift = np.log(self.threshold / (1 - self.threshold))
        score = 1 / (1 + np.exp(-np.clip(over + shift, -500, 500)))
        below = np.nextafter(self.threshold, 0)
        return np.where(over >= 0, np.maximum(score, self.threshold), np.minimum(score, below))


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; null and empty texts are alike."""
    text = w.split(texts)
    docs, owner, hashes = len(texts), text.documents(), text.hashes()
    n_words = np.diff(text.first)
    some = np.maximum(n_words, 1)
    length = text.end - text.start
    n_bytes = np.maximum(np.bincount(owner, length, docs), 1)
    classes = np.repeat(owner * 6, length) + _CLASS[text.data[text.inside()]]
    shares = np.bincount(classes, minlength=docs * 6).reshape(docs, 6)[:, 1:] / n_bytes[:, None]
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    _, first = np.unique(w.mix(hashes + owner.astype(np.uint64)), return_index=True)
    distinct = np.bincount(owner[first], minlength=docs) / some
    base = np.column_stack([shares, np.bincount(owner[1:], again, docs) / some, distinct,
                            n_bytes / some / 10])
    size = np.log1p(n_words) / 5
    return np.column_stack([base, np.sqrt(base), base > 0.02, base > 0.3, size, size * distinct,
                            n_words == 0, n_words < 20]).astype(np.float64)


def _pair_sums(x: np.ndarray, good: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For bad and for good documents, by strength: their number and the sums of their features."""
    z = x - mean
    place = np.clip(np.floor((z @ weight) * _BINS_PER_UNIT) + _BINS // 2, 0, _BINS - 1).astype(int)
    place += good * _BINS
    columns = [np.bincount(place, minlength=2 * _BINS)]
    columns += [np.bincount(place, column, 2 * _BINS) for column in z.T]
    return np.column_stack(columns).reshape(2, _BINS, -1)


def _preferences(sums: np.ndarray, spread: np.ndarray, weight: np.ndarray
                 ) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean logistic loss over all pairs of a good and a bad document, its slope and its curvature.

    Documents of like strength are taken together at their mean strength.  Only the
    curvature, which sets the length of a step, is an estimate: features vary
    by ``spread`` (a covariance) among documents of like strength.
    """
    bad, good = (side[side[:, 0] > 0] for side in sums)
    share_bad, share_good = bad[:, 0] / bad[:, 0].sum(), good[:, 0] / good[:, 0].sum()
    mean_bad, mean_good = bad[:, 1:] / bad[:, :1], good[:, 1:] / good[:, :1]
    ahead = (mean_good @ weight)[:, None] - (mean_bad @ weight)[None, :]
    pairs = share_good[:, None] * share_bad[None, :]
    wrong = 1 / (1 + np.exp(np.clip(ahead, -500, 500)))
    loss = (pairs * np.logaddexp(0, -ahead)).sum() + _SHRINK / 2 * weight @ weight
    miss, doubt = pairs * wrong, pairs * wrong * (1 - wrong)
    slope = miss.sum(axis=0) @ mean_bad - miss.sum(axis=1) @ mean_good + _SHRINK * weight
    cross = mean_good.T @ doubt @ mean_bad
    curve = (mean_good.T * doubt.sum(axis=1) @ mean_good + mean_bad.T * doubt.sum(axis=0) @ mean_bad
             - cross - cross.T + 2 * doubt.sum() * spread + _SHRINK * np.eye(len(weight)))
    return loss, slope, curve


def _total(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray],
           join: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add) -> np.ndarray:
    """Join what ``part`` makes of the features and labels of each batch of ``rows``."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                new = part(x, batch.column("good").to_numpy(zero_copy_only=False))
                found = new if found is None else join(found, new)
        if found is not None:
            yield pa.record_batch([pa.array([found.astype(np.float64).tobytes()]), pa.array([list(found.shape)])],
                                  ["data", "shape"])

    found = None
    for row in rows.mapInArrow(parts, "data binary, shape array<long>").collect():
        new = np.frombuffer(row.data).reshape(row.shape)
        found = new if found is None else join(found, new)
    return found


def _cut(rows: DataFrame, strength: Callable[[np.ndarray], np.ndarray], bad: int) -> float:
    """The middle between the strengths at places ``bad`` and ``bad`` + 1 in order of strength."""
    def ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.array([a[0] + b[0], np.minimum(a[1], b[1]), np.maximum(a[2], b[2])])

    edges = np.array([-np.inf, np.inf])
    while True:
        def counted(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            s = strength(x)
            place = np.searchsorted(edges, s, "right") - 1
            n, least, most = (np.full(len(edges), v) for v in (0.0, np.inf, -np.inf))
            np.add.at(n, place, 1)
            np.minimum.at(least, place, s)
            np.maximum.at(most, place, s)
            return np.array([n, least, most])

        n, least, most = _total(rows, counted, ends)
        up_to = np.cumsum(n)
        at = int(np.searchsorted(up_to, bad))
        if up_to[at] == bad:
            return float((most[at] + least[at + 1:].min()) / 2)
        if least[at] == most[at]:
            # Equal documents all reach the cut, however their strengths are rounded.
            return float(least[at]) - 1e-9
        inner = np.linspace(least[at], most[at], _BINS)
        edges = np.unique(np.concatenate([[-np.inf], inner, [np.nextafter(most[at], np.inf), np.inf]]))


def _learn(rows: DataFrame, threshold: float) -> Model:
    """Minimise the loss over all pairs of ``rows`` (x, good) by Newton's method."""
    width = features(pa.array([""])).shape[1]

    def moments(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        one = np.column_stack([np.ones(len(x)), good, x])
        return one.T @ one

    sums = _total(rows, moments)
    if sums is None or sums[0, 1] in (0, sums[0, 0]):
        return Model(np.zeros(width), np.zeros(width), 0.0, threshold)
    n, n_good, mean = sums[0, 0], sums[0, 1], sums[0, 2:] / sums[0, 0]
    covariance = sums[2:, 2:] / n - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(covariance), 0)) + 1e-9
    spread = covariance / np.outer(scale, scale)

    def at(weight: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        found = _total(rows, lambda x, good: _pair_sums(x / scale, good, mean / scale, weight))
        return _preferences(found, spread, weight)

    weight = np.zeros(width)
    loss, slope, curve = at(weight)
    step = np.linalg.solve(curve, slope)
    for _ in range(_STEPS):
        new = at(weight - step)
        if new[0] > loss:
            step = step / 4
            continue
        gain, weight = loss - new[0], weight - step
        loss, slope, curve = new
        if gain < 1e-3 * loss:
            break
        step = np.linalg.solve(curve, slope)
    weight = weight / scale
    return Model(mean, weight, _cut(rows, lambda x: (x - mean) @ weight, int(n - n_good)), threshold)


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int | None = None,
        threshold: float = THRESHOLD) -> Model:
    """Learn from all labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad).
    Ids with labels of both kinds, null labels and null ids are left out.  Without
    labels of both kinds every document scores ``threshold``.  For a quick trial
    ``fit_rows`` names how many labelled ids take part, chosen by the hash of their id.

    Features are written once.  Each step goes through them where they lie and
    returns sums of a fixed size.
    """
    clear = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    clear = clear.select("doc_id", (F.col("quality") > 0).alias("good"))
    if fit_rows is not None:
        clear = clear.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.slices(batch):
                x = features(texts)
                ends = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
                yield pa.record_batch([part.column("good"), pa.ListArray.from_arrays(ends, x.ravel())],
                                      ["good", "x"])

    few = clear.count() <= BROADCAST_LABELS
    rows = docs.select("doc_id", "text").join(F.broadcast(clear) if few else clear, "doc_id").select("good", "text").mapInArrow(
        measured, "good boolean, x array<double>")
    return _learn(stored(rows, "features"), threshold)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Score every row: ``_row`` (a struct of all columns), ``score`` and ``predicted``.

    ``predicted`` is 1 if the score reaches the model's threshold, else 0.
    Null and empty texts are scored like any other.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.slices(batch, f"_row.{text}"):
                score = model.scores(features(texts))
                yield pa.record_batch([part.column("_row"), score,
                                       (score >= model.threshold).astype(np.int32)],
                                      ["_row", "score", "predicted"])

    return docs.select(F.struct("*").alias("_row")).mapInArrow(
        scored, carrying(docs.schema, "_row, score double, predicted int"))
