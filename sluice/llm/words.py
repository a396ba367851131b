"""Splitting Arrow text columns into words and hashing them with numpy.

Words are runs of bytes other than ASCII white space.  All words of a slice of
documents are found at once, so no Python loop runs per word.  A slice holds a
few megabytes of text, or one document if that is longer, which bounds the
memory of a task whatever the batch size is.

Hashes are 64-bit polynomials over random byte values, taken modulo 2**64.
Equal words have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


class _Kept(dict):
    """Tables that each process computes for itself; tasks are sent an empty one."""

    def __reduce__(self):
        return dict, ()


_powers: dict[int, np.ndarray] = _Kept()


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = known = np.multiply.accumulate(steps)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _rolled(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[lo:hi] for each pair, independent of the place."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    back = _power(pow(_BASE, -1, 2**64), len(values) + 1)
    return mix((total[hi] - total[lo]) * back[lo])


@dataclass
class Words:
    """The words of a slice of documents, in order.

    ``first`` holds, per document, the number of its first word, and the total
    at the end; ``start`` and ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def hashes(self) -> np.ndarray:
        return _rolled(_BYTE[self.data], self.start, self.end)

    def inside(self) -> np.ndarray:
        """For each byte, whether it belongs to a word."""
        return ~_SPACE[self.data]

    def documents(self) -> np.ndarray:
        """The number of the document that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def span_hashes(words: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Hash of the word hashes lo to hi (exclusive), for each pair."""
    return _rolled(words, lo, hi)


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes."""
    lo = np.arange(max(0, len(words) - length + 1))
    return _rolled(words, lo, lo + length)


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of all texts; null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0]:at[-1]] if raw else np.zeros(0, np.uint8)
    at = at - at[0]
    if lower:
        data = _LOWER[data]
    word = ~_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edge = at[(at > 0) & (at < len(data))]
    begins[edge] = word[edge]
    ends[edge - 1] = word[edge - 1]
    start = np.flatnonzero(begins)
    return Words(data, np.searchsorted(start, at), start, np.flatnonzero(ends) + 1)


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES
           ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text each, with their texts.

    ``text`` names a column, or as ``row.text`` a field of a struct column.
    """
    column, _, field = text.partition(".")
    texts = batch.column(column)
    texts = pc.struct_field(texts, field) if field else texts
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0)
                     .to_numpy(zero_copy_only=False).astype(np.int64))
    lo = 0
    while lo < batch.num_rows:
        hi = int(np.searchsorted(size, (size[lo - 1] if lo else 0) + limit, "right"))
        hi = min(max(hi, lo + 1), batch.num_rows)
        yield batch.slice(lo, hi - lo), texts.slice(lo, hi - lo)
        lo = hi
