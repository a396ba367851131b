"""Aligning the tokens that two tokenizers give to the same texts.

Both token lists of a text cover the same bytes.  Where a token of each ends at the same
byte, the lists are cut; the tokens between two cuts form a group and link with each other.  A
dictionary from end to index of each list gives the common ends and the slices.

Neither tokenizer joins bytes across a single space between two words, so texts are cut there
first, and each distinct piece of a block of texts is encoded and aligned once.

How often an id pair is linked is counted over all documents.  Blocks send each
pair they hold once, with its number of documents, and get its total back, so a pair
that stands in every document costs one row per block.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sluice.llm import words as w
from sluice.llm.tables import stored

BLOCK_BYTES = 2 << 20
_LARGE = 1 << 16
_REMEMBERED = 200_000
_BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _byte_values() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Pair:
    """A byte-level tokenizer A and a piece tokenizer B, which puts a space before texts itself."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.known: dict[str, tuple[list[int], list[int]]] = {}
        self.a = Tokenizer.from_str(byte_level.decode())
        # Strings of special tokens inside texts are plain text.
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        value, tokens = _byte_values(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.a_bytes[i] = bytes(value[c] for c in token) if set(token) <= value.keys() else token.encode()
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece holds a space after another character, so words depend on each other")
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]

    def encode(self, texts: list[str], times: list[int]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text with a space before it; texts that come several times are remembered."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        both = list(map(self.known.get, texts))
        new = [i for i, ids in enumerate(both) if ids is None]
        for at in range(0, len(new), 8192):
            part = new[at:at + 8192]
            a = self.a.encode_batch_fast([" " + texts[i] for i in part], add_special_tokens=False)
            for i, encoding, b in zip(part, a, self.b.encode([texts[i] for i in part], num_threads=1)):
                both[i] = ids = encoding.ids, b
                if times[i] > 1:
                    self.known[texts[i]] = ids
        return [a for a, _ in both], [b for _, b in both]


@lru_cache(2)
def _pair(byte_level: bytes, pieces: bytes) -> Pair:
    # Tasks already use all cores.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Pair(byte_level, pieces)


class _Tokens:
    """The tokens of many texts in one row, with the bytes that each covers."""

    def __init__(self, ids: list[list[int]], token_bytes: list[bytes]):
        self.first = np.cumsum([0, *map(len, ids)])
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, self.first[-1])
        self.data = b"".join(map(token_bytes.__getitem__, self.ids.tolist()))
        self.ends = np.cumsum(np.array([len(t) for t in token_bytes])[self.ids])

    def texts(self) -> list[bytes]:
        """What the tokens of each text say."""
        at = np.concatenate([[0], self.ends])[self.first].tolist()
        return [self.data[lo:hi] for lo, hi in zip(at, at[1:])]


def _runs(lo: np.ndarray, count: np.ndarray) -> np.ndarray:
    """lo, lo + 1, ... for each lo, count of them."""
    return np.repeat(lo - (np.cumsum(count) - count), count) + np.arange(count.sum())


@dataclass
class Groups:
    """Slices of both token lists between common ends; group i ends before a_end[i] and b_end[i]."""

    a: np.ndarray
    b: np.ndarray
    a_end: np.ndarray
    b_end: np.ndarray

    def __post_init__(self) -> None:
        self.n_a, self.n_b = np.diff(self.a_end, prepend=0), np.diff(self.b_end, prepend=0)

    @classmethod
    def between(cls, a: _Tokens, b: _Tokens) -> Groups:
        a_at = dict(zip(a.ends.tolist(), range(1, len(a.ids) + 1)))
        b_at = dict(zip(b.ends.tolist(), range(1, len(b.ids) + 1)))
        common = sorted(a_at.keys() & b_at.keys())
        return cls(a.ids, b.ids, *(np.fromiter(map(at.__getitem__, common), np.int64, len(common))
                                   for at in (a_at, b_at)))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(group, a * 2**32 + b, times) of the linked id pairs; pairs may come several times."""
        large = np.flatnonzero(self.n_a * self.n_b > _LARGE)
        n_a, n_b = self.n_a.copy(), self.n_b.copy()
        n_a[large] = 0
        group = np.repeat(np.arange(len(n_a)), n_a)
        left = np.repeat(self.a[_runs(self.a_end - self.n_a, n_a)], n_b[group])
        right = self.b[_runs((self.b_end - n_b)[group], n_b[group])]
        found = [(np.repeat(group, n_b[group]), (left << 32) + right, np.ones(len(left), np.int64))]
        for i in large.tolist():
            # Long groups repeat few ids, so each pair of different ids is written once.
            (x, n), (y, m) = (np.unique(ids[end[i] - size[i]:end[i]], return_counts=True) for ids, end, size in
                              ((self.a, self.a_end, self.n_a), (self.b, self.b_end, self.n_b)))
            pairs = ((x[:, None] << 32) + y).ravel()
            found.append((np.full(len(pairs), i), pairs, np.outer(n, m).ravel()))
        return tuple(map(np.concatenate, zip(*found)))

    def written(self, first: np.ndarray) -> list[str]:
        """Groups first[i] to first[i + 1] as text, for each i."""
        group_a, group_b = (np.repeat(np.arange(len(n)), n) for n in (self.n_a, self.n_b))
        order = np.concatenate([np.arange(len(self.a)) + (self.b_end - self.n_b)[group_a],
                                np.arange(len(self.b)) + self.a_end[group_b]])
        mark = np.zeros(len(order), np.int64)
        mark[self.a_end - 1], mark[len(self.a) + self.b_end - 1] = 1, 2
        token = np.empty(len(order), np.int64)
        token[order] = 3 * np.concatenate([self.a, self.b]) + mark
        names, token = np.unique(token, return_inverse=True)
        names = [f"{name // 3}{',|;'[name % 3]}" for name in names.tolist()]
        text = "".join(map(names.__getitem__, token.tolist()))
        size = np.cumsum(np.array([0, *map(len, names)])[np.concatenate([[0], token + 1])])
        at = size[np.concatenate([[0], self.a_end + self.b_end])[first]].tolist()
        return [text[lo:max(lo, hi - 1)] for lo, hi in zip(at, at[1:])]


def _align_block(pair: Pair, texts: list[str | None]) -> list[pa.Array]:
    """Counts, groups and links of each text; the first row also has the id pairs of the block."""
    number: dict[str, int] = {}
    places = [[number.setdefault(part, len(number)) for part in _BETWEEN_WORDS.split(text)] if text else []
              for text in texts]
    pieces = list(number)
    size = np.array([len(own) for own in places])
    place = np.fromiter(chain.from_iterable(places), np.int64, size.sum())
    a_ids, b_ids = pair.encode(pieces, np.bincount(place, minlength=len(pieces)).tolist())
    a, b = _Tokens(a_ids, pair.a_bytes), _Tokens(b_ids, pair.b_bytes)
    if not a.data == b.data == "".join([" " + piece for piece in pieces]).encode():
        lost = [not x == y == (" " + piece).encode() for piece, x, y in zip(pieces, a.texts(), b.texts())]
        places = [[] if any(map(lost.__getitem__, own)) else own for own in places]
        size = np.array([len(own) for own in places])
        place = np.fromiter(chain.from_iterable(places), np.int64, size.sum())
        a, b = (_Tokens([[] if gone else own for own, gone in zip(ids, lost)], known)
                for ids, known in ((a_ids, pair.a_bytes), (b_ids, pair.b_bytes)))
    del a_ids, b_ids, number
    groups = Groups.between(a, b)
    first = np.searchsorted(groups.a_end, a.first, "right")
    names = groups.written(first)
    links_before = np.concatenate([[0], np.cumsum(groups.n_a * groups.n_b)])
    count = np.stack([np.diff(a.first), np.diff(b.first), np.diff(first), np.diff(links_before[first])], axis=1)

    ends = np.concatenate([[0], np.cumsum(size)])
    total = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(count[place], axis=0)])[ends], axis=0)
    found = [";".join(map(names.__getitem__, own)) for own in places]

    # Links by piece, then by text: each text has a piece once, with its number there.
    group, pairs, times = groups.links()
    ids, pair_of = np.unique(pairs, return_inverse=True)
    owner = np.searchsorted(first, group, "right") - 1
    order = np.argsort(owner, kind="stable")
    pair_of, times = pair_of[order], times[order]
    many = np.bincount(owner, minlength=len(pieces))
    start = np.cumsum(many) - many
    key, again = np.unique(np.repeat(np.arange(len(texts)), size) * max(len(pieces), 1) + place, return_counts=True)
    row, place = np.divmod(key, max(len(pieces), 1))
    entry = _runs(start[place], many[place])
    key, slot = np.unique(np.repeat(row, many[place]) * max(len(ids), 1) + pair_of[entry], return_inverse=True)
    # Sums in doubles are exact up to 2**53.
    linked = np.bincount(slot, times[entry] * np.repeat(again, many[place]), len(key)).astype(np.int64)
    row, own = np.divmod(key, max(len(ids), 1))
    ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    once = np.repeat([0, len(ids)], [1, len(texts)]).astype(np.int32)
    return [*(pa.array(c) for c in total.T), pa.array(found, pa.string()),
            pa.ListArray.from_arrays(ends, own.astype(np.int32)), pa.ListArray.from_arrays(ends, linked),
            pa.ListArray.from_arrays(once, ids),
            pa.ListArray.from_arrays(once, np.bincount(own, minlength=len(ids)).astype(np.int64))]


def align(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """Align the tokens of each text: one row per row of ``docs``.

    Returns doc_id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` and ``groups``,
    written as ``a1,a2|b1;a3|b2,b3`` with the ids of the first tokenizer before
    each bar.  Further columns serve ``count_links``.

    A space is put before each text.  Null and empty texts, and those that a tokenizer does
    not give back byte by byte, have no tokens.  Rows that repeat count each.  Other
    columns are left out.  ``byte_level_file`` is a tokenizers file with a byte-level vocabulary,
    ``pieces_file`` a sentencepiece model that keeps white space; only the driver reads them.
    """
    files = Path(byte_level_file).read_bytes(), Path(pieces_file).read_bytes()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block = _pair(*files), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, texts in w.slices(batch, limit=BLOCK_BYTES):
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(np.full(part.num_rows, block)),
                     *_align_block(pair, texts.to_pylist())],
                    ["doc_id", "block", *_COUNTS, "groups", "own", "times", "pairs", "holders"])
                block += 1

    kind = docs.select("doc_id").schema.simpleString()[7:-1]
    return docs.select("doc_id", "text").mapInArrow(
        compute, f"{kind}, block: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups: string, "
        "own: array<int>, times: array<long>, pairs: array<long>, holders: array<long>")


def _sums(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """Per text of a block: its links to each id's most frequent partner, and the sum of their counts."""
    order = np.argsort(totals.column("number").to_numpy())
    total, best = (totals.column(c).to_numpy(zero_copy_only=False)[order] for c in ("total", "best"))
    own, times = (rows.column(c).combine_chunks() for c in ("own", "times"))
    ends = np.concatenate([[0], np.cumsum(own.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
    own, times = own.flatten().to_numpy(), times.flatten().to_numpy()
    sums = [np.diff(np.concatenate([[0], np.cumsum(times * value[own])])[ends]) for value in (best, total)]
    return rows.drop_columns(["block", "own", "times"]).append_column("n_best", pa.array(sums[0], pa.int64())) \
        .append_column("count_sum", pa.array(sums[1], pa.int64()))


def count_links(aligned: DataFrame) -> DataFrame:
    """Add how common the links of each text are, counted over all texts of ``aligned``.

    An id pair's count is the number of texts that hold it linked.  ``n_best`` is the number
    of links whose count is the highest of their first id; ``count_sum`` adds up the counts of all links.
    """
    aligned = stored(aligned, "aligned")
    held = aligned.where(F.size("pairs") > 0).select(
        F.col("block").alias("home"), F.posexplode(F.arrays_zip("pairs", "holders"))).select(
        "home", F.col("pos").alias("number"), "col.pairs", "col.holders")
    total = held.groupBy("pairs").agg(F.sum("holders").alias("total")).withColumn(
        "first", F.shiftright("pairs", 32))
    # One row per id of the first vocabulary.
    most = F.broadcast(total.groupBy("first").agg(F.max("total").alias("most")))
    total = total.join(most, "first").select("pairs", "total", (F.col("total") == F.col("most")).alias("best"))
    back = held.join(total, "pairs").select("home", "number", "total", "best")
    rows = aligned.drop("pairs", "holders")
    kind = rows.drop("block", "own", "times").schema.simpleString()[7:-1]
    return rows.groupBy("block").cogroup(back.groupBy("home")).applyInArrow(
        _sums, f"{kind}, n_best: long, count_sum: long")
