"""Near-duplicate groups by SimHash fingerprints, matched with a Golay code.

A text's fingerprint has 64 bits.  Each bit is the majority of that bit in the
XXH64 hashes of the text's word shingles.  Texts link if their fingerprints
differ in at most two bits.

To find such pairs without comparing all, a fingerprint is cut into three
segments.  Two wrong bits leave at least one segment without error, followed
(cyclically) or preceded by one with at most one.  So a key holds one segment as
it is and the codeword index that the next one decodes to in the binary Golay
code, in which every 23-bit word lies close to exactly one codeword.  One side
of the join decodes the segment alone, the other also with each single bit
flipped, which gives about five codewords.  Pairs that meet are verified by
their bit distance.

Only distinct fingerprints are compared, so exact copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import words as w
from sluice.llm.graph import components
from sluice.llm.tables import content_key, stored

SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_POLYNOMIAL = 0b101011100011
_BLOCK = 1 << 16


def _remainder(word: int) -> int:
    """Remainder of a 23-bit word divided by the code's generator polynomial."""
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY_POLYNOMIAL << (bit - 11)
    return word


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of each byte at each of its three places; the error of each remainder."""
    byte = np.array([[_remainder(value << 8 * place & 0x7FFFFF) for value in range(256)]
                     for place in range(3)])
    error = np.zeros(2048, np.int64)
    bits = [0, *(1 << i for i in range(23))]
    for a in bits:
        for b in bits:
            for c in bits:
                error[_remainder(a ^ b ^ c)] = a ^ b ^ c
    # a ^ b ^ c has up to three bits; the code has one pattern of these per remainder.
    return byte, error


_golay: list[tuple[np.ndarray, np.ndarray]] = []


def codeword_index(word: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword nearest to each 23-bit word."""
    if not _golay:
        _golay.append(_tables())
    byte, error = _golay[0]
    rest = byte[0][word & 255] ^ byte[1][word >> 8 & 255] ^ byte[2][word >> 16]
    return (word ^ error[rest]) >> 11


def segment_keys(prints: np.ndarray, nearby: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, and the number of the fingerprint each belongs to."""
    bits = prints.view(np.uint64)
    cut = [(bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    keys, rows = [], []
    for i in range(3):
        segment, size = cut[(i + 1) % 3], SEGMENTS[(i + 1) % 3][1]
        flips = np.array([0, *(1 << b for b in range(size))] if nearby else [0])
        index = np.sort(codeword_index(segment[:, None] ^ flips), axis=1)
        new = np.ones(index.shape, bool)
        new[:, 1:] = index[:, 1:] != index[:, :-1]
        row, _ = np.nonzero(new)
        keys.append((i << 34) + (cut[i][row] << 12) + index[new])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _majority(hashes: np.ndarray) -> int:
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), _BLOCK):
        part = hashes[lo:lo + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(shingle: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for part, texts in w.slices(batch):
                text = w.split(texts, lower=True)
                # One space after each word, whatever white space the text has there.
                word = text.inside()
                keep = np.append(word, True)
                keep[text.end] = True
                place = np.concatenate(([0], np.cumsum(keep[:-1])))
                raw = np.where(word, text.data, 32).astype(np.uint8)[keep[:-1]].tobytes()
                start, end = place[text.start], place[text.end]
                prints = []
                for lo, hi in zip(text.first[:-1].tolist(), text.first[1:].tolist()):
                    n = min(shingle, hi - lo)
                    hashes = np.fromiter(
                        (digest(raw[a:b], SEED) for a, b in
                         zip(start[lo:hi - n + 1].tolist(), end[lo + n - 1:hi].tolist())),
                        np.uint64) if n else np.zeros(0, np.uint64)
                    prints.append(_majority(hashes))
                yield pa.record_batch([part.column("_key"), part.column("_id"),
                                       pa.array(prints, pa.int64())], ["_key", "_id", "print"])
    return compute


def _keys(nearby: bool):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(lo, _BLOCK)
                keys, rows = segment_keys(part.column("print").to_numpy(), nearby)
                yield pa.record_batch([pa.array(keys), *(c.take(pa.array(rows))
                                                         for c in part.columns)],
                                      ["key", *part.schema.names])
    return compute


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                    row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``_key`` (its content key), ``_id``
    (its id), ``print`` (the fingerprint as a signed 64-bit number), ``group`` (the smallest
    fingerprint of its group) and ``component`` (the smallest id there).  ``max_bits`` may be 0 to 2.

    Words are runs of non-white-space with A-Z in lower case.  Texts shorter
    than a shingle are hashed whole.  Null and empty texts have fingerprint
    zero and link like any other.  Rows without an id take part, and ``component``
    is null in a group that has no id at all.  Unlike texts of one id stay apart.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    rows = docs.select(content_key(row_id, text).alias("_key"),
                       F.col(row_id).cast("long").alias("_id"), F.col(text).alias("text"))
    prints = stored(rows.mapInArrow(_fingerprints(shingle), "_key long, _id long, print long"),
                    "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("_id").alias("least")), "fingerprint-nodes")
    kind = "key long, print long"
    one = nodes.select("print").mapInArrow(_keys(False), kind).alias("one")
    many = nodes.select("print").mapInArrow(_keys(True), kind).alias("many")
    near = F.bit_count(F.col("one.print").bitwiseXOR(F.col("many.print")))
    links = one.join(many, (F.col("one.key") == F.col("many.key")) & near.between(1, max_bits))
    groups = components(links.select(F.col("one.print").alias("a"), F.col("many.print").alias("b")))
    # Only linked fingerprints have a row in groups; any other is its own group.
    group = nodes.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("component", "print").alias("group"))
    least = group.groupBy("group").agg(F.min("least").alias("component"))
    return prints.join(group.join(least, "group").select("print", "group", "component"), "print").select(
        "_key", "_id", "print", "group", "component")


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    Rows with an id come before those without, and among equal ids the text with the smallest content
    key stays.  Of rows that repeat in id and text only one stays.  Columns stay as they are.
    """
    best = near_duplicates(docs, shingle, max_bits).groupBy("group").agg(
        F.min(F.struct(F.col("_id").isNull(), "_id", "_key")).alias("best"))
    # Rows may hold columns that have no order, so repeated ones are told apart by their JSON text.
    rest = F.to_json(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c != "text")))
    rows = docs.select(content_key().alias("_key"), rest.alias("_rest"), F.struct("*").alias("_row"))
    rows = rows.groupBy("_key").agg(F.min_by("_row", "_rest").alias("_row"))
    return rows.join(best.select(F.col("best._key").alias("_key")), "_key").select("_row.*")
