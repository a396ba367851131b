"""Finding and removing benchmark passages in training texts.

A benchmark item is cut into windows of ``window`` consecutive words; an item
with fewer words is one window.  A text word inside any occurrence of such a
window is hit.  Words are runs of letters and digits, with A-Z in lower case;
every character beyond ASCII counts as a letter.

The windows' hashes are put into a set that travels with the query: a bit map of
fixed size.  Every text is scanned once.  Places that the set lets through are
joined with the windows' words, which verifies them.  A fuller set lets more
places through but never misses one.

Everything here is Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import content_key, stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SET_BITS = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """The words of a text column in lower case; null has none."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions use many times but Spark computes once."""
    row = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def _bit(value: Column) -> tuple[Column, Column]:
    """Place of a hash in the bit map: the number of its 64-bit part and the bit in it."""
    return F.pmod(value, F.lit(SET_BITS // 64)), F.pmod(F.shiftright(value, 40), F.lit(64))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of all items: (gram, length, item_id)."""
    split = once(items.select("item_id", "text"), words=words("text")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window))
    grams = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1),
                        lambda i: F.array_join(F.slice("words", i, length), " "))
    return split.select("item_id", length.alias("length"), F.explode(F.array_distinct(grams))
                        .alias("gram")).distinct()


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def find_benchmark(docs: DataFrame, items: DataFrame, window: int = 10,
                   row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words of each text that lie in benchmark windows.

    Returns one row per distinct pair of id and text: ``_key`` (its content
    key), ``_id``, ``n`` (how many rows share it), ``n_words``, ``hit`` (sorted
    word numbers from 0) and ``items`` (sorted ids, as strings, of items with a
    window in the text).  Null texts have no words; items without words match
    nothing; null item ids are left out of ``items``.
    """
    grams = stored(_windows(items, window), "benchmark-windows")
    hashed = grams.select("length", F.xxhash64(_hashes(F.split("gram", " "))).alias("hash"))
    part, bit = _bit(F.col("hash"))
    # The map has a fixed number of parts, and lengths run from 1 to the window's.
    maps: dict[int, dict[int, int]] = {}
    for row in hashed.groupBy("length", part.alias("part")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))).alias("bits")).collect():
        maps.setdefault(row.length, {})[row.part] = row.bits

    rows = docs.select(content_key(row_id, text).alias("_key"), F.col(row_id).alias("_id"),
                       F.col(text).alias("text"))
    split = once(once(rows, words=words("text")), hashes=_hashes(F.col("words")))

    def places(length: int, bits: dict[int, int]) -> Column:
        known = F.split(F.lit(",".join(str(bits.get(i, 0)) for i in range(SET_BITS // 64))), ",")
        known = known.cast("array<bigint>")

        def passes(i: Column) -> Column:
            part, bit = _bit(F.xxhash64(F.slice("hashes", i, length)))
            return F.getbit(F.get(known, part.cast("int")), bit.cast("int")) == 1

        some = F.size("words") >= length
        found = F.filter(F.sequence(F.lit(1), F.size("words") - length + 1), passes)
        return F.when(some, F.transform(found, lambda i: F.struct(
            (i - 1).alias("at"), F.lit(length).alias("length"),
            F.array_join(F.slice("words", i, length), " ").alias("gram"))))

    none = F.expr("cast(array() as array<struct<at:int,length:int,gram:string>>)")
    found = [F.coalesce(places(length, bits), none) for length, bits in sorted(maps.items())]
    scanned = stored(split.select("_key", "_id", F.size("words").alias("n_words"),
                                  F.concat(none, *found).alias("found")), "benchmark-places")
    hits = scanned.where("size(found) > 0").select("_key", F.inline("found")).join(
        grams, ["gram", "length"]).select(
        "_key", "item_id", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("word"))
    hits = hits.groupBy("_key").agg(
        F.array_sort(F.collect_set("word")).alias("hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return scanned.groupBy("_key", "_id", "n_words").agg(F.count(F.lit(1)).alias("n")).join(
        hits, "_key", "left").select(
        "_key", "_id", "n", "n_words",
        F.coalesce("hit", F.expr("cast(array() as array<int>)")).alias("hit"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def remove_benchmark(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Cut benchmark passages out of the ``text`` of ``docs``; all else stays as it is.

    A removed word takes along what stands between it and the next word.
    """
    found = find_benchmark(docs, items, window).where("size(hit) > 0").select("_key", "hit")
    rows = docs.select(content_key().alias("_key"), F.struct("*").alias("_row"))
    pieces = F.regexp_extract_all("_row.text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+[^0-9A-Za-z\x{80}-\x{10FFFF}]*"), F.lit(0))
    joined = once(rows.join(found, "_key", "left"),
                  pieces=F.when(F.col("hit").isNotNull(), pieces))
    start = F.regexp_extract("_row.text", r"^[^0-9A-Za-z\x{80}-\x{10FFFF}]*", 0)
    kept = F.filter(F.transform("pieces", lambda p, i: F.when(~F.array_contains("hit", i), p)),
                    lambda p: p.isNotNull())
    text = F.when(F.col("hit").isNull(), F.col("_row.text")).otherwise(
        F.concat(start, F.array_join(kept, "")))
    return joined.select("_row", text.alias("text")).select(
        *(F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))
