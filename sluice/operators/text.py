"""Word segmentation of request texts with a frequency dictionary.

Request bodies are JSON objects whose ``raw`` member is the text.  A text is
cut into pieces: maximal runs of Han characters (U+4E00 to U+9FFF), maximal
runs of ASCII letters and digits (one token each) and every other character
on its own.  A Han run is split into the sequence of dictionary words and
single characters that maximises the sum of ln(freq / total), a single
character absent from the dictionary (or of frequency 0) counting as
frequency 1.  Ties go to the longer first word, then likewise for the rest.

The work is spread as Spark jobs: runs are exploded into their candidate
substrings, which are matched to the dictionary by a join; each distinct run
is solved once (repeated texts are common), in a vectorised pandas function
that only walks the matched candidates; the words are then put back in text
order per request.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.bartext import strip_ws

HAN_RUN = r"[\x{4E00}-\x{9FFF}]+"
PIECE_PATTERN = r"(?s)[\x{4E00}-\x{9FFF}]+|[A-Za-z0-9]+|."

BROADCAST_WORDS = 2_000_000


def load_dictionary(word_freqs: DataFrame) -> DataFrame:
    """One row per trimmed word; the entry with the largest entry_no wins."""
    trimmed = word_freqs.select("entry_no", strip_ws(F.col("word")).alias("word"), "freq", "tag")
    return (trimmed.where(F.col("word") != "")
            .groupBy("word")
            .agg(F.max_by(F.struct("freq", "tag"), "entry_no").alias("_e"))
            .select("word", F.col("_e.freq").alias("freq"), F.col("_e.tag").alias("tag")))


def json_text(body: Column) -> Column:
    """Struct (valid, raw, reason) of a JSON request body.

    Valid bodies are exactly one JSON value, possibly surrounded by white
    space, that is an object whose ``raw`` member is a JSON string (the last
    one when repeated).  Requires ``spark.sql.variant.allowDuplicateKeys``.
    """
    parsed = F.try_parse_json(body)
    kind = F.schema_of_variant(parsed)
    raw_kind = F.schema_of_variant(F.try_variant_get(parsed, "$.raw", "variant"))
    # Wrapping in brackets exposes text after the first value as an error.
    # The array ends early at a bracket that follows the value, so a second one with a
    # further element must have two.
    single = F.coalesce((F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
                        & (F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2),
                        F.lit(False))
    reason = (F.when(body.isNull(), F.lit("no body"))
              .when(parsed.isNull() | ~single, F.lit("not a single JSON value"))
              .when(~kind.startswith("OBJECT"), F.lit("body is not a JSON object"))
              .when(raw_kind.isNull(), F.lit("no raw member"))
              .when(raw_kind != "STRING", F.concat(F.lit("raw is not a string but "),
                                                    F.lower(raw_kind))))
    valid = reason.isNull()
    return F.struct(valid.alias("valid"),
                    F.when(valid, F.try_variant_get(parsed, "$.raw", "string")).alias("raw"),
                    reason.alias("reason"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """req_id, valid, raw and reason for every request body."""
    return requests.select("req_id", "body", json_text(F.col("body")).alias("_j")).select(
        "req_id", "body", "_j.valid", "_j.raw", "_j.reason")


def _advantage(a: tuple[int, int], b: tuple[int, int], step: list[int], freq: list[int],
               total: int) -> int:
    """Positive if split ``a`` of a run is more probable than ``b``, 0 if they are equal.

    Both are given as the end and the frequency of their first part.  Whole
    numbers are compared, and only up to the place where the splits meet.
    """
    (at_a, value_a), (at_b, value_b) = a, b
    while at_a != at_b:
        if at_a < at_b:
            value_a, value_b, at_a = value_a * freq[at_a], value_b * total, at_a + step[at_a]
        else:
            value_a, value_b, at_b = value_a * total, value_b * freq[at_b], at_b + step[at_b]
    return value_a - value_b


def split_run(run: str, matches: list[tuple[int, int, int]], total: int) -> list[str]:
    """The most probable split of a Han run, given its (start, length, freq) dictionary matches.

    Sums of logarithms decide, unless they are so close that rounding could.
    """
    n, log_total = len(run), math.log(total)
    options: list[list[tuple[int, int]]] = [[] for _ in range(n)]
    freq = [1] * n
    for start, length, f in matches:
        if length == 1:
            freq[start] = f
        else:
            options[start].append((length, f))
    best, step = [0.0] * (n + 1), [1] * n
    for i in range(n - 1, -1, -1):
        best[i] = math.log(freq[i]) - log_total + best[i + 1]
        for length, f in sorted(options[i]):
            value = math.log(f) - log_total + best[i + length]
            ahead = value - best[i]
            if abs(ahead) <= 1e-9 * (1 - value):
                ahead = _advantage((i + length, f), (i + step[i], freq[i]), step, freq, total)
            if ahead >= 0:
                best[i], step[i], freq[i] = value, length, f
    words, i = [], 0
    while i < n:
        words.append(run[i:i + step[i]])
        i += step[i]
    return words


def _splitter(total: int):
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def best_split(runs: pd.Series, starts: pd.Series, lens: pd.Series,
                   freqs: pd.Series) -> pd.Series:
        return pd.Series([split_run(run, [tuple(map(int, m)) for m in zip(*found)], total)
                          for run, *found in zip(runs, starts, lens, freqs)])
    return best_split


def segment_texts(texts: DataFrame, dictionary: DataFrame, key: str = "req_id") -> DataFrame:
    """(key, words) for every text row (key, raw); words concatenate to raw."""
    usable = dictionary.where(F.col("freq") > 0).select("word", "freq")
    stats = dictionary.agg(F.sum("freq").alias("total"),
                           F.max(F.length("word")).alias("longest"),
                           F.count(F.lit(1)).alias("words")).first()
    total, longest, n_words = stats["total"] or 1, stats["longest"] or 1, stats["words"]

    texts = texts.where("raw IS NOT NULL").select(key, F.transform(
        F.regexp_extract_all(F.col("raw"), F.lit(PIECE_PATTERN), 0),
        lambda piece, no: F.struct(no.alias("piece_no"), piece.alias("piece"))).alias("_pieces"))

    def is_han(x: Column) -> Column:
        return x["piece"].rlike("^" + HAN_RUN)

    pieces = texts.select(key, F.explode(F.filter("_pieces", is_han)).alias("_p")).select(key, "_p.*")
    runs = pieces.select(F.col("piece").alias("run")).distinct()
    candidates = runs.select(
        "run", F.explode(F.sequence(F.lit(0), F.length("run") - 1)).alias("start")
    ).select("run", "start", F.explode(F.sequence(
        F.lit(1), F.least(F.lit(longest), F.length("run") - F.col("start")))).alias("len"))
    candidates = candidates.withColumn("word", F.substring("run", F.col("start") + 1, F.col("len")))
    # The dictionary is broadcast only while its size is known to be small.
    words = F.broadcast(usable) if n_words <= BROADCAST_WORDS else usable
    # Only candidates found in the dictionary go on, and the first one of each
    # run, so that grouping them gives one row per run.
    found = F.when(F.col("freq").isNotNull(), F.struct("start", "len", "freq"))
    matched = candidates.join(words, "word", "left").where(
        "freq IS NOT NULL OR start = 0 AND len = 1").groupBy("run").agg(
        F.array_sort(F.collect_list(found)).alias("_m"))
    solved = matched.select(
        "run", _splitter(total)(
            F.col("run"), F.col("_m.start"), F.col("_m.len"), F.col("_m.freq")).alias("words"))
    split_runs = pieces.join(solved, pieces["piece"] == solved["run"]).select(
        key, F.array(F.struct("piece_no", "words")).alias("_parts"))
    # The other pieces are words already.  They stay together, one row per text.
    others = texts.select(key, F.transform(
        F.filter("_pieces", lambda x: ~is_han(x)),
        lambda x: F.struct(x["piece_no"].alias("piece_no"), F.array(x["piece"]).alias("words"))).alias("_parts"))
    return others.unionByName(split_runs).groupBy(key).agg(
        F.flatten(F.transform(F.array_sort(F.flatten(F.collect_list("_parts"))),
                              lambda x: x["words"])).alias("words"))


def segmentation_results(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """req_id, valid, words and the JSON result {"raw", "words"} of every request."""
    checked = validate_requests(requests)
    valid = checked.where("valid").select("req_id", "raw")
    words = segment_texts(valid, dictionary)
    out = checked.join(words, "req_id", "left")
    result = F.when(F.col("valid"), F.to_json(F.struct("raw", "words")))
    return out.select("req_id", "valid", F.when(F.col("valid"), F.col("words")).alias("words"),
                      result.alias("result"))


def word_uses(texts: DataFrame) -> DataFrame:
    """How often each word stands in the column ``words``, and in how many rows: word, uses, texts."""
    uses = F.transform("words", lambda w: F.struct(w.alias("word"), F.lit(1).alias("uses"), F.lit(0).alias("texts")))
    once = F.transform(F.array_distinct("words"),
                       lambda w: F.struct(w.alias("word"), F.lit(0).alias("uses"), F.lit(1).alias("texts")))
    return texts.select(F.explode(F.concat(uses, once)).alias("_w")).groupBy("_w.word").agg(
        F.sum("_w.uses").alias("uses"), F.sum("_w.texts").alias("texts"))


def keywords(texts: DataFrame, top: int = 20, key: str = "req_id") -> DataFrame:
    """The words of two and more characters that best tell each text (key, words) from the others.

    A word scores its uses in the text times ln(texts / texts with the word).  Equal
    scores are ranked by word.  Returns key, rank, word, uses and score.
    """
    found = texts.select(key, F.explode("words").alias("word")).where(F.length("word") > 1)
    uses = found.groupBy(key, "word").agg(F.count(F.lit(1)).alias("uses"))
    spread = uses.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    scored = uses.join(spread, "word").withColumn(
        "score", F.round(F.col("uses") * F.log(F.lit(float(texts.count())) / F.col("_n")), 6))
    best = Window.partitionBy(key).orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        key, "rank", "word", "uses", "score")
