"""Text file sources: followed access-log folders and price-bar files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.bartext import HEADER_PREFIX, PERIOD_SECONDS


def _log_lines(lines: DataFrame, carriage_returns: bool) -> DataFrame:
    # Lines are split at line feeds only.
    value = F.col("value") if carriage_returns else F.regexp_replace("value", r"\r\z", "")
    place = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_modification_time", "file_block_start")]
    return lines.select(value.alias("value"), *place)


def follow_log_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      carriage_returns: bool = False) -> DataFrame:
    """New lines of the access-log files appearing in ``path``, as a stream.

    One row per line (``value``); the source checkpoint records the files already read, so a
    restart reads no file twice.  One carriage return at a line's end is left out unless
    ``carriage_returns`` asks for lines exactly as written.  Adds the file's path, its
    modification time and the start of the part that the line was read from.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _log_lines(reader.text(path), carriage_returns)


def read_log_folder(spark: SparkSession, path: str, carriage_returns: bool = False) -> DataFrame:
    """The same lines read once, for a backfill."""
    return _log_lines(spark.read.option("lineSep", "\n").text(path), carriage_returns)


LINE_STRUCT = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("clean", T.StringType()),
    T.StructField("raw", T.StringType()),
])

BLOCK_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("first_line_no", T.IntegerType()),
    T.StructField("n_lines", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("lines", T.ArrayType(LINE_STRUCT)),
    T.StructField("_header", T.IntegerType()),
    T.StructField("period_seconds", T.IntegerType()),
])


#: White space as the batch rules strip it, which leaves no-break spaces.
_WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                "\u2008\u2009\u200a\u2028\u2029\u205f\u3000")


def _strip(text: str) -> str:
    return text.strip(_WHITE_SPACE)


def _header_seconds(line: str) -> int | None:
    line = _strip(line)
    if not line.startswith(HEADER_PREFIX):
        return None
    return PERIOD_SECONDS.get(_strip(line[len(HEADER_PREFIX):]))


def _cut_file(file_id: int, text: str) -> Iterator[tuple]:
    """Blocks of one file, in order, each with the period in force."""
    lines = text.split("\n")
    if lines and lines[-1] == "" and text.endswith("\n"):
        lines.pop()
    block: list[tuple[int, str, str]] = []
    period = None

    def close(block):
        nonlocal period
        if not block or all(_strip(c) == "" for _, c, _ in block):
            return None
        header = _header_seconds(block[0][1]) if len(block) == 1 else None
        if header is not None:
            period = header
        return (file_id, block[0][0], len(block), "\n".join(c for _, c, _ in block),
                block, header, period)

    for number, raw in enumerate(lines, start=1):
        clean = raw[:-1] if raw.endswith("\r") else raw
        if clean.startswith("#"):
            continue
        if clean == "":
            out = close(block)
            if out:
                yield out
            block = []
        else:
            block.append((number, clean, raw))
    out = close(block)
    if out:
        yield out


def cut_file_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (file_id, text) rows of whole files to block rows, a file at a time."""
    names = [f.name for f in BLOCK_SCHEMA]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), None, pa.int32(), pa.int32()]
    for batch in batches:
        for file_id, text in zip(*(batch.column(c) for c in ("file_id", "text"))):
            columns = list(zip(*_cut_file(file_id.as_py(), text.as_py() or "")))
            if not columns:
                continue
            ends = np.cumsum([0, *columns[2]], dtype=np.int32)
            fields = zip(*(line for block in columns[4] for line in block))
            lines = pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(
                fields, (pa.int32(), pa.string(), pa.string()))], ["line_no", "clean", "raw"])
            yield pa.record_batch([pa.ListArray.from_arrays(ends, lines) if kind is None else pa.array(x, kind)
                                   for x, kind in zip(columns, kinds)], names)


def bar_file_blocks(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    file_id: Column | None = None) -> DataFrame:
    """Blocks of bar files appearing in ``path``, as a stream.

    Each file is a daily desk file read whole and cut into blocks in a
    function of its own: comment lines dropped, blocks ended by empty lines,
    blank blocks skipped, and each block given the period of the latest
    valid header before it in its file.  ``file_id`` derives the file's id
    from ``file_path``; by default it joins the file's modification time in
    milliseconds and 22 bits of its path's hash.  That orders files by arrival, as
    the source does, and tells files of equal time apart.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(path, wholetext=True).select(
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_time"))
    ids = file_id if file_id is not None else (
        F.unix_millis("file_time") * (1 << 22) + F.pmod(F.xxhash64("file_path"), F.lit(1 << 22)))
    return files.select(ids.alias("file_id"), "text").mapInArrow(cut_file_blocks, BLOCK_SCHEMA)
