"""Price-bar text files to typed bars (batch).

Input rows are the lines of bar files: ``file_id``, ``line_no`` (1-based)
and ``line``.  A file holds comment lines (``#``), header blocks of one line
``Bar period:<TAB>1min`` and bar blocks: a start-time line and one line per
stock with code, open, high, low, close and volume separated by tabs.  Empty
lines end blocks.

Cutting a file into blocks needs a running count of empty lines per file.
It is computed in two levels by ``running_aggregate`` over chunks of line
numbers, so a very large file is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.bartext import (drop_trailing_cr, header_period, is_blank, is_number,
                                      start_time, strip_ws)
from sluice.operators.scan import running_aggregate

LINE_KEY = ["file_id", "line_no"]
BAR_COLUMNS = ["file_id", "line_no", "stock_code", "end_time", "zone", "period_seconds",
               "open", "high", "low", "close", "volume"]
PRICE_FIELDS = ["open", "high", "low", "close", "volume"]


def blocks_with_lines(lines: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Blocks of each file with their lines.

    Columns: file_id, first_line_no, n_lines, text and ``lines``, an array of
    (line_no, clean, raw) in line order, where ``clean`` has one trailing
    carriage return removed and ``raw`` is the line as stored.
    """
    clean = lines.select("file_id", "line_no", F.col("line").alias("raw"),
                         drop_trailing_cr(F.col("line")).alias("clean"))
    kept = clean.where(~F.col("clean").startswith("#"))
    numbered = running_aggregate(
        kept, ["file_id"], ["line_no"], chunk=F.floor(F.col("line_no") / chunk_lines),
        value=(F.col("clean") == "").cast("long"), how="sum", out="_block")
    body = numbered.where(F.col("clean") != "")
    blocks = body.groupBy("file_id", "_block").agg(
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("line_no", "clean", "raw"))).alias("lines"),
        F.max(~is_blank(F.col("clean"))).alias("_has_text"))
    return blocks.where("_has_text").select(
        "file_id", "first_line_no", "n_lines",
        F.array_join(F.transform("lines", lambda x: x["clean"]), "\n").alias("text"), "lines")


def cut_blocks(lines: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Blocks as the replay feed sends them: file_id, first_line_no, n_lines, text."""
    return blocks_with_lines(lines, chunk_lines).drop("lines")


def with_periods(blocks: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Add ``period_seconds``: the period of the latest valid header before each block.

    A one-line block is a header; an invalid header sets nothing.  A period
    never carries over to another file.
    """
    first = strip_ws(F.col("lines")[0]["clean"])
    header = F.when(F.col("n_lines") == 1, header_period(first))
    marked = blocks.withColumn("_header", header)
    carried = running_aggregate(
        marked, ["file_id"], ["first_line_no"],
        chunk=F.floor(F.col("first_line_no") / chunk_lines),
        value=F.when(F.col("_header").isNotNull(),
                     F.struct("first_line_no", F.col("_header").alias("p"))),
        how="max", out="_last_header")
    return carried.withColumn("period_seconds", F.col("_last_header.p")).drop("_last_header")


def bar_line_checks(periods: DataFrame) -> DataFrame:
    """One row per bar line of every block of two or more lines, with checks."""
    data = periods.where(F.col("n_lines") >= 2)
    start = start_time(strip_ws(F.col("lines")[0]["clean"]))
    data = data.select("file_id", "first_line_no", "period_seconds", "lines",
                       F.col("lines")[0].alias("_start_line"), start.alias("_start"))
    # Fields are cut inside the generator, so that each line is cut once and not for every use of a field.
    cut = F.transform(F.slice("lines", 2, 1 << 30), lambda x: F.struct(
        x["line_no"].alias("line_no"), x["raw"].alias("raw"), F.split(strip_ws(x["clean"]), "\t", -1).alias("fields")))
    cut = F.transform(cut, lambda x: x.withField("numbers", F.transform(F.slice(x["fields"], 2, 5), strip_ws)))
    data = data.select("file_id", "first_line_no", "period_seconds", "_start_line", "_start",
                       F.explode(cut).alias("_l"))
    numbers_ok = F.lit(True)
    for i in range(5):
        numbers_ok = numbers_ok & is_number(F.col("_l.numbers")[i])
    line_reason = (F.when(F.size("_l.fields") != 6, F.lit("bar line needs six tab-separated fields"))
                   .when(~numbers_ok, F.lit("price or volume is not a number")))
    reason = (F.when(F.col("_start.ts").isNull(), F.lit("block has an invalid start time"))
              .when(F.col("period_seconds").isNull(), F.lit("no bar period before this block"))
              .otherwise(line_reason))
    return data.select(
        "file_id", F.col("_l.line_no").alias("line_no"), F.col("_l.raw").alias("line"),
        "period_seconds", "_start", "_start_line", F.col("_l.fields")[0].alias("stock_code"),
        F.col("_l.numbers").alias("_numbers"), reason.alias("reason"))


def typed_bars(checks: DataFrame) -> DataFrame:
    """Typed bars of the bar lines that passed every check."""
    bars = checks.where(F.col("reason").isNull())
    end = F.timestamp_micros(F.unix_micros(F.col("_start.ts"))
                             + F.col("period_seconds").cast("long") * 1_000_000)
    nums = [F.col("_numbers")[i].cast("double").alias(name)
            for i, name in enumerate(PRICE_FIELDS)]
    return bars.select("file_id", "line_no", "stock_code",
                       end.alias("end_time"), F.col("_start.zone").alias("zone"),
                       "period_seconds", *nums)


def parse_bars(lines: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Typed bars of every valid bar line (repeated bars are kept)."""
    periods = with_periods(blocks_with_lines(lines, chunk_lines), chunk_lines)
    return typed_bars(bar_line_checks(periods))


def rejects_of_blocks(periods: DataFrame) -> DataFrame:
    """Rejected lines of blocks that carry their period (see ``bar_rejects``)."""
    bad_headers = periods.where((F.col("n_lines") == 1) & F.col("_header").isNull()).select(
        "file_id", F.col("lines")[0]["line_no"].alias("line_no"),
        F.col("lines")[0]["raw"].alias("line"), F.lit("invalid bar period header").alias("reason"))
    checks = bar_line_checks(periods)
    bad_bars = checks.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")
    bad_starts = (checks.where(F.col("_start.ts").isNull())
                  .select("file_id", F.col("_start_line.line_no").alias("line_no"),
                          F.col("_start_line.raw").alias("line"))
                  .dropDuplicates(LINE_KEY)
                  .select(*LINE_KEY, "line", F.lit("invalid start time").alias("reason")))
    return bad_headers.unionByName(bad_starts).unionByName(bad_bars)


def bar_rejects(lines: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Lines that fail validation, as stored, with a reason.

    Invalid headers (a lone time line included), start-time lines with an
    invalid time, and bar lines of blocks with no valid time or no period,
    or without six fields or with a non-numeric number.
    """
    return rejects_of_blocks(with_periods(blocks_with_lines(lines, chunk_lines), chunk_lines))


def order_check(bars: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Add ``in_order``: the bar ends after every earlier bar of its stock.

    Arrival order is (file_id, line_no).  An out-of-order bar is not added to
    its stock's series, so a block sent twice is rejected the second time.
    """
    chunk = F.struct("file_id", F.floor(F.col("line_no") / chunk_lines).alias("_c"))
    checked = running_aggregate(bars, ["stock_code"], LINE_KEY, chunk=chunk,
                                value=F.col("end_time"), how="max", out="_latest")
    return checked.withColumn(
        "in_order", F.coalesce(F.col("end_time") > F.col("_latest"), F.lit(True))).drop("_latest")


def accepted_series(bars: DataFrame, chunk: str = "1 hour") -> DataFrame:
    """Accepted bars with ``pos``, their 1-based position in the stock's series.

    Accepted bars of a stock end strictly later than all earlier ones, so the
    series order is end-time order.  Positions are a running count in two
    levels by ``chunk`` of end time.
    """
    accepted = order_check(bars).where("in_order").drop("in_order")
    return running_aggregate(accepted, ["stock_code"], ["end_time"],
                             chunk=F.window("end_time", chunk).start,
                             value=F.lit(1).cast("long"), how="sum", out="pos", inclusive=True)


def period_blocks(lines: DataFrame) -> DataFrame:
    """file_id, first_line_no, period_seconds of every block of two or more lines."""
    periods = with_periods(blocks_with_lines(lines))
    return periods.where(F.col("n_lines") >= 2).select(
        "file_id", "first_line_no", F.col("period_seconds").cast("int"))


def resample(bars: DataFrame, seconds: int = 900) -> DataFrame:
    """Coarser bars per stock: one for each interval of ``seconds`` that holds a bar's end.

    Intervals are multiples of ``seconds`` since the Unix epoch; a bar that ends where one
    interval does belongs to it.  ``bars`` are accepted bars, of any periods.
    """
    micros = F.unix_micros("end_time")
    end = F.timestamp_micros(micros + F.pmod(-micros, F.lit(seconds * 1_000_000)))
    return bars.groupBy("stock_code", end.alias("_end")).agg(
        F.min_by("open", "end_time").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "end_time").alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars")).withColumnRenamed("_end", "end_time")
