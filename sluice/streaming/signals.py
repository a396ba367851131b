"""Trading signals over a stream of bar files.

Bar files arrive in a folder; each is cut into blocks, and bars are parsed
and validated with the same column expressions as in batch.  A stateful
function (``applyInPandasWithState``) keeps the last 42 accepted bars of each
stock, with no expiry.  It emits
the new bars once, after those kept from before, and marks each bar that does not end after
all earlier ones.  The indicators and rules are then evaluated by the operators of the
batch job, so their values are the same; bars out of order go to a quarantine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.functions.report import signal_report
from sluice.operators import bars, signals
from sluice.operators.indicators import (CROSS_LOOKBACK, FRAME, HIGH_LEVEL, LOW_LEVEL,
                                         STOCH_BARS, bar_indicators, crossed_sql, ema_sql, exact_side,
                                         level_code)

KEPT = FRAME - 1

#: Stocks are dealt to this many groups, each with one state, as a call per stock costs more than its bars.
STOCK_GROUPS = 1 << 10

NEW_COLUMNS = ["stock_code", "file_id", "line_no", "end_us", "zone", "high", "low", "close"]
KEPT_COLUMNS = ["stock_code", "end_us", "pos", "high", "low", "close"]
STATE_SCHEMA = ("stock_code array<string>, end_us array<long>, pos array<long>, high array<double>, "
                "low array<double>, close array<double>")

SERIES_SCHEMA = ("stock_code string, file_id long, line_no int, end_us long, zone string, pos long, high double, "
                 "low double, close double, in_order boolean, latest_us long, earlier boolean")


def advance_series(key: tuple, batches: Iterator[pd.DataFrame],
                   state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the new bars of a group of stocks, in arrival order, to the stocks' series.

    The bars that a stock kept from before come first, marked as ``earlier``.  ``latest_us`` is the
    latest end of a bar before, or the bar's own if it is the first.  That is the end of the last
    accepted bar, so the state needs no more than the bars kept.
    """
    new = pd.concat(list(batches), ignore_index=True)
    rows = {name: new[name].to_numpy() for name in NEW_COLUMNS}
    rows |= {"pos": np.zeros(len(new), np.int64), "earlier": np.zeros(len(new), bool)}
    untouched = [[] for _ in KEPT_COLUMNS]
    if state.exists:
        kept = [pd.Series(values).to_numpy() for values in state.get]
        touched = pd.Index(kept[0]).isin(rows["stock_code"])
        untouched = [values[~touched].tolist() for values in kept]
        n = int(touched.sum())
        before = dict(zip(KEPT_COLUMNS, (values[touched] for values in kept)))
        before |= {"file_id": np.zeros(n, np.int64), "line_no": np.zeros(n, np.int64),
                   "zone": np.full(n, "", object), "earlier": np.ones(n, bool)}
        rows = {name: np.concatenate([before[name], values]) for name, values in rows.items()}
    stock = pd.factorize(rows["stock_code"])[0]
    order = np.lexsort((rows["line_no"], rows["file_id"], rows["pos"], ~rows["earlier"], stock))
    rows, stock = {name: values[order] for name, values in rows.items()}, stock[order]
    first = np.append(True, stock[1:] != stock[:-1])
    end = rows["end_us"]
    # The running maximum of each stock: ends are numbered by size, and each stock's numbers lie above the last one's.
    ends, number = np.unique(end, return_inverse=True)
    top = ends[np.maximum.accumulate(number + stock * len(ends)) - stock * len(ends)]
    latest = np.where(first, end, np.roll(top, 1))
    in_order = first | (end > latest)
    # Positions go on from that of the first bar kept.
    start = np.flatnonzero(first)[np.cumsum(first) - 1]
    count = np.cumsum(in_order)
    rows["pos"] = count - count[start] + np.maximum(rows["pos"][start], 1)
    # How many accepted bars of its stock follow each bar.
    after = count[np.append(np.flatnonzero(first)[1:], len(end))[np.cumsum(first) - 1] - 1] - count
    last = in_order & (after < KEPT)
    state.update(tuple(old + rows[name][last].tolist() for name, old in zip(KEPT_COLUMNS, untouched)))
    yield pd.DataFrame(rows | {"in_order": in_order, "latest_us": latest})


def indicators_from_frames(frames: DataFrame) -> DataFrame:
    """Indicator and rule columns from frame arrays (closes, highs, lows).

    Arrays hold the bar and up to 42 earlier accepted bars, oldest first.
    """
    size = F.size("closes")

    def at(arr: str, back: Column) -> Column:
        return F.element_at(F.col(arr), (F.lit(-1) - back).cast("int"))

    def code(back: Column, level: int) -> Column:
        end = size - back
        start = F.greatest(F.lit(1), end - (STOCH_BARS - 1))
        length = (end - start + 1).cast("int")
        lo = F.array_min(F.slice("lows", start.cast("int"), length))
        hi = F.array_max(F.slice("highs", start.cast("int"), length))
        return level_code(at("closes", back), lo, hi, level)

    def earlier(level: int) -> Column:
        first = F.least(F.lit(CROSS_LOOKBACK), size - 1)
        codes = F.transform(F.sequence(first, F.lit(1), F.lit(-1)), lambda t: code(t, level))
        return F.when(size > 1, codes).otherwise(F.array().cast("array<int>"))

    lo_now = F.array_min(F.slice("lows", F.greatest(F.lit(1), size - (STOCH_BARS - 1)).cast("int"),
                                 F.least(size, F.lit(STOCH_BARS)).cast("int")))
    hi_now = F.array_max(F.slice("highs", F.greatest(F.lit(1), size - (STOCH_BARS - 1)).cast("int"),
                                 F.least(size, F.lit(STOCH_BARS)).cast("int")))
    sums = ema_sql(lambda j: f"(coalesce(try_element_at(closes, {-(j + 1)}), closes[0]) - close)")
    averaged = frames.select(
        "*", *[F.expr(sums[n]).alias(n) for n in ("ema26", "macd", "macd_signal")])
    averaged = averaged.withColumn("ema9", F.expr(sums["ema9"])).withColumn(
        "macd_gap", F.expr(sums["macd_gap"])).withColumn("_closes", F.col("closes"))
    averaged = averaged.withColumns({"macd_side": exact_side("macd", "macd"),
                                     "gap_side": exact_side("macd_gap", "gap")}).drop("_closes")
    step = averaged.select(
        "*",
        F.when(hi_now != lo_now,
               F.lit(100.0) * (F.col("close") - lo_now) / (hi_now - lo_now)).alias("stoch_k"),
        level_code(F.col("close"), lo_now, hi_now, LOW_LEVEL).alias("code20"),
        level_code(F.col("close"), lo_now, hi_now, HIGH_LEVEL).alias("code80"),
        earlier(LOW_LEVEL).alias("_prev20"), earlier(HIGH_LEVEL).alias("_prev80"))
    return step.select(
        "*",
        F.expr(crossed_sql("_prev20", "code20", "pos", now=-1, before=1)).alias("crossed_down"),
        F.expr(crossed_sql("_prev80", "code80", "pos", now=1, before=-1)).alias("crossed_up"),
    ).drop("_prev20", "_prev80")


def stream_bars(blocks: DataFrame) -> DataFrame:
    """Typed bars of a stream of blocks (columns of ``bar_file_blocks``)."""
    return bars.typed_bars(bars.bar_line_checks(blocks))


def signal_series(blocks: DataFrame) -> DataFrame:
    """Each new bar, and the earlier bars that the frames of a stock's new bars reach back to."""
    typed = stream_bars(blocks).select(
        "stock_code", "file_id", "line_no", F.unix_micros("end_time").alias("end_us"), "zone",
        "high", "low", "close")
    typed = typed.withColumn("_group", F.pmod(F.hash("stock_code"), F.lit(STOCK_GROUPS)))
    return typed.groupBy("_group").applyInPandasWithState(
        advance_series, SERIES_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def series_signals(series: DataFrame, entry: Callable[[], Column] = signals.default_entry,
                   exit: Callable[[], Column] = signals.default_exit) -> DataFrame:
    """Signals of the new accepted bars with their report text, one row per signal."""
    accepted = series.where("in_order").withColumn("end_time", F.timestamp_micros("end_us"))
    new = bar_indicators(accepted, keep=("zone", "earlier")).where("NOT earlier")
    sig = signals.signals(new, entry=entry, exit=exit)
    return sig.withColumn("text", signal_report(F.col("time"), F.col("zone"),
                                                F.col("subject_matter"), F.col("position")))


def print_signals(batch: DataFrame) -> None:
    """Print a batch's signals on the driver's console, one partition at a time."""
    for row in batch.select("subject_matter", "time", "text").toLocalIterator():
        print(f"{row['subject_matter']} {row['time']}\n{row['text']}")


def run_signal_job(blocks: DataFrame, out_path: str, checkpoint: str,
                   console: Callable[[DataFrame], None] | None = print_signals,
                   available_now: bool = True, roll_seconds: int = 300,
                   entry: Callable[[], Column] = signals.default_entry,
                   exit: Callable[[], Column] = signals.default_exit) -> StreamingQuery:
    """Write signal reports to rolling files and, from the same batch, the console.

    Each micro-batch's signals are computed once and persisted, then written
    to ``out_path/batch=<id>`` (reports separated by an empty line; a replay
    rewrites the same batch) and passed to ``console``.  Bars out of order, which no signal is
    based on, go to ``out_path/disorder``.  A trigger of ``roll_seconds`` closes files at least that often.
    """
    def each_batch(series: DataFrame, batch_id: int) -> None:
        series = series.persist()
        series.where("NOT in_order").select(
            "file_id", "line_no", "stock_code", F.timestamp_micros("end_us").alias("end_time"),
            F.timestamp_micros("latest_us").alias("latest_end_time")).write.mode("overwrite").parquet(
            f"{out_path}/disorder/batch={batch_id}")
        batch = series_signals(series, entry, exit).persist()
        batch.write.mode("overwrite").parquet(f"{out_path}/rows/batch={batch_id}")
        batch.select("text").write.mode("overwrite").option("lineSep", "\n\n").text(
            f"{out_path}/reports/batch={batch_id}")
        if console is not None:
            console(batch)
        batch.unpersist()
        series.unpersist()

    writer = signal_series(blocks).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{roll_seconds} seconds")
    return writer.start()


def run_bar_rejects(blocks: DataFrame, path: str, checkpoint: str,
                    available_now: bool = True, trigger_seconds: int = 60) -> StreamingQuery:
    """Quarantine the rejected lines of a block stream, with reasons."""
    writer = (bars.rejects_of_blocks(blocks).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", path))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=f"{trigger_seconds} seconds")).start()


def run_block_feed(blocks: DataFrame, path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Write the blocks of a bar-file stream to a Parquet feed, each block once."""
    writer = (blocks.select("file_id", "first_line_no", "n_lines", "text").writeStream
              .format("parquet").option("checkpointLocation", checkpoint).option("path", path))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="10 seconds")).start()
