"""Backtests of the trading strategy for a grid of parameters.

The faster average's period and the two %K levels vary; everything else is that
of the built-in strategy.  All combinations come from one pass over the bars'
frames: the averages are further weighted sums of the same differences, and the
levels further comparisons with the same range.  Only signals, which are few,
are multiplied by the grid.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.indicators import (exact_side, frame_differences, frame_weights, level_code, weighted_sql,
                                         with_crossings)
from sluice.operators.trades import pair_trades

FAST_PERIODS = (5, 9, 12)
LEVELS = ((10, 90), (20, 80), (30, 70))
GRID = "fast int, low int, high int"


def sweep_signals(series: DataFrame, fast: Sequence[int] = FAST_PERIODS,
                  levels: Sequence[tuple[int, int]] = LEVELS, chunk_rows: int = 1 << 20) -> DataFrame:
    """Long and short signals of every combination: fast, low, high, stock_code, pos, time, close, position."""
    diffs = frame_differences(series, chunk_rows, keep=())
    bar_cols = [c for c in diffs.columns if not c.startswith("_d")]
    sums = {f"_{name}{f}": weighted_sql(frame_weights(f)[name], lambda j: f"_d{j}")
            for f in fast for name in ("macd", "signal")}
    summed = diffs.select(*bar_cols, *[F.expr(sql).alias(name) for name, sql in sums.items()])
    summed = summed.withColumns({f"_gap{f}": F.col(f"_macd{f}") - F.col(f"_signal{f}") for f in fast})
    sides = {f"_{name}_side{f}": exact_side(f"_{name}{f}", name, f) for f in fast for name in ("macd", "gap")}
    codes = {f"_code{level}": level_code(F.col("close"), F.col("_lo"), F.col("_hi"), level)
             for level in sorted({x for pair in levels for x in pair})}
    judged = summed.withColumns(sides | codes).select(
        "stock_code", "pos", "end_time", "close", "_chunk", "_halo", *sides, *codes)
    down = {f"_down{low}": (f"_code{low}", -1, 1) for low, _ in levels}
    up = {f"_up{high}": (f"_code{high}", 1, -1) for _, high in levels}
    crossed = with_crossings(judged, down | up).where(
        ~F.col("_halo") & reduce(or_, [F.col(name) for name in down | up]))
    found = []
    for f, (low, high) in product(fast, levels):
        macd, gap = F.col(f"_macd_side{f}"), F.col(f"_gap_side{f}")
        rules = {"long": (macd > 0) & F.col(f"_down{low}") & (gap > 0),
                 "short": (macd < 0) & F.col(f"_up{high}") & (gap < 0)}
        found += [F.when(rule, F.struct(F.lit(f).alias("fast"), F.lit(low).alias("low"), F.lit(high).alias("high"),
                                        F.lit(position).alias("position"))) for position, rule in rules.items()]
    return crossed.select("stock_code", "pos", F.col("end_time").alias("time"), "close",
                          F.explode(F.array_compact(F.array(*found))).alias("_s")).select(
        "_s.*", "stock_code", "pos", "time", "close")


def sweep(series: DataFrame, fast: Sequence[int] = FAST_PERIODS,
          levels: Sequence[tuple[int, int]] = LEVELS, chunk_rows: int = 1 << 20) -> DataFrame:
    """One row per combination, also without trades.

    Returns fast, low, high, trades, closed (trades with an exit), wins (closed at a
    higher price than opened) and mean_gain, null without any gain.
    """
    trades = pair_trades(sweep_signals(series, fast, levels, chunk_rows),
                         by=("fast", "low", "high", "stock_code"), chunk_rows=chunk_rows)
    summed = trades.groupBy("fast", "low", "high").agg(
        F.count(F.lit(1)).alias("trades"), F.count("exit_time").alias("closed"),
        F.count_if(F.col("exit_price") > F.col("entry_price")).alias("wins"), F.avg("gain").alias("mean_gain"))
    grid = series.sparkSession.createDataFrame([(f, *pair) for f, pair in product(fast, levels)], GRID)
    return grid.join(summed, ["fast", "low", "high"], "left").fillna(0, ["trades", "closed", "wins"])
