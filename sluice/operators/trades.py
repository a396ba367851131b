"""Trades that a strategy's signals open and close.

A long signal opens a trade unless one is open, a short signal closes the open
one.  So what a signal does depends only on the one before it: a long signal
opens a trade if it is the first or follows a short one, and a short signal
closes one if it follows a long one.  Signals that do neither are left out, and
the others alternate, which numbers the trades.  Both steps are running aggregates in two
levels, so one stock with a long history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.scan import running_aggregate


def pair_trades(signals: DataFrame, by: tuple[str, ...] = ("stock_code",), chunk_rows: int = 1 << 20) -> DataFrame:
    """One row per trade of each series.

    ``signals`` has the columns ``by``, time, position (long or short), close and ``pos``, the
    bar's number in its series.  A trade has entry_time, entry_price, exit_time,
    exit_price, bars_held and ``gain``, the exit price over the entry price less 1, which is null for an
    entry price of 0.  All of the exit is null if the trade is still open.
    """
    keys, order = list(by), ["pos", "position"]
    chunk = F.floor(F.col("pos") / chunk_rows)
    seen = running_aggregate(signals, keys, order, chunk, F.struct("pos", "position"), "max", "_before")
    turns = seen.where(F.col("position") != F.coalesce("_before.position", F.lit("short")))
    numbered = running_aggregate(turns, keys, order, chunk, (F.col("position") == "long").cast("long"), "sum",
                                 "_trade", inclusive=True)

    def side(position: str, column: str) -> Column:
        return F.max(F.when(F.col("position") == position, F.col(column)))

    trades = numbered.groupBy(*keys, "_trade").agg(
        side("long", "time").alias("entry_time"), side("long", "close").alias("entry_price"),
        side("short", "time").alias("exit_time"), side("short", "close").alias("exit_price"),
        (side("short", "pos") - side("long", "pos")).alias("bars_held"))
    return trades.drop("_trade").withColumn(
        "gain", F.try_divide("exit_price", "entry_price") - 1)
