"""Entry and exit rules, and the trading signals they produce.

A strategy is a pair of boolean conditions over a bar's indicators.  The
built-in one enters (``long``) when the 9-bar EMA is above the 26-bar EMA,
%K crosses down through 20 and MACD is above its signal line, and exits
(``short``) on the mirror conditions with %K crossing up through 80.  Only
the newest bar of each frame is tested and no position is tracked, so
repeated signals and a leading ``short`` are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNAL_COLUMNS = ["time", "zone", "subject_matter", "position"]

Rule = Callable[[], Column]


def rule_columns() -> dict[str, Column]:
    """The strict comparisons used by the strategy.

    EMA9 - EMA26 is the MACD, so both EMA rules read its sign.  Signs are exact, so
    equal values are neither over nor under.
    """
    return {
        "ema_over": F.col("macd_side") > 0,
        "ema_under": F.col("macd_side") < 0,
        "macd_over": F.col("gap_side") > 0,
        "macd_under": F.col("gap_side") < 0,
    }


def default_entry() -> Column:
    r = rule_columns()
    return r["ema_over"] & F.col("crossed_down") & r["macd_over"]


def default_exit() -> Column:
    r = rule_columns()
    return r["ema_under"] & F.col("crossed_up") & r["macd_under"]


def signals(indicators: DataFrame, entry: Rule = default_entry,
            exit: Rule = default_exit, keep: Sequence[str] = ()) -> DataFrame:
    """One row per bar where a rule holds: long for entry, short for exit.

    A bar where both rules hold gives both rows.  ``keep`` names further columns to return.
    """
    positions = F.filter(
        F.array(F.when(entry(), F.lit("long")), F.when(exit(), F.lit("short"))),
        lambda p: p.isNotNull())
    out = indicators.select("end_time", "zone", "stock_code", *keep,
                            F.explode(positions).alias("position"))
    return out.select(F.col("end_time").alias("time"), "zone",
                      F.col("stock_code").alias("subject_matter"), "position", *keep)
