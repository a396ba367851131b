"""Bar and signal jobs over a folder of input tables (``bar_lines.parquet``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.report import signal_report
from sluice.operators import bars, indicators, signals
from sluice.operators.sweep import sweep
from sluice.operators.trades import pair_trades
from sluice.tables import read_table, written


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_lines").select("file_id", "line_no", "line")


def bar_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.cut_blocks(_lines(spark, tables_dir))


def bar_period_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.period_blocks(_lines(spark, tables_dir))


def bar_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.parse_bars(_lines(spark, tables_dir))


def bar_rejects(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write lines that fail validation to a quarantine table."""
    return written(bars.bar_rejects(_lines(spark, tables_dir)), "bar-rejects", path)


def bar_order_check(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write all bars, those out of order to a folder of their own: ``in_order=false``."""
    checked = written(bars.order_check(bars.parse_bars(_lines(spark, tables_dir))),
                      "bar-order", path, parts=("in_order",))
    return checked.select("file_id", "line_no", "stock_code", "end_time", "in_order")


def accepted_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.accepted_series(bars.parse_bars(_lines(spark, tables_dir)))


def indicator_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.bar_indicators(accepted_bars(spark, tables_dir))


def bar_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.bar_frames(accepted_bars(spark, tables_dir))


def ema_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_table(spark, tables_dir).select("stock_code", "end_time", "ema9", "ema26")


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_table(spark, tables_dir).select("stock_code", "end_time", "macd")


def macd_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_table(spark, tables_dir).select("stock_code", "end_time", "macd_signal")


def stochastic_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_table(spark, tables_dir).select("stock_code", "end_time", "stoch_k")


def crossed_down(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_table(spark, tables_dir).select(
        "stock_code", "end_time", F.col("crossed_down").alias("crossed"))


def crossed_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_table(spark, tables_dir).select(
        "stock_code", "end_time", F.col("crossed_up").alias("crossed"))


def rule_over_under(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = signals.rule_columns()
    return indicator_table(spark, tables_dir).select(
        "stock_code", "end_time", *[c.alias(n) for n, c in rules.items()])


def bar_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_table(spark, tables_dir).select(*indicators.INDICATOR_COLUMNS)


def signal_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_table(spark, tables_dir).where(signals.default_entry()).select(
        "stock_code", "end_time")


def signal_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_table(spark, tables_dir).where(signals.default_exit()).select(
        "stock_code", "end_time")


def trading_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.signals(indicator_table(spark, tables_dir))


def with_report(sig: DataFrame) -> DataFrame:
    return sig.withColumn("text", signal_report(F.col("time"), F.col("zone"),
                                                F.col("subject_matter"), F.col("position")))


def signal_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_report(trading_signals(spark, tables_dir)).select("subject_matter", "time", "text")


def strategy_custom(spark: SparkSession, tables_dir: str,
                    entry: Callable[[], Column] | None = None,
                    exit: Callable[[], Column] | None = None) -> DataFrame:
    """Signals of a user-supplied rule pair; the example enters on a %K cross
    down through 20 alone and exits on a cross up through 80 alone."""
    entry = entry or (lambda: F.col("crossed_down"))
    exit = exit or (lambda: F.col("crossed_up"))
    return signals.signals(indicator_table(spark, tables_dir), entry=entry, exit=exit)


def bar_resample(spark: SparkSession, tables_dir: str, seconds: int = 900) -> DataFrame:
    """Bars of ``seconds`` per stock, built from all accepted bars."""
    checked = bars.order_check(bars.parse_bars(_lines(spark, tables_dir)))
    return bars.resample(checked.where("in_order"), seconds)


def signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade that the built-in strategy opens, with its gain."""
    found = signals.signals(indicator_table(spark, tables_dir), keep=("stock_code", "close", "pos"))
    return pair_trades(found)


def strategy_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades and gains of the strategy for nine combinations of average period and %K levels."""
    return sweep(accepted_bars(spark, tables_dir))
