"""Strategy indicators per bar, each recomputed inside the bar's own frame.

The frame of a bar is the bar and up to 42 earlier accepted bars of its
stock, oldest first.  Within a frame with closes x[0..m-1]:

* EMA of period n: e[0] = x[0], e[i] = e[i-1] + k (x[i] - e[i-1]), k = 2/(n+1).
* MACD = EMA9 - EMA26.
* Signal line: EMA18 of the MACD values m[i] computed over x[0..i], so m[0] = 0.
* Stochastic %K over the bar and up to 13 earlier bars:
  100 (close - min low) / (max high - min low), NULL when the range is zero.

Every recurrence is linear in the closes and restarts in each frame, so each
value is a fixed 43-term weighted sum of the last 43 closes.  A short frame
(a stock's first 42 bars) is padded with the stock's first close, which
gives exactly the same values.  MACD and the signal line are written as sums
of (older close - current close), so a flat frame gives exactly 0.

Rows are evaluated with lag and bounded frames over (stock, chunk) windows;
``with_halo`` copies the last 42 bars of each chunk into the next, so a stock
with a very long series is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sluice.operators.scan import with_halo

FRAME = 43          # bars in a frame: 26 + 18 - 1
STOCH_BARS = 14     # bars in the %K range
CROSS_LOOKBACK = FRAME - STOCH_BARS   # 29 earlier bars searched for a crossing
FAST, SLOW, SIGNAL = 9, 26, 18
LOW_LEVEL, HIGH_LEVEL = 20, 80

INDICATOR_COLUMNS = ["stock_code", "end_time", "close", "ema9", "ema26", "macd",
                     "macd_signal", "stoch_k"]


def _ema_run(xs: list[Fraction], n: int) -> list[Fraction]:
    k = Fraction(2, n + 1)
    out = [xs[0]]
    for x in xs[1:]:
        out.append(out[-1] + k * (x - out[-1]))
    return out


@lru_cache(maxsize=None)
def exact_weights(fast_bars: int = FAST) -> dict[str, list[Fraction]]:
    """Weights by lag (0 = current bar) of each indicator over a full frame.

    ``fast_bars`` takes the place of 9 in the faster average and in MACD.

    Found by running the recurrences on unit impulses in exact arithmetic.
    """
    names = ["ema9", "ema26", "macd", "signal"]
    weights: dict[str, list[Fraction]] = {n: [Fraction(0)] * FRAME for n in names}
    for i in range(FRAME):
        xs = [Fraction(int(j == i)) for j in range(FRAME)]
        fast, slow = _ema_run(xs, fast_bars), _ema_run(xs, SLOW)
        macd = [a - b for a, b in zip(fast, slow)]
        signal = _ema_run(macd, SIGNAL)
        lag = FRAME - 1 - i
        weights["ema9"][lag] = fast[-1]
        weights["ema26"][lag] = slow[-1]
        weights["macd"][lag] = macd[-1]
        weights["signal"][lag] = signal[-1]
    weights["gap"] = [m - s for m, s in zip(weights["macd"], weights["signal"])]
    return weights


@lru_cache(maxsize=None)
def frame_weights(fast_bars: int = FAST) -> dict[str, list[float]]:
    """The same weights as doubles."""
    return {k: [float(w) for w in v] for k, v in exact_weights(fast_bars).items()}


def weighted_sql(weights: list[float], diff: Callable[[int], str]) -> str:
    """SQL text of sum over lags j >= 1 of weight[j] * diff(j)."""
    return " + ".join(f"({w!r}D) * {diff(j)}" for j, w in enumerate(weights) if j > 0)


def ema_sql(diff: Callable[[int], str], close: str = "close") -> dict[str, str]:
    """SQL text of ema9, ema26, macd, macd_signal and macd_gap (macd - signal).

    ``diff(j)`` is the SQL of (close j bars back - current close), with
    the frame padded by the stock's first close.  Each EMA's weights sum to
    1, those of MACD and its signal line to 0, so EMA = close + sum w_j diff_j
    and MACD = sum v_j diff_j, which stays exact for large prices.  On a flat
    frame both EMAs equal the close and MACD, its signal line and their gap are
    exactly 0.
    """
    w = frame_weights()
    return {
        "ema9": "ema26 + macd",
        "ema26": f"{close} + ({weighted_sql(w['ema26'], diff)})",
        "macd": weighted_sql(w["macd"], diff),
        "macd_signal": weighted_sql(w["signal"], diff),
        "macd_gap": "macd - macd_signal",
    }


def _digits(weight: Fraction) -> tuple[int, int]:
    """The first 15 decimals of a weight as an integer, and the next 15."""
    high, rest = divmod(weight * 10**15, 1)
    return int(high), int(rest * 10**15)


def exact_side(value: str, weights: str, fast_bars: int = FAST) -> Column:
    """Sign of ``value`` (the sum of the frame's closes times ``weights``): -1, 0 or 1.

    A double has a sign also where the exact value is zero.  So values within rounding
    error are summed again in integers: differences of closes in millionths, times
    weights of 30 decimals.  What is left below that precision is zero.
    The frame is the array ``_closes``, oldest first.  Differences from 1e9 on keep the sign of the double.
    """
    high, low = zip(*map(_digits, exact_weights(fast_bars)[weights][::-1]))
    top, bottom = F.array_max("_closes"), F.array_min("_closes")
    near = F.abs(F.col(value)) <= 1e-12 * F.greatest(F.abs(top), F.abs(bottom))
    sums = F.expr(f"""aggregate(
        zip_with(concat(array_repeat(_closes[0], {FRAME} - size(_closes)), _closes),
                 arrays_zip(array({", ".join(f"{w}L" for w in high)}), array({", ".join(f"{w}L" for w in low)})),
                 (x, w) -> struct(cast(round((x - close) * 1e6) as decimal(16,0)) as d, w['0'] as high, w['1'] as low)),
        struct(cast(0 as decimal(38,0)) as high, cast(0 as decimal(38,0)) as low, cast(0 as decimal(38,0)) as error),
        (s, x) -> struct(cast(s.high + x.d * cast(x.high as decimal(16,0)) as decimal(38,0)) as high,
                         cast(s.low + x.d * cast(x.low as decimal(16,0)) as decimal(38,0)) as low,
                         cast(s.error + abs(x.d) as decimal(38,0)) as error),
        s -> CASE WHEN abs(s.high * 1000000000000000BD + s.low) <= s.error THEN 0
                  ELSE sign(s.high * 1000000000000000BD + s.low) END)""")
    return F.when(top == bottom, F.lit(0)).when(near & (top - bottom < 1e9), sums.cast("int")).otherwise(
        F.signum(value).cast("int"))


def level_code(close: Column, lo: Column, hi: Column, level: int) -> Column:
    """Exact side of %K against ``level``: -1 below, 0 equal, 1 above, 2 undefined.

    Prices are rounded to 6 decimals and compared without division:
    sign(100 (close - lo) - level (hi - lo)).  Prices from 1e24 on are beyond
    exact comparison and count as undefined.  Where doubles are far from a tie, for which
    rounding can shift both sides by less than 0.001, their sign is the exact one.
    """
    def dec(c: Column) -> Column:
        return F.round(c, 6).try_cast("decimal(30,6)")

    side = F.signum(F.lit(100) * (dec(close) - dec(lo)) - F.lit(level) * (dec(hi) - dec(lo)))
    exact = F.when(dec(hi) == dec(lo), F.lit(2)).otherwise(F.coalesce(side.cast("int"), F.lit(2)))
    gap = F.lit(100.0) * (close - lo) - F.lit(float(level)) * (hi - lo)
    size = F.greatest(F.abs(close), F.abs(lo), F.abs(hi))
    clear = (hi - lo > 1e-5) & (size < 1e15) & (F.abs(gap) > 1e-3 + 1e-12 * size)
    return F.when(clear, F.signum(gap).cast("int")).otherwise(exact)


def crossed_sql(earlier: str, now_code: str, pos: str, now: int, before: int) -> str:
    """SQL text: does the indicator cross a level on this bar?

    ``earlier`` is the array of level codes of up to 29 earlier bars, oldest
    first.  The current code must be ``now``; walking back and skipping
    codes equal to 0, the first code met must be ``before``.  When every
    earlier bar is a tie and the walk reaches the stock's first bar (fewer
    than 29 earlier bars), it counts as a crossing.  A NULL %K (code 2)
    stops the walk.
    """
    met = f"try_element_at(filter(reverse({earlier}), x -> x <> 0), 1)"
    return (f"coalesce({now_code} = {now}, false) AND {pos} > 1 AND "
            f"coalesce({met} = {before}, {met} IS NULL AND size({earlier}) < {CROSS_LOOKBACK})")


def frame_differences(series: DataFrame, chunk_rows: int, keep: Sequence[str]) -> DataFrame:
    """Each bar with what its indicators are made of, in one shuffle by (stock, chunk).

    Adds ``_closes`` (the frame), ``_lo`` and ``_hi`` (the range of 14 bars) and ``_d1`` to ``_d42``,
    the differences of earlier closes to the current one; a short frame is padded with the stock's
    first close.  ``_chunk`` and ``_halo`` are those of ``with_halo``.
    """
    base_cols = ["stock_code", "end_time", "pos", "high", "low", "close", *keep]
    chunked = with_halo(series.select(*base_cols), "pos", chunk_rows, FRAME - 1)
    w = _by_chunk()
    span = w.rowsBetween(-(STOCH_BARS - 1), 0)
    framed = chunked.select(
        "*",
        F.first("close").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_first"),
        F.collect_list("close").over(w.rowsBetween(-(FRAME - 1), 0)).alias("_closes"),
        F.min("low").over(span).alias("_lo"),
        F.max("high").over(span).alias("_hi"))
    return framed.select(
        *chunked.columns, "_lo", "_hi", "_closes",
        *[F.expr(f"coalesce(try_element_at(_closes, {-(j + 1)}), _first) - close").alias(f"_d{j}")
          for j in range(1, FRAME)])


def _by_chunk() -> WindowSpec:
    return Window.partitionBy("stock_code", "_chunk").orderBy("pos")


def with_crossings(bars: DataFrame, crossings: dict[str, tuple[str, int, int]]) -> DataFrame:
    """Add a boolean column per crossing: name -> (column of level codes, side now, side before).

    Ties before the bar are skipped, up to 29 bars back.  If all are ties and the
    stock's first bar is reached, the bar counts as crossing.
    """
    before = _by_chunk().rowsBetween(-CROSS_LOOKBACK, -1)
    met = {name: F.last(F.nullif(F.col(code), F.lit(0)), ignorenulls=True).over(before).alias(f"_met_{name}")
           for name, (code, _, _) in crossings.items()}
    # How many earlier bars the look-back holds: fewer only near the stock's first bar.
    walked = bars.select("*", *met.values(), F.count(F.lit(1)).over(before).alias("_earlier"))

    def crossing(name: str, code: str, now: int, side_before: int) -> Column:
        last = F.col(f"_met_{name}")
        start_reached = last.isNull() & (F.col("_earlier") < CROSS_LOOKBACK)
        return (F.coalesce(F.col(code) == now, F.lit(False)) & (F.col("pos") > 1)
                & F.coalesce(last == side_before, start_reached)).alias(name)

    return walked.select(*bars.columns, *[crossing(name, *rule) for name, rule in crossings.items()])


def bar_indicators(series: DataFrame, chunk_rows: int = 1 << 20,
                   keep: tuple[str, ...] = ("zone",)) -> DataFrame:
    """Indicators and rule inputs for every accepted bar.

    ``series`` has stock_code, end_time, high, low, close and ``pos`` (the
    bar's 1-based position in its stock's series).  Adds ema9, ema26, macd,
    macd_signal, macd_gap, macd_side and gap_side (the exact signs of macd and macd_gap), stoch_k, code20, code80, crossed_down (through 20)
    and crossed_up (through 80), plus frame_size.

    The plan is one shuffle by (stock, chunk), then two window steps with
    sliding frames (the frame's closes as an array, the 14-bar range, then
    the level codes of earlier bars), each followed by plain projections.
    """
    # Differences to the current close are computed once and shared by all sums.
    diffs = frame_differences(series, chunk_rows, keep)
    bar_cols = [c for c in diffs.columns if not c.startswith("_d")]
    sums = ema_sql(lambda j: f"_d{j}")
    averaged = diffs.select(
        *bar_cols,
        *[F.expr(sums[n]).alias(n) for n in ("ema26", "macd", "macd_signal")])
    averaged = averaged.withColumn("ema9", F.expr(sums["ema9"])).withColumn(
        "macd_gap", F.expr(sums["macd_gap"]))
    averaged = averaged.withColumns({"macd_side": exact_side("macd", "macd"),
                                     "gap_side": exact_side("macd_gap", "gap")}).drop("_closes")
    step1 = averaged.select(
        "*",
        F.least(F.col("pos"), F.lit(FRAME)).cast("int").alias("frame_size"),
        F.when(F.col("_hi") != F.col("_lo"),
               F.lit(100.0) * (F.col("close") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
               ).alias("stoch_k"),
        level_code(F.col("close"), F.col("_lo"), F.col("_hi"), LOW_LEVEL).alias("code20"),
        level_code(F.col("close"), F.col("_lo"), F.col("_hi"), HIGH_LEVEL).alias("code80"))
    step2 = with_crossings(step1, {"crossed_down": ("code20", -1, 1), "crossed_up": ("code80", 1, -1)})
    return step2.where(~F.col("_halo")).drop("_chunk", "_halo", "_lo", "_hi")


def bar_frames(series: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """Each accepted bar with its frame size and the closes of its frame, oldest first."""
    chunked = with_halo(series.select("stock_code", "end_time", "pos", "close"), "pos",
                        chunk_rows, FRAME - 1)
    w = Window.partitionBy("stock_code", "_chunk").orderBy("pos").rowsBetween(-(FRAME - 1), 0)
    return chunked.select(
        "stock_code", "end_time", "_halo",
        F.least(F.col("pos"), F.lit(FRAME)).cast("int").alias("frame_size"),
        F.collect_list("close").over(w).alias("closes")).where(~F.col("_halo")).drop("_halo")
