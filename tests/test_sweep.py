import datetime as dt
import random
from fractions import Fraction

from sluice.operators.sweep import FAST_PERIODS, LEVELS, sweep
from sluice.plans import bars as bar_plans

START = dt.datetime(2024, 1, 1)


def _ema(values, periods):
    out = [values[0]]
    for x in values[1:]:
        out.append(out[-1] + Fraction(2, periods + 1) * (x - out[-1]))
    return out


def _crossed(sides, now, before):
    """Does the last side equal ``now`` and the latest earlier one that is no tie ``before``?"""
    if sides[-1] != now or len(sides) == 1:
        return False
    for side in sides[-2:-31:-1]:
        if side != 0:
            return side == before
    return len(sides) <= 29


def _walked(stocks, fast, low, high):
    """Trades, closed trades, wins and gains, bar after bar in exact numbers."""
    trades = closed = wins = 0
    gains = []
    for bars in stocks:
        entry, downs, ups = None, [], []
        for t, (top, bottom, close) in enumerate(bars):
            frame = [c for *_, c in bars[max(0, t - 42):t + 1]]
            macd = [a - b for a, b in zip(_ema(frame, fast), _ema(frame, 26))]
            gap = macd[-1] - _ema(macd, 18)[-1]
            span = bars[max(0, t - 13):t + 1]
            lo, hi = min(b[1] for b in span), max(b[0] for b in span)
            for level, sides in ((low, downs), (high, ups)):
                value = 100 * (close - lo) - level * (hi - lo)
                sides.append(2 if hi == lo else (value > 0) - (value < 0))
            if macd[-1] > 0 and gap > 0 and _crossed(downs, -1, 1) and entry is None:
                entry, trades = close, trades + 1
            elif macd[-1] < 0 and gap < 0 and _crossed(ups, 1, -1) and entry is not None:
                closed, wins = closed + 1, wins + (close > entry)
                gains.append(close / entry - 1)
                entry = None
    return trades, closed, wins, float(sum(gains) / len(gains)) if gains else None


def test_sweep_equals_a_walk_for_every_combination(spark):
    rng = random.Random(3)
    stocks = []
    for _ in range(8):
        price, bars = 1000, []
        for _ in range(150):
            price = max(100, price + rng.choice([-40, -15, 0, 15, 40]))
            bars.append((Fraction(price + rng.choice([0, 5, 30])), Fraction(price - rng.choice([0, 5, 30])),
                         Fraction(price)))
        stocks.append(bars)
    rows = [(str(code), START + dt.timedelta(minutes=t), t + 1, *map(float, bar))
            for code, bars in enumerate(stocks) for t, bar in enumerate(bars)]
    series = spark.createDataFrame(rows, "stock_code string, end_time timestamp, pos long, high double, "
                                         "low double, close double")
    got = {(r.fast, r.low, r.high): r for r in sweep(series, chunk_rows=60).collect()}
    assert len(got) == len(FAST_PERIODS) * len(LEVELS)
    assert sum(r.closed for r in got.values()) > 0
    for key, r in got.items():
        *counts, mean = _walked(stocks, *key)
        assert [r.trades, r.closed, r.wins] == counts, key
        assert r.mean_gain is None if mean is None else abs(r.mean_gain - mean) < 1e-9


def test_built_in_parameters_agree_with_the_backtest(spark, sf01):
    trades = bar_plans.signal_backtest(spark, sf01).selectExpr(
        "count(*)", "count(exit_time)", "count_if(exit_price > entry_price)", "round(avg(gain), 12)").first()
    swept = bar_plans.strategy_sweep(spark, sf01).where("fast = 9 AND low = 20").selectExpr(
        "trades", "closed", "wins", "round(mean_gain, 12)").first()
    assert trades[0] > 0 and tuple(swept) == tuple(trades)


def test_no_bars_give_a_full_grid_without_trades(spark):
    empty = spark.createDataFrame([], "stock_code string, end_time timestamp, pos long, high double, low double, "
                                      "close double")
    assert {tuple(r)[3:] for r in sweep(empty).collect()} == {(0, 0, 0, None)}
