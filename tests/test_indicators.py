import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, getcontext
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators import indicators, signals
from sluice.streaming.signals import indicators_from_frames

getcontext().prec = 32


def _series(spark, stock_bars):
    base = dt.datetime(2024, 1, 1)
    rows = [(code, base + dt.timedelta(minutes=i + 1), i + 1, float(h), float(lo), float(c), "Z")
            for code, bars in stock_bars.items() for i, (h, lo, c) in enumerate(bars)]
    return spark.createDataFrame(rows, "stock_code string, end_time timestamp, pos long, "
                                       "high double, low double, close double, zone string")


def _model(bars):
    """Decimal model: indicators restarted in each bar's frame of up to 43 bars."""
    def ema(xs, n):
        k, out = Decimal(2) / Decimal(n + 1), [xs[0]]
        for x in xs[1:]:
            out.append(out[-1] + k * (x - out[-1]))
        return out

    out, codes20, codes80 = [], [], []
    for t in range(len(bars)):
        frame = [Decimal(str(c)) for _, _, c in bars[max(0, t - 42):t + 1]]
        e9, e26 = ema(frame, 9), ema(frame, 26)
        m = [a - b for a, b in zip(e9, e26)]
        s = ema(m, 18)
        window = bars[max(0, t - 13):t + 1]
        lo = min(Decimal(str(b[1])) for b in window)
        hi = max(Decimal(str(b[0])) for b in window)
        c = Decimal(str(bars[t][2]))

        def code(level):
            if hi == lo:
                return 2
            v = 100 * (c - lo) - level * (hi - lo)
            return (v > 0) - (v < 0)
        codes20.append(code(20))
        codes80.append(code(80))

        def crossed(codes, now, before):
            if codes[t] != now or t == 0:
                return False
            for j in range(1, 30):
                if t - j < 0:
                    return True
                if codes[t - j] != 0:
                    return codes[t - j] == before
            return False
        k = None if hi == lo else float(100 * (c - lo) / (hi - lo))
        out.append(dict(ema9=e9[-1], ema26=e26[-1], macd=m[-1], macd_signal=s[-1], stoch_k=k,
                        crossed_down=crossed(codes20, -1, 1), crossed_up=crossed(codes80, 1, -1),
                        ema_over=m[-1] > 0, macd_over=m[-1] > s[-1], macd_under=m[-1] < s[-1]))
    return out


def _check(spark, stock_bars):
    got = indicators.bar_indicators(_series(spark, stock_bars)).collect()
    by_key = {(r["stock_code"], r["end_time"]): r for r in got}
    base = dt.datetime(2024, 1, 1)
    for code, bars in stock_bars.items():
        for i, exp in enumerate(_model(bars)):
            r = by_key[(code, base + dt.timedelta(minutes=i + 1))]
            for name in ("ema9", "ema26", "macd", "macd_signal"):
                assert abs(r[name] - float(exp[name])) < 1e-9, (code, i, name)
            if exp["stoch_k"] is None:
                assert r["stoch_k"] is None
            else:
                assert abs(r["stoch_k"] - exp["stoch_k"]) < 1e-9
            assert r["crossed_down"] == exp["crossed_down"], (code, i)
            assert r["crossed_up"] == exp["crossed_up"], (code, i)
            assert (r["macd"] > 0) == exp["ema_over"]
            assert (r["macd_gap"] > 0) == exp["macd_over"]
            assert (r["macd_gap"] < 0) == exp["macd_under"]


def test_hand_cases(spark):
    cases = {
        "UP": [(10, 9, 10), (20, 10, 11)],
        "DN": [(21, 20, 20), (20, 10, 19)],
        "TIE": [(10, 9, 10), (10, 9, 10), (19, 10, 11), (30, 11, 12)],
        "FLAT": [(5, 5, 5)] * 3,
    }
    ind = indicators.bar_indicators(_series(spark, cases))
    last = {r["stock_code"]: r for r in ind.where("pos = (CASE WHEN stock_code = 'TIE' THEN 4 "
                                                   "WHEN stock_code = 'FLAT' THEN 3 ELSE 2 END)")
            .collect()}
    assert round(last["UP"]["stoch_k"], 4) == 18.1818
    assert round(last["UP"]["macd"], 6) == 0.125926
    assert round(last["UP"]["macd_signal"], 6) == 0.013255
    assert round(last["TIE"]["stoch_k"], 4) == 14.2857
    assert last["FLAT"]["stoch_k"] is None
    assert last["FLAT"]["macd"] == 0.0 and last["FLAT"]["macd_signal"] == 0.0
    sig = {(r["subject_matter"], r["position"]) for r in signals.signals(ind).collect()}
    assert sig == {("UP", "long"), ("DN", "short"), ("TIE", "long")}
    _check(spark, cases)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(-300, 300), st.integers(0, 400), st.integers(0, 400),
                          st.integers(0, 4)), min_size=1, max_size=90))
def test_matches_decimal_model(spark, steps):
    price, bars = 10000, []
    for step, up, down, flat in steps:
        price = max(100, price + (0 if flat == 0 else step))
        high = price + (0 if flat == 0 else up)
        low = max(1, price - (0 if flat == 0 else down))
        bars.append((high / 100, low / 100, price / 100))
    _check(spark, {"S": bars})


def test_chunked_frames_equal_single_chunk(spark):
    bars = [((100 + (i * 37) % 23) / 10, (90 + (i * 11) % 7) / 10, (95 + (i * 13) % 17) / 10)
            for i in range(200)]
    series = _series(spark, {"S": bars})
    cols = ["stock_code", "end_time", "ema9", "macd", "macd_signal", "stoch_k", "crossed_down",
            "crossed_up"]
    whole = sorted(indicators.bar_indicators(series).select(*cols).collect())
    split = sorted(indicators.bar_indicators(series, chunk_rows=50).select(*cols).collect())
    assert whole == split


def _exact_sides(closes):
    """Signs of MACD and of MACD less its signal line in exact fractions."""
    frame = [Fraction(str(c)) for c in closes[-43:]]

    def ema(xs, n):
        out = [xs[0]]
        for x in xs[1:]:
            out.append(out[-1] + Fraction(2, n + 1) * (x - out[-1]))
        return out

    macd = [a - b for a, b in zip(ema(frame, 9), ema(frame, 26))]
    gap = macd[-1] - ema(macd, 18)[-1]
    return (macd[-1] > 0) - (macd[-1] < 0), (gap > 0) - (gap < 0)


def test_equal_averages_are_neither_over_nor_under(spark):
    # Both averages of x, x + 1.35, x - 0.98 are x + 0.02, which doubles miss for most x.
    # The series after it come close to a tie without being one.
    closes = {f"T{i}": [i / 7 // 0.01 / 100 + d for d in (0, 1.35, -0.98)] for i in range(1, 200)}
    closes = {k: [round(c, 2) for c in v] for k, v in closes.items()}
    closes |= {f"N{i}": [v[0], v[1], round(v[2] + (-1) ** i * 1e-6, 6)] for i, v in enumerate(closes.values())}
    closes["LONG"] = [5.0] * 30 + [6.35, 4.02] + [5.0] * 5
    closes["HUGE"] = [1e12, 2.0, 1e12]
    found = indicators.bar_indicators(_series(spark, {k: [(c, c, c) for c in v] for k, v in closes.items()}))
    last = {r.stock_code: (r.macd_side, r.gap_side) for r in found.orderBy("pos").collect()}
    expected = {k: _exact_sides(v) for k, v in closes.items()}
    assert all(expected[f"T{i}"][0] == 0 for i in range(1, 200))
    assert last == expected
    rules = found.where("pos = 3 AND stock_code LIKE 'T%'").select(
        *[c.alias(n) for n, c in signals.rule_columns().items()])
    assert rules.where("ema_over OR ema_under").count() == 0


def test_streamed_frames_have_the_same_signs(spark):
    rows = [("S", [1.0, 2.35, 0.02], 0.02, 3), ("F", [1.0, 1.0], 1.0, 2), ("U", [1.0, 2.0], 2.0, 2)]
    frames = spark.createDataFrame(rows, "stock_code string, closes array<double>, close double, pos long").selectExpr(
        "*", "closes AS highs", "closes AS lows")
    got = {r.stock_code: r.macd_side for r in indicators_from_frames(frames).collect()}
    assert got == {"S": 0, "F": 0, "U": 1}


def test_level_codes_are_exact_near_ties(spark):
    def expected(level, *prices):
        close, lo, hi = (Decimal(repr(x)).quantize(Decimal("0.000001"), ROUND_HALF_UP) for x in prices)
        side = 100 * (close - lo) - level * (hi - lo)
        return 2 if hi == lo else (side > 0) - (side < 0)

    rows = [(lo + (hi - lo) * level / 100 + step, lo, hi) for level in (20, 80) for lo, hi in (
        (10.0, 11.0), (0.1, 0.3), (5.0, 5.0), (7.0, 7.000004), (1e9, 1e9 + 3.7), (-2.5, 4.25))
        for step in (0.0, 1e-7, -1e-7, 1e-6, -1e-6, 9e-6, -1.1e-5, 1e-4, -0.1, 3.0)]
    found = spark.createDataFrame(rows, "close double, lo double, hi double").select(
        "close", "lo", "hi", *[indicators.level_code(F.col("close"), F.col("lo"), F.col("hi"), level).alias(f"l{level}")
                               for level in (20, 80)]).collect()
    assert [(r.l20, r.l80) for r in found] == [(expected(20, *r[:3]), expected(80, *r[:3])) for r in found]
