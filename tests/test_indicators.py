"""Indicators on a linear ramp, whose values have closed forms, and back-fill rules."""

from __future__ import annotations

import datetime as dt

import pytest

from newsimpact.operators.indicators import add_indicators, backfill

N = 30
D = 0.1 / 29


@pytest.fixture()
def ramp(spark):
    start = dt.datetime(2023, 1, 1)
    rows = [("R", start + dt.timedelta(hours=i), 1.10 + i * D, 1.12 + i * D, 1.09 + i * D, 1.11 + i * D)
            for i in range(N)]
    bars = spark.createDataFrame(rows, "symbol string, bar_ts timestamp, open double, high double, low double, close double")
    return add_indicators(bars, "symbol").orderBy("bar_ts").collect()


def test_ramp(ramp):
    close = [r["close"] for r in ramp]
    ema12_row12 = close[11] - 5.5 * D * (1 - (11 / 13) ** 11)
    for i, r in enumerate(ramp, start=1):
        assert r["ret"] == pytest.approx(0.0 if i == 1 else D / close[i - 2], abs=1e-12)
        assert r["sma10"] == pytest.approx(close[i - 1] - D * (min(i, 10) - 1) / 2, abs=1e-12)
        want = ema12_row12 if i < 12 else close[i - 1] - 5.5 * D * (1 - (11 / 13) ** (i - 1))
        assert r["ema12"] == pytest.approx(want, abs=1e-12)
        assert r["rsi14"] == (0.0 if i < 14 else 100.0)
        assert r["atr14"] == pytest.approx(0.0 if i < 14 else 0.03, abs=1e-12)


def test_short_series_is_zero(spark):
    start = dt.datetime(2023, 1, 1)
    rows = [("S", start + dt.timedelta(hours=i), 1.0, 1.2, 0.9, 1.0 + i / 100) for i in range(5)]
    bars = spark.createDataFrame(rows, "symbol string, bar_ts timestamp, open double, high double, low double, close double")
    for r in add_indicators(bars, "symbol").collect():
        assert (r["ema12"], r["rsi14"], r["atr14"]) == (0.0, 0.0, 0.0)


def test_long_series_matches_recursion(spark):
    # 2,000 rows cross several blocks of the closed-form evaluation.
    start = dt.datetime(2023, 1, 1)
    closes = [100 + 10 * ((i * 7919) % 113) / 113 for i in range(2000)]
    rows = [("L", start + dt.timedelta(hours=i), c, c + 1, c - 1, c) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "symbol string, bar_ts timestamp, open double, high double, low double, close double")
    got = [r["ema12"] for r in add_indicators(bars, "symbol").orderBy("bar_ts").collect()]
    e, want = closes[0], []
    for c in closes:
        e = (11 / 13) * e + (2 / 13) * c if want else c
        want.append(e)
    for i in range(11, 2000):
        assert got[i] == pytest.approx(want[i], rel=1e-12)


def test_backfill(spark):
    start = dt.datetime(2023, 1, 1)
    df = spark.createDataFrame([("V", start + dt.timedelta(hours=i), v) for i, v in enumerate([None, 2, None])],
                               "symbol string, bar_ts timestamp, volume long")
    got = [r["volume"] for r in backfill(df, ["volume"], "symbol").orderBy("bar_ts").collect()]
    assert got == [2, 2, 0]
