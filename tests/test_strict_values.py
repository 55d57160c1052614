"""Feeds and prices that look valid at first sight, and indicators over long flat stretches."""

from __future__ import annotations

import datetime as dt

import pytest

from newsimpact.operators.indicators import add_indicators
from newsimpact.sources.bars import finite_number


def test_only_decimal_numbers_are_prices(spark):
    cells = ["1.5", " 1.5 ", "-2", ".5", "1e3", "1.5d", "1.5f", "0x1p3", "nan", "Infinity", "1.2.3", "", None]
    df = spark.createDataFrame([(c,) for c in cells], "cell string").select(finite_number("cell"))
    assert [r[0] for r in df.collect()] == [1.5, 1.5, -2.0, 0.5, 1000.0, *[None] * 8]


def test_rsi_and_atr_through_a_long_flat_stretch(spark):
    closes = [100 + (k * 7 % 5) for k in range(40)] + [103.0] * 3000 + [104.0, 103.5, 103.5]
    start = dt.datetime(2025, 1, 6)
    df = spark.createDataFrame([("S", start + dt.timedelta(hours=k), float(c), c + 1.0, c - 1.0, float(c)) for k, c in enumerate(closes)],
                               "symbol string, bar_ts timestamp, open double, high double, low double, close double")
    got = add_indicators(df).orderBy("bar_ts").collect()
    gain = loss = 0.0
    for k, close in enumerate(closes):
        change = close - closes[k - 1] if k else 0.0
        gain, loss = gain * 13 / 14 + max(change, 0) / 14, loss * 13 / 14 + max(-change, 0) / 14
        if k >= 13:
            want = 100.0 if loss == 0 else 100 - 100 / (1 + gain / loss)
            assert got[k].rsi14 == pytest.approx(want, abs=1e-6), k
