"""As-of joins and returns: hand-computed cases and agreement with a brute-force search."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsimpact.operators.asof import asof_join
from newsimpact.operators.returns import bar_path_returns, bracket_return, horizon_return

DAY = dt.datetime(2024, 3, 5)


def at(h, m=0):
    return DAY + dt.timedelta(hours=h, minutes=m)


BARS = [(at(9), 100.0), (at(10), 101.0), (at(11), 99.0), (at(15), 102.0)]
# The 08:30 row comes first on purpose: matching must never rely on row positions.
NEWS = [(1, at(8, 30)), (2, at(9)), (3, at(9, 30)), (4, at(12)), (5, at(15)), (6, at(16))]


@pytest.fixture()
def frames(spark):
    bars = spark.createDataFrame([("X", t, c, c, c, c) for t, c in BARS],
                                 "symbol string, bar_ts timestamp, open double, high double, low double, close double")
    news = spark.createDataFrame([(i, "X", t) for i, t in NEWS], "news_id long, symbol string, news_ts timestamp")
    return news, bars


def closes(df, col="close"):
    return {r["news_id"]: r[col] for r in df.collect()}


@pytest.mark.parametrize("direction,expected", [
    ("backward", {1: None, 2: 100, 3: 100, 4: 99, 5: 102, 6: 102}),
    ("forward", {1: 100, 2: 100, 3: 101, 4: 102, 5: 102, 6: None}),
    ("forward_strict", {1: 100, 2: 101, 3: 101, 4: 102, 5: None, 6: None}),
    ("nearest", {1: 100, 2: 100, 3: 100, 4: 99, 5: 102, 6: 102}),
])
@pytest.mark.parametrize("bucket", [60, 3600, 7 * 86400])
def test_directions(frames, direction, expected, bucket):
    news, bars = frames
    out = asof_join(news, bars.select("symbol", "bar_ts", "close"), left_on="news_ts", right_on="bar_ts",
                    by="symbol", direction=direction, bucket_seconds=bucket)
    assert out.count() == len(NEWS)
    assert closes(out) == expected


def test_horizon_one_hour(frames):
    news, bars = frames
    got = closes(horizon_return(news, bars, hours=1.0), "ret")
    assert got.keys() == {1, 2, 3, 4}
    assert got[1] == pytest.approx(1 / 100) and got[2] == pytest.approx(1 / 100)
    assert got[3] == pytest.approx(-2 / 101) and got[4] == 0.0


def test_bracket(frames):
    news, bars = frames
    got = closes(bracket_return(news, bars), "ret")
    assert got.keys() == {2, 3, 4}
    assert got[2] == pytest.approx(1 / 100) and got[3] == pytest.approx(1 / 100) and got[4] == pytest.approx(3 / 99)


def test_zero_base_is_dropped(spark):
    bars = spark.createDataFrame([("X", at(9), 0.0), ("X", at(10), 1.0)], "symbol string, bar_ts timestamp, close double")
    bars = bars.selectExpr("*", "close AS open", "close AS high", "close AS low")
    news = spark.createDataFrame([(1, "X", at(9, 30))], "news_id long, symbol string, news_ts timestamp")
    assert bracket_return(news, bars).count() == 0
    assert horizon_return(news.selectExpr("news_id", "symbol", "news_ts - INTERVAL 1 HOUR AS news_ts"), bars).count() == 0


def brute(news, bars, direction):
    out = {}
    for i, s, t in news:
        cands = [(b, c) for sym, b, c in bars if sym == s]
        if direction == "backward":
            ok = [x for x in cands if x[0] <= t]
            pick = max(ok) if ok else None
        elif direction == "forward":
            ok = [x for x in cands if x[0] >= t]
            pick = min(ok) if ok else None
        elif direction == "forward_strict":
            ok = [x for x in cands if x[0] > t]
            pick = min(ok) if ok else None
        else:
            pick = min(cands, key=lambda x: (abs((x[0] - t).total_seconds()), x[0])) if cands else None
        out[i] = pick[1] if pick else None
    return out


minutes = st.integers(min_value=0, max_value=7 * 24 * 60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bar_minutes=st.lists(st.tuples(st.sampled_from("AB"), minutes), max_size=25, unique=True),
       news_minutes=st.lists(st.tuples(st.sampled_from("ABC"), minutes), max_size=25),
       bucket=st.sampled_from([600, 3600, 86400]), parts=st.integers(min_value=1, max_value=5))
def test_matches_brute_force(spark, bar_minutes, news_minutes, bucket, parts):
    base = dt.datetime(2024, 1, 1)
    bars = [(s, base + dt.timedelta(minutes=m), float(k)) for k, (s, m) in enumerate(bar_minutes)]
    news = [(k, s, base + dt.timedelta(minutes=m)) for k, (s, m) in enumerate(news_minutes)]
    bdf = spark.createDataFrame(bars, "symbol string, bar_ts timestamp, close double").repartition(parts)
    ndf = spark.createDataFrame(news, "news_id long, symbol string, news_ts timestamp").repartition(parts + 1)
    for direction in ("backward", "forward", "forward_strict", "nearest"):
        out = asof_join(ndf, bdf, left_on="news_ts", right_on="bar_ts", by="symbol",
                        direction=direction, bucket_seconds=bucket)
        assert closes(out) == brute(news, bars, direction), direction


def test_bar_path_returns(spark):
    t0 = dt.datetime(2024, 1, 2, 10)
    hour = dt.timedelta(hours=1)
    bars = spark.createDataFrame(
        [("A", t0, 100.0), ("A", t0 + hour, 101.0), ("A", t0 + 2 * hour, 99.0), ("A", t0 + 3 * hour, 104.0),
         ("Z", t0, 0.0), ("Z", t0 + hour, 5.0)],
        "symbol string, bar_ts timestamp, close double")
    news = spark.createDataFrame(
        [(1, "A", t0 + dt.timedelta(minutes=30)),  # anchored at the first bar
         (2, "A", t0 + 2 * hour),                  # exactly on a bar: that bar is the anchor
         (3, "A", t0 - hour),                      # before every bar: no anchor
         (4, "Z", t0 + dt.timedelta(minutes=5))],  # zero base close: dropped
        "news_id int, symbol string, news_ts timestamp")
    got = {r["news_id"]: r["path"] for r in bar_path_returns(news, bars, steps=3).collect()}
    assert set(got) == {1, 2}
    assert got[1] == pytest.approx([0.01, -0.01, 0.04])
    assert got[2][0] == pytest.approx(5.0 / 99.0)
    assert got[2][1:] == [None, None]


def brute_paths(news, bars, steps):
    out = {}
    for i, s, t in news:
        series = sorted((b, c) for sym, b, c in bars if sym == s)
        at = [k for k, (b, _) in enumerate(series) if b <= t]
        if not at or series[at[-1]][1] == 0:
            continue
        k0 = at[-1]
        base = series[k0][1]
        out[i] = [(series[k0 + k][1] - base) / base if k0 + k < len(series) else None for k in range(1, steps + 1)]
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bar_minutes=st.lists(st.tuples(st.sampled_from("AB"), minutes, st.integers(min_value=0, max_value=3)),
                            max_size=25, unique_by=lambda x: x[:2]),
       news_minutes=st.lists(st.tuples(st.sampled_from("ABC"), minutes), max_size=25),
       steps=st.integers(min_value=1, max_value=4), parts=st.integers(min_value=1, max_value=5))
def test_bar_paths_match_brute_force(spark, bar_minutes, news_minutes, steps, parts):
    base = dt.datetime(2024, 1, 1)
    # Closes of 0 to 3: zero bases, flat moves and repeated prices all occur.
    bars = [(s, base + dt.timedelta(minutes=m), float(c)) for s, m, c in bar_minutes]
    news = [(k, s, base + dt.timedelta(minutes=m)) for k, (s, m) in enumerate(news_minutes)]
    bdf = spark.createDataFrame(bars, "symbol string, bar_ts timestamp, close double").repartition(parts)
    ndf = spark.createDataFrame(news, "news_id long, symbol string, news_ts timestamp").repartition(parts + 1)
    got = {r["news_id"]: r["path"] for r in bar_path_returns(ndf, bdf, steps=steps).collect()}
    want = brute_paths(news, bars, steps)
    assert set(got) == set(want)
    for i, path in want.items():
        assert [x is None for x in got[i]] == [x is None for x in path]
        assert [x for x in got[i] if x is not None] == pytest.approx([x for x in path if x is not None])
