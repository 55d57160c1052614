"""Canonical CSV readers, strict time coercion and the lookback window."""

from __future__ import annotations

import datetime as dt

import pytest

from newsimpact.plans.news import within_lookback
from newsimpact.sources import news as news_src


def test_dates_name_the_right_weekday(spark):
    times = ["Mon, 03 Feb 2025 14:05:00 GMT", "Tue, 03 Feb 2025 14:05:00 GMT", "Mon, 3 Feb 2025 14:05:00 GMT", "Wed, 31 Dec 1969 23:00:00 GMT"]
    rows = spark.createDataFrame(list(enumerate(times)), "line_no long, published_at string")
    assert [r.ok for r in news_src.timestamp_report(rows).orderBy("line_no").collect()] == [True, False, False, True]


def test_strict_time_coercion(spark):
    good = spark.createDataFrame([(1, "2025-02-03T14:05:00Z")], "line_no long, published_at string")
    assert news_src.require_news_time(good).first()["news_ts"] == dt.datetime(2025, 2, 3, 14, 5)
    bad = spark.createDataFrame([(1, "2025-02-03T14:05:00Z"), (7, "yesterday")], "line_no long, published_at string")
    with pytest.raises(ValueError, match="line 7"):
        news_src.require_news_time(bad)


def test_lookback_from_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 25, 1),), (dt.datetime(2025, 3, 25, 13),)], "news_ts timestamp")
    as_of = dt.datetime(2025, 4, 1, 12)
    assert within_lookback(df, as_of, 7).count() == 1
    assert within_lookback(df, as_of, 7, from_midnight=True).count() == 2


def test_news_latency_against_pandas(spark, small_dir):
    import numpy as np

    from newsimpact.plans import news as news_jobs
    from newsimpact.plans.common import canonical_news

    got = {r["symbol"]: r for r in news_jobs.news_latency(spark, small_dir).collect()}
    frame = canonical_news(spark, small_dir).select("symbol", "news_ts", "ingested_at").toPandas()
    frame["lag"] = (frame["ingested_at"] - frame["news_ts"]).dt.total_seconds() / 60.0
    assert set(got) == set(frame["symbol"])
    for sym, part in frame.groupby("symbol"):
        r, lags = got[sym], np.sort(part["lag"].to_numpy())
        assert r["n"] == len(lags) and r["max_minutes"] == pytest.approx(lags.max())
        assert r["mean_minutes"] == pytest.approx(lags.mean())
        assert r["share_late"] == pytest.approx(float((lags > 48 * 60).mean()))
        # The approximate median is an element whose rank is within one of the exact one.
        rank = int(np.searchsorted(lags, r["p50_minutes"], side="left"))
        assert abs(rank - (len(lags) - 1) / 2) <= 1.5


def test_news_lines_split_once(spark, odd_dir, tmp_path):
    from newsimpact.plans import news as news_jobs
    from newsimpact.sources.tables import load

    rows = load(spark, odd_dir, "news_rows")
    canonical, quarantine = news_jobs.write_news_lines(spark, rows, str(tmp_path / "news"))
    assert canonical.count() + quarantine.count() == rows.count()
    want = {r["line_no"] for r in news_src.quarantined_news(rows).collect()}
    assert {r["line_no"] for r in quarantine.collect()} == want and want
