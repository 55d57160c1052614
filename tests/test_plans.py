"""Plan shape: no Python in the hot path, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from newsimpact.plans import  matching, news, signals, text


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [matching.flagship_rows, matching.asof_nearest, matching.paired_dataset,
                                 signals.backtest_trades, text.sentiment_polarity,
                                 text.subword_encode, news.latest_news_topk,
                                  signals.market_summary,
                                 signals.polarity_return_correlation, signals.event_study,
                                 signals.news_volatility_daily, signals.source_impact, news.news_bursts,
                                 signals.news_reaction])
def test_no_python_or_cartesian(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "SinglePartition"):
        assert bad not in plan, bad


def test_time_window_reaches_bar_scan(spark, small_dir):
    plan = plan_text(news.last_price(spark, small_dir))
    assert "GreaterThanOrEqual(Datetime" in plan and "LessThan(Datetime" in plan


def test_news_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(news.timestamp_coerce(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "title" not in scan and "published_at" in scan
