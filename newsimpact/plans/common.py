"""Inputs shared by the jobs: parsed news and typed bars read from one folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsimpact.session import ensure_job_settings
from newsimpact.sources import bars as bar_src
from newsimpact.sources import news as news_src
from newsimpact.sources.tables import load, row_count

NEWS_COLUMNS = ["line_no", "symbol", "published_at", "title", "description", "source", "url", "ingested_at"]
PRICE_COLUMNS = ["ticker", "interval", "Datetime", "Open", "High", "Low", "Close", "Volume"]


def news_rows(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    ensure_job_settings(spark)
    return load(spark, root, "news_rows", columns or NEWS_COLUMNS)


def canonical_news(spark: SparkSession, root: str) -> DataFrame:
    """news_ingest's canonical rows: parsed time, blank-filled fields, composed text."""
    return news_src.canonical_news(news_rows(spark, root))


def matching_news(spark: SparkSession, root: str) -> DataFrame:
    """Parsed news with id, symbol, time and raw title/description/source/url."""
    return news_src.news_for_matching(news_rows(spark, root))


def headline_news(spark: SparkSession, root: str) -> DataFrame:
    """Parsed news with id, symbol, time and the title as ``text`` ('' when absent)."""
    return matching_news(spark, root).select("news_id", "symbol", "news_ts",
                                             F.coalesce("title", F.lit("")).alias("text"))


def raw_time_range(lo: dt.datetime, hi: dt.datetime) -> F.Column:
    """A pre-filter on the landed ``Datetime`` text for bars with lo <= bar_ts <= hi.

    Bar times start with the local date, ``yyyy-MM-dd``, and vendor offsets are within a day
    of UTC, so the text lies between the date a day before ``lo`` and the date two days after
    ``hi``. The comparison is on the stored column, so Parquet skips row groups outside it;
    the exact test on the parsed time still follows.
    """
    start = (lo - dt.timedelta(days=1)).strftime("%Y-%m-%d")
    stop = (hi + dt.timedelta(days=2)).strftime("%Y-%m-%d")
    return (F.col("Datetime") >= F.lit(start)) & (F.col("Datetime") < F.lit(stop))


def hourly_bars(spark: SparkSession, root: str, between: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Hourly bars keyed by (symbol, bar_ts), optionally only those within ``between``."""
    ensure_job_settings(spark)
    prices = load(spark, root, "price_rows", PRICE_COLUMNS).where(F.col("interval") == "1h")
    if between is not None:
        prices = prices.where(raw_time_range(*between))
    instruments = load(spark, root, "instruments", ["symbol", "ticker"])
    bars = bar_src.ingest_bars(prices, instruments, allow_dates=False,
                               instrument_rows=series_bound(spark, root)).select(
        "symbol", "bar_ts", "open", "high", "low", "close", "volume")
    if between is not None:
        bars = bars.where(F.col("bar_ts").between(F.lit(between[0]), F.lit(between[1])))
    return bars


def all_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of every interval keyed by (symbol, interval, bar_ts)."""
    ensure_job_settings(spark)
    prices = load(spark, root, "price_rows", PRICE_COLUMNS)
    instruments = load(spark, root, "instruments", ["symbol", "ticker"])
    return bar_src.ingest_bars(prices, instruments, instrument_rows=series_bound(spark, root))


def series_bound(spark: SparkSession, root: str) -> int:
    """Number of instruments: an upper bound on the number of bar series of one interval."""
    return row_count(spark, root, "instruments")
