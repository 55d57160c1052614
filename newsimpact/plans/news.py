"""Jobs over landed news: canonical tables, quarantine, text forms, filters and rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsimpact.functions.text import clean_text as clean_expr
from newsimpact.functions.text import compose_text as compose_expr
from newsimpact.operators.keywords import phrase_filter
from newsimpact.operators.ranking import first_per_key, ordered_head, top_k_per_group
from newsimpact.plans.common import canonical_news, hourly_bars, news_rows
from newsimpact.session import run_folder
from newsimpact.sources import news as news_src

# Fixed report times and windows; the clock is never read.
LOOKBACK_AS_OF = dt.datetime(2025, 4, 1, 12, 0, tzinfo=dt.timezone.utc)
LOOKBACK_DAYS = 7
REPORT_AS_OF = dt.datetime(2025, 4, 25, 18, 0, tzinfo=dt.timezone.utc)
REPORT_HOURS = 24
TOP_K = 20
PREVIEW_ROWS = 100
LAST_PRICE_DAYS = 2
# Phrases searched for by the keyword filter, in the order they are reported.
FILTER_PHRASES = ["bullion", "oro", "rate path", "EUR-USD"]
BURST_FACTOR = 3
BURST_MIN = 3


def news_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Canonical typed news, written as a table; unparseable lines go to a quarantine.

    The landed lines are read and parsed once: canonical and quarantined lines are written in
    one pass, told apart by a ``status`` partition column. Each run writes to its own fresh
    folder, so a rerun replaces the result instead of appending to it. The returned table is
    the one read back from storage.
    """
    canonical, _ = write_news_lines(spark, news_rows(spark, root), run_folder(spark, "news_ingest"))
    return canonical


def write_news_lines(spark: SparkSession, rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed landed lines below ``folder`` in one pass; returns (canonical, quarantine)."""
    news_src.sorted_lines(rows).write.partitionBy("status").parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    canonical = lines.where(F.col("status") == "ok").select(*news_src.NEWS_COLUMNS)
    quarantine = lines.where(F.col("status") == "quarantine").select("line_no", "published_at", "symbol", "ingested_at")
    return canonical, quarantine


def news_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed news lines that cannot enter the canonical table, with their raw time.

    A data team watches this table: a jump in its size means a vendor changed its time
    format or started sending junk.
    """
    return news_src.quarantined_news(news_rows(spark, root, ["line_no", "symbol", "published_at", "ingested_at"]))


def timestamp_coerce(spark: SparkSession, root: str) -> DataFrame:
    """Every line's publication time parsed to UTC, with an ok flag for lines that fail."""
    return news_src.timestamp_report(news_rows(spark, root, ["line_no", "published_at"]))


def compose_text(spark: SparkSession, root: str) -> DataFrame:
    """Both text forms per line: 'title - description' trimmed, and 'title description'."""
    rows = news_rows(spark, root, ["line_no", "title", "description"])
    return rows.select("line_no", compose_expr("title", "description").alias("text_dash"),
                       compose_expr("title", "description", sep=" ", strip=False).alias("text_space"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Modelling form of each line's text: lower case, no links, allowed characters only."""
    rows = news_rows(spark, root, ["line_no", "title", "description"])
    return rows.select("line_no", clean_expr(compose_expr("title", "description")).alias("clean"))


def within_lookback(news: DataFrame, as_of: dt.datetime, days: int, from_midnight: bool = False,
                    time: str = "news_ts") -> DataFrame:
    """Rows with start <= time <= as_of, start = as_of - days, or that day's 00:00 UTC.

    ``as_of`` is always a parameter; the clock is never read.
    """
    lo = as_of - dt.timedelta(days=days)
    if from_midnight:
        lo = lo.replace(hour=0, minute=0, second=0, microsecond=0)
    return news.where(F.col(time).between(F.lit(lo), F.lit(as_of)))


def lookback_filter(spark: SparkSession, root: str, as_of: dt.datetime = LOOKBACK_AS_OF,
                    days: int = LOOKBACK_DAYS, from_midnight: bool = False) -> DataFrame:
    """News with as_of - days <= news_ts <= as_of (or from that day's midnight); repeats stay."""
    news = canonical_news(spark, root)
    return within_lookback(news, as_of, days, from_midnight).select("news_id", "symbol", "news_ts", "text")


def keyword_filter(spark: SparkSession, root: str, phrases: list[str] = FILTER_PHRASES) -> DataFrame:
    """Articles whose text contains any phrase, ignoring case, with the phrases matched."""
    news = canonical_news(spark, root)
    kept, matched = phrase_filter(F.col("text"), phrases)
    return news.select("news_id", "text", matched.alias("matched")).where(F.size("matched") > 0)


def dedup_titles(spark: SparkSession, root: str) -> DataFrame:
    """The first landed line per exact title; null titles are dropped."""
    rows = news_rows(spark, root, ["line_no", "symbol", "published_at", "title", "description",
                                   "source", "url"])
    return first_per_key(rows.where(F.col("title").isNotNull()), "title", [F.col("line_no")]) \
        .select("line_no", "symbol", "published_at", "title", "description", "source", "url")


def latest_articles(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF,
                    hours: int = REPORT_HOURS, k: int = TOP_K) -> DataFrame:
    """The newest k canonical news rows per symbol in the hours before as_of, with their rank."""
    news = canonical_news(spark, root)
    lo = as_of - dt.timedelta(hours=hours)
    recent = news.where(F.col("news_ts").between(F.lit(lo), F.lit(as_of)))
    return top_k_per_group(recent, "symbol", [F.col("news_ts").desc(), F.col("news_id").desc()], k)


def latest_news_topk(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF,
                     hours: int = REPORT_HOURS, k: int = TOP_K) -> DataFrame:
    """The newest k articles per symbol in the hours before as_of; ties by larger news_id."""
    return latest_articles(spark, root, as_of, hours, k).select(
        "symbol", F.col("rank").cast("int").alias("rank"), "news_id", "news_ts", "text")


def chronological_head(spark: SparkSession, root: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n parsed articles by publication time, then news_id, with their position."""
    news = canonical_news(spark, root).select("news_id", "symbol", "news_ts", "text")
    head = ordered_head(news, [F.col("news_ts"), F.col("news_id")], n)
    return head.select(F.col("position").cast("int").alias("position"), "news_id", "symbol", "news_ts", "text")


def last_price(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF,
               days: int = LAST_PRICE_DAYS) -> DataFrame:
    """Per symbol, the close of the latest hourly bar within the days before as_of."""
    recent = hourly_bars(spark, root, between=(as_of - dt.timedelta(days=days), as_of))
    return (recent.groupBy("symbol")
            .agg(F.max_by(F.struct("bar_ts", "close"), "bar_ts").alias("b"))
            .select("symbol", "b.bar_ts", "b.close"))


LATE_AFTER_HOURS = 48.0


def news_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long after publication each symbol's news lands: the basis of a lateness limit.

    Per symbol, over lines whose time parses: lines, mean, median, 90th and 99th percentile
    and maximum of ingested_at - news_ts in minutes, and the share landing over two days
    late. Percentiles are approximate (a mergeable sketch, relative rank error 1e-4), so a
    symbol carrying a large share of all lines is summarised without gathering its values.
    """
    news = canonical_news(spark, root)
    lag = (F.unix_micros("ingested_at") - F.unix_micros("news_ts")) / 60_000_000.0
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], 10_000)
    return (news.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(lag).alias("mean_minutes"), q.alias("_q"),
                 F.max(lag).alias("max_minutes"),
                 F.avg((lag > LATE_AFTER_HOURS * 60).cast("double")).alias("share_late"))
            .select("symbol", "n", "mean_minutes", F.col("_q")[0].alias("p50_minutes"),
                    F.col("_q")[1].alias("p90_minutes"), F.col("_q")[2].alias("p99_minutes"),
                    "max_minutes", "share_late"))


def news_bursts(spark: SparkSession, root: str, factor: int = BURST_FACTOR, least: int = BURST_MIN) -> DataFrame:
    """Per symbol and UTC hour with headlines: the count, the previous 24 hours' count, a burst flag.

    An hour is a burst when it has at least ``least`` headlines and more than ``factor`` times
    the mean hourly count of the 24 hours before it (hours without news count as zero). Bursts
    mark the moments when coverage of an instrument jumps, which is where news-driven moves are
    looked for first.
    """
    counts = (canonical_news(spark, root)
              .groupBy("symbol", F.date_trunc("hour", "news_ts").alias("hour"))
              .agg(F.count(F.lit(1)).alias("headlines")))
    # Windows run over one row per symbol and hour with news, so a symbol's partition grows
    # with the hours it has been covered, not with the number of articles.
    prior = (Window.partitionBy("symbol").orderBy(F.unix_seconds("hour"))
             .rangeBetween(-24 * 3600, -1))
    with_prior = counts.withColumn("prior_24h", F.coalesce(F.sum("headlines").over(prior), F.lit(0)).cast("bigint"))
    burst = (F.col("headlines") >= least) & (F.col("headlines") * 24 > F.col("prior_24h") * factor)
    return with_prior.select("symbol", "hour", "headlines", "prior_24h", burst.alias("burst"))
