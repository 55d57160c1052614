"""Vendor news lines to a canonical typed news table.

A landed line becomes one canonical row when its publication time parses; otherwise it goes
to a quarantine with its raw time. Repeated lines stay: deduplication is a separate step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsimpact.functions.text import compose_text
from newsimpact.functions.time import parse_news_time

NEWS_COLUMNS = ["news_id", "symbol", "news_ts", "title", "description", "source", "url", "text",
                "ingested_at"]


def with_news_time(news_rows: DataFrame) -> DataFrame:
    """Add ``news_ts``, the parsed UTC publication time, null when it does not parse."""
    return news_rows.withColumn("news_ts", parse_news_time("published_at"))


def timestamp_report(news_rows: DataFrame) -> DataFrame:
    """One row per line: the raw time, the parsed instant and whether it parsed."""
    return (news_rows.select("line_no", "published_at")
            .withColumn("news_ts", parse_news_time("published_at"))
            .withColumn("ok", F.col("news_ts").isNotNull()))


def canonical_news(news_rows: DataFrame) -> DataFrame:
    """Parsed lines in canonical shape; text fields null as '', text = title ' - ' description."""
    parsed = with_news_time(news_rows).where(F.col("news_ts").isNotNull())
    blank = {c: F.coalesce(F.col(c), F.lit("")) for c in ["title", "description", "source", "url"]}
    return (parsed.select(F.col("line_no").alias("news_id"), "symbol", "news_ts",
                          *[blank[c].alias(c) for c in blank], "ingested_at",
                          compose_text("title", "description").alias("text"))
            .select(*NEWS_COLUMNS))


def require_news_time(news_rows: DataFrame) -> DataFrame:
    """Strict form of the time coercion: parsed lines, or an error naming the first bad line.

    For inputs that must be clean (a curated file rather than a vendor feed); the check is
    one aggregate that returns a single row.
    """
    parsed = with_news_time(news_rows)
    bad = parsed.where(F.col("news_ts").isNull()).agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first"))
    row = bad.first()
    if row["n"]:
        raise ValueError(f"{row['n']} news lines have no parseable publication time; first is line {row['first']}")
    return parsed


def sorted_lines(news_rows: DataFrame) -> DataFrame:
    """Every landed line once, parsed: canonical columns plus the raw time and a ``status``.

    ``status`` is 'ok' for lines that enter the canonical table and 'quarantine' for lines
    whose publication time does not parse (their canonical columns are null); ``line_no`` and
    the raw ``published_at`` identify a quarantined line.
    """
    parsed = with_news_time(news_rows)
    ok = F.col("news_ts").isNotNull()
    blank = {c: F.when(ok, F.coalesce(F.col(c), F.lit(""))) for c in ["title", "description", "source", "url"]}
    return parsed.select(
        F.col("line_no").alias("news_id"), "symbol", "news_ts", *[blank[c].alias(c) for c in blank],
        F.when(ok, compose_text("title", "description")).alias("text"), "ingested_at", "line_no", "published_at",
        F.when(ok, F.lit("ok")).otherwise(F.lit("quarantine")).alias("status"))


def quarantined_news(news_rows: DataFrame) -> DataFrame:
    """Lines whose publication time is null, empty or of any unaccepted form."""
    return (with_news_time(news_rows).where(F.col("news_ts").isNull())
            .select("line_no", "published_at", "symbol", "ingested_at"))


def news_for_matching(news_rows: DataFrame) -> DataFrame:
    """Parsed lines with the columns the as-of jobs need: id, symbol, time, title, description."""
    return (with_news_time(news_rows).where(F.col("news_ts").isNotNull())
            .select(F.col("line_no").alias("news_id"), "symbol", "news_ts", "title", "description",
                    "source", "url"))
