"""Jobs that pair news with the hourly bars around it.

Each job reads the landed tables of one folder and returns a DataFrame. News times and bar
times are UTC instants; bars are unique per (symbol, bar_ts) and matching never crosses
symbols.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsimpact.functions.labels import direction_label
from newsimpact.functions.text import compose_text, letter_digit_words
from newsimpact.operators.asof import asof_join
from newsimpact.operators.ranking import first_per_key
from newsimpact.operators.returns import bracket_match_flags, bracket_return, horizon_return
from newsimpact.operators.similar import most_similar
from newsimpact.plans.common import canonical_news, headline_news, hourly_bars, matching_news, series_bound
from newsimpact.plans.news import REPORT_AS_OF, REPORT_HOURS
from newsimpact.session import run_folder
from newsimpact.sources.tables import bounded_broadcast, load

FLAGSHIP_THRESHOLD = 0.0005
PAIRED_THRESHOLD = 0.0015
PAIRED_HOURS = 1.0
HORIZON_HOURS = 4.0
BINARY_COLUMNS = ["news_id", "symbol", "news_ts", "text", "label", "open", "high", "low", "close"]


def _asof(spark: SparkSession, root: str, direction: str, columns: list[str]) -> DataFrame:
    news = canonical_news(spark, root).select("news_id", "symbol", "news_ts")
    bars = hourly_bars(spark, root).select("symbol", "bar_ts", *columns)
    return asof_join(news, bars, left_on="news_ts", right_on="bar_ts", by="symbol",
                     direction=direction, how="left", series_bound=series_bound(spark, root))


def asof_backward(spark: SparkSession, root: str) -> DataFrame:
    """Each article with the last bar of its symbol at or before its time (null if none)."""
    return _asof(spark, root, "backward", ["open", "high", "low", "close"])


def asof_forward(spark: SparkSession, root: str) -> DataFrame:
    """Each article with the first bar of its symbol at or after its time (null if none)."""
    return _asof(spark, root, "forward", ["open", "high", "low", "close"])


def asof_forward_strict(spark: SparkSession, root: str) -> DataFrame:
    """Each article with the first bar of its symbol strictly after its time (null if none)."""
    return _asof(spark, root, "forward_strict", ["open", "high", "low", "close"])


def asof_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Each article with the nearest bar of its symbol; the earlier bar wins a tie."""
    return _asof(spark, root, "nearest", ["close"])


def bracket_returns(spark: SparkSession, root: str) -> DataFrame:
    """Move from the last bar at or before each article to the first bar after it."""
    news = canonical_news(spark, root).select("news_id", "symbol", "news_ts")
    out = bracket_return(news, hourly_bars(spark, root), series_bound=series_bound(spark, root))
    return out.select("news_id", "symbol", "news_ts", "b0_ts", "b1_ts", "open", "high", "low",
                      "close", "ret")


def horizon_returns(spark: SparkSession, root: str, hours: float = HORIZON_HOURS) -> DataFrame:
    """Move from the first close at or after each article to the first close at or after +hours."""
    news = canonical_news(spark, root).select("news_id", "symbol", "news_ts")
    out = horizon_return(news, hourly_bars(spark, root), hours=hours, series_bound=series_bound(spark, root))
    return out.select("news_id", "symbol", "news_ts", "entry_ts", "exit_ts", "p0", "p1", "ret")


def flagship_rows(spark: SparkSession, root: str) -> DataFrame:
    """The labelled next-bar dataset before it is stored (see ``binary_dataset``)."""
    news = headline_news(spark, root)
    moved = bracket_return(news, hourly_bars(spark, root), series_bound=series_bound(spark, root))
    labelled = moved.withColumn("label", direction_label("ret", FLAGSHIP_THRESHOLD, "neutral_last"))
    return labelled.where(F.col("label").isin(0, 1)).select(*BINARY_COLUMNS, "b0_ts", "ret")


def binary_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: next-bar direction per headline, up (1) and down (0) only, stored as Parquet.

    The move runs from the close of the last bar at or before the headline to the close of
    the first bar after it; moves within the 0.0005 band are removed. The dataset is written
    once as a Parquet table (text, OHLC vector, label, time) and read back, so later steps
    start from stored rows rather than recomputing the joins.
    """
    from newsimpact.sources.store import store_training_set
    stored = store_training_set(spark, flagship_rows(spark, root))
    return stored.select(*BINARY_COLUMNS)


def direction_labels(spark: SparkSession, root: str) -> DataFrame:
    """Bracket returns labelled under both encodings."""
    moved = bracket_returns(spark, root)
    return moved.select("news_id", "ret",
                        direction_label("ret", FLAGSHIP_THRESHOLD, "ordinal").alias("ordinal"),
                        direction_label("ret", FLAGSHIP_THRESHOLD, "neutral_last").alias("neutral_last"))


def paired_rows(spark: SparkSession, root: str, hours: float = PAIRED_HOURS,
                threshold: float = PAIRED_THRESHOLD) -> DataFrame:
    news = matching_news(spark, root).select(
        "news_id", "symbol", "news_ts", compose_text("title", "description").alias("text"), "source", "url")
    moved = horizon_return(news, hourly_bars(spark, root), hours=hours, series_bound=series_bound(spark, root))
    return moved.select("news_id", "symbol", "news_ts", "text", "source", "url",
                        F.col("p0").alias("price_t0"), F.col("p1").alias("price_t"), "ret",
                        direction_label("ret", threshold, "ordinal").alias("label"))


def paired_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Each article with the close at or after it, the close an hour later and an ordinal label."""
    return paired_rows(spark, root)


def dataset_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: news with a parsed time, those matched to both bars, those beyond the band."""
    news = matching_news(spark, root).select("news_id", "symbol", "news_ts")
    flagged = bracket_match_flags(news, hourly_bars(spark, root), series_bound=series_bound(spark, root))
    lab = direction_label("ret", FLAGSHIP_THRESHOLD, "ordinal")
    return (flagged.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("found"),
                 F.count("ret").alias("matched"),
                 F.count(F.when(lab != 1, F.lit(1))).alias("kept")))


# Labelling thresholds compared by the sensitivity report.
SENSITIVITY_THRESHOLDS = [0.0003, 0.0005, 0.001, 0.0015, 0.002]


def threshold_sensitivity(spark: SparkSession, root: str,
                          thresholds: list[float] = SENSITIVITY_THRESHOLDS) -> DataFrame:
    """Per symbol and threshold, how many next-bar moves are up, flat and down.

    Shows how much of the flagship dataset a labelling threshold keeps. One aggregation
    counts every threshold at once (partial counts are combined before the shuffle), and the
    per-threshold columns are then unpivoted into rows.
    """
    moved = bracket_returns(spark, root).select("symbol", "ret")
    aggs = []
    for i, thr in enumerate(thresholds):
        lab = direction_label("ret", thr, "ordinal")
        aggs += [F.count(F.when(lab == 2, F.lit(1))).alias(f"up_{i}"),
                 F.count(F.when(lab == 1, F.lit(1))).alias(f"flat_{i}"),
                 F.count(F.when(lab == 0, F.lit(1))).alias(f"down_{i}")]
    wide = moved.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), *aggs)
    per = F.explode(F.array(*[F.struct(F.lit(float(thr)).alias("threshold"), F.col(f"up_{i}").alias("up"),
                                       F.col(f"flat_{i}").alias("flat"), F.col(f"down_{i}").alias("down"))
                              for i, thr in enumerate(thresholds)]))
    return (wide.select("symbol", "n", per.alias("t"))
            .select("symbol", F.col("t.threshold").alias("threshold"), "n", F.col("t.up").alias("up"),
                    F.col("t.flat").alias("flat"), F.col("t.down").alias("down"),
                    (F.col("t.flat") / F.col("n")).alias("share_flat")))


def word_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per asset class and headline word: how often prices rose or fell with the next bar.

    ``tone`` lies in [-1, 1] like a lexicon's scores, so the two can be compared word by word. A title
    that a symbol has several times at one time counts once, and a word once per title.
    """
    titled = matching_news(spark, root).where("title IS NOT NULL").select("symbol", "news_ts", "title").distinct()
    moved = bracket_return(titled, hourly_bars(spark, root), series_bound=series_bound(spark, root))
    classes = bounded_broadcast(load(spark, root, "instruments", ["symbol", "asset_class"]))
    words = moved.join(classes, "symbol").select(
        "asset_class", "ret", F.explode(F.array_distinct(letter_digit_words("title"))).alias("word"))
    # Common words are summed up in every task before they meet.
    counted = words.groupBy("asset_class", "word").agg(
        F.count("*").alias("n"), F.count_if(F.col("ret") > FLAGSHIP_THRESHOLD).alias("n_up"),
        F.count_if(F.col("ret") < -FLAGSHIP_THRESHOLD).alias("n_down"), F.avg("ret").alias("mean_ret"))
    return counted.withColumn("tone", (F.col("n_up") - F.col("n_down")) / F.col("n"))


ANALOGUES = 5


def news_analogues(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF, hours: int = REPORT_HOURS,
                   k: int = ANALOGUES) -> DataFrame:
    """For each headline of the last hours, the most similar earlier ones of its symbol and what followed them.

    Only moves that were complete at ``as_of`` count. Similarity is the share of common title words.
    """
    start = F.lit(as_of - dt.timedelta(hours=hours))
    titled = matching_news(spark, root).select("news_id", "symbol", "news_ts", "title")
    words = F.array_distinct(letter_digit_words("title")).alias("words")
    fresh = titled.where(F.col("news_ts").between(start, F.lit(as_of))).select("news_id", "symbol", words)
    moved = bracket_return(titled.where(F.col("news_ts") < start), hourly_bars(spark, root), series_bound=series_bound(spark, root))
    past = first_per_key(moved.where(F.col("b1_ts") <= F.lit(as_of)).select("symbol", "title", "news_ts", "news_id", "ret"),
                         ["symbol", "title", "news_ts"], [F.col("news_id")])
    past = past.select("symbol", F.col("news_id").alias("past_id"), "news_ts", "ret", words)
    # Stored, since the search reads them several times.
    folder = run_folder(spark, "news_analogues")
    for rows, name in ((fresh, "fresh"), (past, "past")):
        rows.write.parquet(f"{folder}/{name}")
    fresh, past = (spark.read.parquet(f"{folder}/{name}") for name in ("fresh", "past"))
    found = most_similar(fresh, past, "symbol", "news_id", "past_id", "words", [F.desc("news_ts"), F.asc("past_id")], k)
    return found.select("news_id", "rank", "symbol", "past_id", "similarity", "ret")
