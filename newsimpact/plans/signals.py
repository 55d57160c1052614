"""Jobs over stored model scores: predictions, trade signals, backtests, sentiment reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsimpact.functions.labels import direction_label
from newsimpact.functions.probs import (class_name, first_argmax, recommendation as recommend,
                                        threshold_prediction, trade_side)
from newsimpact.operators import metrics, textops
from newsimpact.operators.asof import asof_join
from newsimpact.operators.ranking import top_k_per_group
from newsimpact.operators.returns import bar_path_returns, bracket_return, horizon_return
from newsimpact.plans.common import canonical_news, headline_news, hourly_bars, series_bound
from newsimpact.plans.news import REPORT_AS_OF, REPORT_HOURS, TOP_K, LAST_PRICE_DAYS
from newsimpact.session import ensure_job_settings, run_folder
from newsimpact.sources.tables import load

TRADE_THRESHOLD = 0.6
HOLD_HOURS = 24.0
EVAL_HOURS = 1.0
EVAL_THRESHOLD = 0.0015
EVENT_STEPS = 6


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    ensure_job_settings(spark)
    return load(spark, root, "model_scores", ["score_id", "symbol", "scored_at", "model", "probabilities"])


def predict_argmax(spark: SparkSession, root: str) -> DataFrame:
    """Index and name of the first maximal probability; a NaN counts as maximal."""
    scores = model_scores(spark, root).where(F.col("probabilities").isNotNull())
    label = first_argmax("probabilities")
    return scores.select("score_id", label.alias("pred_label"), class_name(label).alias("pred_name"))


def predict_threshold(spark: SparkSession, root: str) -> DataFrame:
    """1 if the up probability (third element) exceeds 0.5, else 0; null array gives null."""
    scores = model_scores(spark, root)
    p_up = F.try_element_at("probabilities", F.lit(3))
    pred = F.when(F.col("probabilities").isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(threshold_prediction(p_up), F.lit(0)))
    return scores.select("score_id", pred.cast("int").alias("pred"))


def trade_signal(spark: SparkSession, root: str) -> DataFrame:
    """'long', 'short' or 'none' per score at threshold 0.6."""
    return model_scores(spark, root).select("score_id", trade_side("probabilities", TRADE_THRESHOLD).alias("side"))


TRADE_COLUMNS = ["score_id", "symbol", "model", "t0", "side", "price_t0", "price_exit", "ret"]


def trades(spark: SparkSession, root: str, threshold: float = TRADE_THRESHOLD,
           hours: float = HOLD_HOURS) -> DataFrame:
    """Independent trades: each signal is priced on hourly closes and held ``hours``. ``exit_ts`` is the
    time of the bar that gives the last price.

    Signals are filtered before the price lookups, so only trading rows are joined.
    """
    signals = (model_scores(spark, root)
               .select("score_id", "symbol", "model", F.col("scored_at").alias("t0"),
                       trade_side("probabilities", threshold).alias("side"))
               .where(F.col("side") != "none"))
    priced = horizon_return(signals, hourly_bars(spark, root), on="t0", hours=hours,
                            series_bound=series_bound(spark, root))
    signed = F.when(F.col("side") == "long", F.col("ret")).otherwise(-F.col("ret"))
    return priced.select("score_id", "symbol", "model", "t0", "side", F.col("p0").alias("price_t0"),
                         F.col("p1").alias("price_exit"), signed.alias("ret"), "exit_ts")


def backtest_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stored direction probabilities turned into 24-hour long or short trades."""
    return trades(spark, root).select(*TRADE_COLUMNS)


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per model: trades, total and mean return, win rate."""
    return metrics.trade_summary(trades(spark, root), "model")


def backtest_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Per model and symbol: trades, total and mean return, win rate."""
    return metrics.trade_summary(trades(spark, root), ["model", "symbol"])


def backtest_equity(spark: SparkSession, root: str) -> DataFrame:
    """Per model and day on which trades end: their return, the sum of all returns so far, and how far
    that lies below its highest value, to see the risk behind a total."""
    daily = trades(spark, root).groupBy("model", F.to_date("exit_ts").alias("day")).agg(
        F.count("*").alias("n"), F.sum("ret").alias("day_ret"))
    # One row per model and day: a window never holds more than the days of one model.
    so_far = Window.partitionBy("model").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("equity", F.sum("day_ret").over(so_far)).withColumn(
        "drawdown", F.greatest(F.max("equity").over(so_far), F.lit(0.0)) - F.col("equity"))


def evaluation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scores with a complete array, the realised 1-hour ordinal direction and the prediction."""
    scores = model_scores(spark, root).where(
        F.col("probabilities").isNotNull()
        & F.forall("probabilities", lambda x: x.isNotNull() & ~F.isnan(x)))
    priced = horizon_return(scores, hourly_bars(spark, root), on="scored_at", hours=EVAL_HOURS,
                            series_bound=series_bound(spark, root))
    return priced.select("score_id", "model", "probabilities",
                         direction_label("ret", EVAL_THRESHOLD, "ordinal").alias("actual"),
                         first_argmax("probabilities").alias("predicted"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per model, dense confusion counts of realised against predicted direction."""
    return metrics.confusion_counts(evaluation_rows(spark, root), "model")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model, per-class precision, recall, F1 and support, with summary rows."""
    return metrics.classification_report(evaluation_rows(spark, root), "model")


def validation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per model, mean categorical cross-entropy and accuracy of the stored scores."""
    return metrics.cross_entropy(evaluation_rows(spark, root), "model").select("model", "n", "loss", "accuracy")


CALIBRATION_BUCKETS = 10


def probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per model, class and tenth of probability: how often the class came true that was given such a
    probability, to judge what a trading threshold means."""
    proper = (F.size("probabilities") == 3) & F.forall("probabilities", lambda p: p.between(0, 1))
    each = evaluation_rows(spark, root).where(proper).select("model", "actual", F.posexplode("probabilities").alias("class", "p"))
    # Compared with the borders themselves, as p * 10 could round up to the next one.
    above = [(F.col("p") >= k / CALIBRATION_BUCKETS).cast("int") for k in range(1, CALIBRATION_BUCKETS)]
    return each.groupBy("model", "class", sum(above, F.lit(0)).alias("bucket")).agg(
        # Added as decimals, so that the mean doesn't depend on the order of the rows.
        F.count("*").alias("n"), (F.sum(F.col("p").cast("decimal(38,20)")).cast("double") / F.count("*")).alias("mean_p"),
        F.avg((F.col("actual") == F.col("class")).cast("double")).alias("actual_share"))


# ---------------------------------------------------------------- sentiment

def scored_news(spark: SparkSession, root: str) -> DataFrame:
    """Parsed news with lexicon polarity of its 'title - description' text."""
    lexicon = load(spark, root, "lexicon", ["term", "score", "kind"])
    return textops.polarity(canonical_news(spark, root).select("news_id", "symbol", "news_ts", "text"),
                            lexicon, "news_id")


def _class_counts(scores: DataFrame, keys: list[str]) -> DataFrame:
    cls = first_argmax("probabilities")
    return scores.groupBy(*keys).agg(
        F.count(F.when(cls == 2, F.lit(1))).alias("bullish"),
        F.count(F.when(cls == 0, F.lit(1))).alias("bearish"),
        F.count(F.when(cls == 1, F.lit(1))).alias("neutral"))


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day: article count and mean polarity, and predicted class counts."""
    articles = (scored_news(spark, root).withColumn("day", F.to_date("news_ts"))
                .groupBy("symbol", "day")
                .agg(F.count(F.lit(1)).alias("n_articles"), F.avg("polarity").alias("avg_sentiment")))
    scores = model_scores(spark, root).where(F.col("probabilities").isNotNull()) \
        .withColumn("day", F.to_date("scored_at"))
    classes = _class_counts(scores, ["symbol", "day"])
    both = articles.join(classes, ["symbol", "day"], "full")
    return both.select("symbol", "day",
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_articles"]],
                       "avg_sentiment",
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["bullish", "bearish", "neutral"]])


def recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Buy, sell or hold for every market summary row."""
    summary = market_summary(spark, root)
    return summary.select("symbol", "day", recommend("bullish", "bearish", "avg_sentiment").alias("action"))


def sentiment_rows(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF,
                   hours: int = REPORT_HOURS, k: int = TOP_K, price_days: int = LAST_PRICE_DAYS) -> DataFrame:
    lo = as_of - dt.timedelta(hours=hours)
    news = canonical_news(spark, root).where(F.col("news_ts").between(F.lit(lo), F.lit(as_of)))
    newest = top_k_per_group(news, "symbol", [F.col("news_ts").desc(), F.col("news_id").desc()], k)
    lexicon = load(spark, root, "lexicon", ["term", "score", "kind"])
    polar = textops.polarity(newest.select("news_id", "symbol", "text"), lexicon, "news_id")
    articles = polar.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_articles"),
                                           F.avg("polarity").alias("avg_sentiment"))
    scores = model_scores(spark, root).where(
        F.col("probabilities").isNotNull() & F.col("scored_at").between(F.lit(lo), F.lit(as_of)))
    classes = _class_counts(scores, ["symbol"])
    bars = hourly_bars(spark, root, between=(as_of - dt.timedelta(days=price_days), as_of))
    last = bars.groupBy("symbol").agg(F.max_by("close", "bar_ts").alias("last_price"))
    report = articles.join(classes, "symbol", "full").join(last, "symbol", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ["n_articles", "bullish", "bearish", "neutral"]}
    return report.select("symbol", counts["n_articles"].alias("n_articles"), "avg_sentiment",
                         counts["bullish"].alias("bullish"), counts["bearish"].alias("bearish"),
                         counts["neutral"].alias("neutral"), "last_price",
                         recommend(counts["bullish"], counts["bearish"], F.col("avg_sentiment")).alias("action"))


def sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol at a fixed time: last day's polarity, class counts, last price and action.

    The report is written as a table and returned as read back.
    """
    path = f"{run_folder(spark, 'sentiment_report')}/report"
    sentiment_rows(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def polarity_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: how closely headline polarity tracks the next-bar return.

    Every article's title is scored by the lexicon rules of ``sentiment_polarity`` and paired
    with its bracket return (close of the last hourly bar at or before the article to the close
    of the first bar after it; small moves are kept, unlike the labelled datasets). Per symbol:
    articles, Pearson correlation of polarity and return (null when either is constant, so
    there is nothing to correlate), and the count and mean return of positive and negative
    headlines, plus the mean return of neutral ones. A correlation near zero says the lexicon
    carries no next-bar signal for that symbol.
    """
    news = headline_news(spark, root)
    moved = bracket_return(news, hourly_bars(spark, root), series_bound=series_bound(spark, root))
    lexicon = load(spark, root, "lexicon", ["term", "score", "kind"])
    scored = textops.polarity(moved.select("news_id", "symbol", "text", "ret"), lexicon, "news_id")
    pos, neg = F.col("polarity") > 0, F.col("polarity") < 0
    varied = (F.stddev_pop("polarity") > 0) & (F.stddev_pop("ret") > 0)
    # Partial aggregation per task before the exchange on symbol: a symbol holding a large
    # share of all articles still sends one small row per task.
    return scored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(varied, F.corr("polarity", "ret")).alias("correlation"),
        F.count(F.when(pos, 1)).alias("n_positive"),
        F.count(F.when(neg, 1)).alias("n_negative"),
        F.avg(F.when(pos, F.col("ret"))).alias("mean_ret_positive"),
        F.avg(F.when(neg, F.col("ret"))).alias("mean_ret_negative"),
        F.avg(F.when(F.col("polarity") == 0, F.col("ret"))).alias("mean_ret_neutral"))


def event_study(spark: SparkSession, root: str, steps: int = EVENT_STEPS) -> DataFrame:
    """Mean cumulative return 1..steps hourly bars after a headline, by headline tone.

    Each article is anchored at the close of the last hourly bar at or before it; its return
    k bars later is (close k bars on - anchor close) / anchor close. Tone is the sign of the
    title's lexicon polarity (rules of ``sentiment_polarity``): positive, negative or neutral.
    Per (tone, bars_after): articles whose series reaches that far, mean return and the share
    of rises. A gap between the positive and negative paths that widens over the first bars
    and then flattens shows how fast the market takes in the news.
    """
    news = headline_news(spark, root)
    paths = bar_path_returns(news, hourly_bars(spark, root), steps=steps,
                             series_bound=series_bound(spark, root))
    lexicon = load(spark, root, "lexicon", ["term", "score", "kind"])
    scored = textops.polarity(paths.select("news_id", "text", "path"), lexicon, "news_id")
    tone = (F.when(F.col("polarity") > 0, "positive").when(F.col("polarity") < 0, "negative")
            .otherwise("neutral"))
    steps_taken = scored.select(tone.alias("tone"), F.posexplode("path").alias("_k", "ret")) \
        .where(F.col("ret").isNotNull())
    # At most three tones times ``steps`` groups: each task sends a handful of partial rows.
    return steps_taken.groupBy("tone", (F.col("_k") + 1).cast("int").alias("bars_after")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("ret").alias("mean_ret"),
        F.avg((F.col("ret") > 0).cast("double")).alias("share_up"))


def news_volatility_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day with hourly bars: headlines, bars, realized volatility, day return.

    Hourly returns run from each bar's predecessor in the series (which may lie on an earlier
    day) to the bar; a zero predecessor close gives no return. Realized volatility is the
    square root of the day's summed squared hourly returns; the day return runs from the last
    close of the previous day with bars to the day's last close. Headlines are the articles
    published that day (0 when none). Read side by side, the columns show whether busy news
    days are also volatile ones.
    """
    bars = hourly_bars(spark, root)
    prev = F.lag("close").over(Window.partitionBy("symbol").orderBy("bar_ts"))
    hourly = bars.select("symbol", F.to_date("bar_ts").alias("day"), "bar_ts", "close",
                         F.when(prev != 0, F.try_divide(F.col("close") - prev, prev)).alias("r"))
    # One row per symbol and day from here on, so the day-over-day window and the join with the
    # headline counts work on a table that grows with days traded, not with bars or articles.
    daily = hourly.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("bars"), F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("realized_vol"),
        F.max_by("close", "bar_ts").alias("day_close"))
    prev_close = F.lag("day_close").over(Window.partitionBy("symbol").orderBy("day"))
    daily = daily.withColumn("day_return", F.when(prev_close != 0,
                                                  F.try_divide(F.col("day_close") - prev_close, prev_close)))
    counts = (canonical_news(spark, root).groupBy("symbol", F.to_date("news_ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("headlines")))
    return (daily.join(counts, ["symbol", "day"], "left")
            .select("symbol", "day", F.coalesce("headlines", F.lit(0)).alias("headlines"), "bars",
                    "realized_vol", "day_return"))


def source_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per news source: how much the next hourly bar moves after its articles.

    Each article's bracket return (close of the last hourly bar at or before it to the close
    of the first bar after it) is grouped by the source named on the line ('' when none). Per
    source: articles matched, symbols covered, mean absolute return, share of moves beyond the
    labelling band and mean signed return. A source whose articles precede larger moves than
    others carries more price information, or publishes sooner.
    """
    from newsimpact.plans.matching import FLAGSHIP_THRESHOLD
    news = canonical_news(spark, root).select("news_id", "symbol", "news_ts", "source")
    moved = bracket_return(news, hourly_bars(spark, root), series_bound=series_bound(spark, root))
    size = F.abs(F.col("ret"))
    # The distinct symbol count is planned as a partial aggregate on (source, symbol) first, so
    # a source carrying most articles still reaches the exchange as a few rows per task.
    return moved.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("symbol").alias("symbols"),
        F.avg(size).alias("mean_abs_ret"),
        F.avg((size > FLAGSHIP_THRESHOLD).cast("double")).alias("share_beyond_band"),
        F.avg("ret").alias("mean_ret"))


def news_reaction(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: the bar move into a headline against the bar move after it.

    Each article is anchored at the last hourly bar at or before it. The move before is from the
    anchor's predecessor close to the anchor close, the move after from the anchor close to the
    next bar's close; articles lacking either bar, or with a zero base close, are left out. Per
    symbol: articles, mean absolute move before and after, and the share of articles whose move
    after is the larger. A share well under one half says the news mostly reports moves that
    have already happened.
    """
    news = canonical_news(spark, root).select("news_id", "symbol", "news_ts")
    series = Window.partitionBy("symbol").orderBy("bar_ts")
    bars = hourly_bars(spark, root).select("symbol", "bar_ts", "close",
                                           F.lag("close").over(series).alias("prev_close"),
                                           F.lead("close").over(series).alias("next_close"))
    anchored = asof_join(news, bars, left_on="news_ts", right_on="bar_ts", by="symbol", direction="backward",
                         how="inner", series_bound=series_bound(spark, root))
    close, prev, nxt = F.col("close"), F.col("prev_close"), F.col("next_close")
    moves = (anchored.where((prev != 0) & (close != 0) & nxt.isNotNull())
             .select("symbol", F.abs(F.try_divide(close - prev, prev)).alias("before"),
                     F.abs(F.try_divide(nxt - close, close)).alias("after")))
    return moves.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.avg("before").alias("mean_abs_before"),
        F.avg("after").alias("mean_abs_after"),
        F.avg((F.col("after") > F.col("before")).cast("double")).alias("share_after_larger"))


def polarity_vs_direction(spark: SparkSession, root: str) -> DataFrame:
    """Per flagship label: rows, mean headline polarity and share of positive headlines."""
    from newsimpact.plans.matching import flagship_rows
    rows = flagship_rows(spark, root).select("news_id", "label", "text")
    lexicon = load(spark, root, "lexicon", ["term", "score", "kind"])
    scored = textops.polarity(rows, lexicon, "news_id")
    return scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("polarity").alias("mean_polarity"),
        F.avg((F.col("polarity") > 0).cast("double")).alias("share_positive"))
