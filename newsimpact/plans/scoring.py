"""Jobs that apply saved models: they load the current one and never fit.

Only where no model was ever published for a folder of tables, its training job runs first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsimpact.functions.probs import recommendation, trade_side
from newsimpact.operators import metrics, models as mops, textops
from newsimpact.operators.asof import asof_join
from newsimpact.operators.returns import horizon_return
from newsimpact.plans.common import canonical_news, headline_news, hourly_bars, series_bound
from newsimpact.plans.models import MULTIMODAL_MODEL, TEXT_MODEL, fit_multimodal, fit_text_model, held_out
from newsimpact.plans.news import REPORT_AS_OF, REPORT_HOURS, TOP_K, last_price, latest_articles
from newsimpact.plans.signals import HOLD_HOURS, TRADE_THRESHOLD
from newsimpact.plans.training import SEQUENCE_BARS, sequence_rows
from newsimpact.session import run_folder
from newsimpact.sources.registry import current_or_trained
from newsimpact.sources.tables import load


def text_model(spark: SparkSession, root: str) -> tuple[str, PipelineModel]:
    """The current text model and the folder that holds it with its rows."""
    folder = current_or_trained(spark, TEXT_MODEL, root, fit_text_model)
    return folder, PipelineModel.load(f"{folder}/model")


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed article scored by the saved text model."""
    _, model = text_model(spark, root)
    news = canonical_news(spark, root).select("news_id", "text")
    return mops.class_probabilities(model, news, ["news_id"])


def multimodal_score(spark: SparkSession, root: str) -> DataFrame:
    """Every headline with enough price history scored by the saved text-and-price model.

    Only bars up to the headline are used, so the newest headlines, whose outcome is still
    open, are scored too.
    """
    folder = current_or_trained(spark, MULTIMODAL_MODEL, root, fit_multimodal)
    model = PipelineModel.load(f"{folder}/model")
    bars = hourly_bars(spark, root).select("symbol", F.col("bar_ts").alias("b0_ts"))
    placed = asof_join(headline_news(spark, root), bars, left_on="news_ts", right_on="b0_ts", by="symbol",
                       direction="backward", how="inner", series_bound=series_bound(spark, root))
    return mops.up_probability(model, sequence_rows(spark, root, placed, SEQUENCE_BARS), ["news_id", "symbol", "news_ts"])


def news_backtest(spark: SparkSession, root: str, threshold: float = TRADE_THRESHOLD,
                  hours: float = HOLD_HOURS) -> DataFrame:
    """Trades on the saved text model's predictions for articles it was not trained on.

    Every such article gets a row, with a side of 'none' where no probability exceeds the
    threshold. The trades and their summary are written as tables.
    """
    source, model = text_model(spark, root)
    scored = mops.class_probabilities(model, held_out(spark, source), ["news_id", "symbol", F.col("news_ts").alias("t0")])
    signals = scored.select("news_id", "symbol", "t0", F.col("probabilities")[0].alias("p_down"),
                            F.col("probabilities")[2].alias("p_up"), trade_side("probabilities", threshold).alias("side"))
    priced = horizon_return(signals, hourly_bars(spark, root), on="t0", hours=hours, how="left",
                            series_bound=series_bound(spark, root))
    signed = F.when(F.col("side") == "long", F.col("ret")).when(F.col("side") == "short", -F.col("ret"))
    folder = run_folder(spark, "news_backtest")
    priced.select("news_id", "symbol", "t0", "p_down", "p_up", "side", F.col("p0").alias("price_t0"),
                  F.col("p1").alias("price_exit"), signed.alias("ret")).write.parquet(f"{folder}/signals")
    rows = spark.read.parquet(f"{folder}/signals")
    rows.where(F.col("ret").isNotNull()).write.parquet(f"{folder}/trades")
    metrics.trade_summary(spark.read.parquet(f"{folder}/trades"), None).write.parquet(f"{folder}/summary")
    return rows


def forecast_report(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF,
                    hours: int = REPORT_HOURS, k: int = TOP_K) -> DataFrame:
    """Per symbol: how the saved text model and the lexicon see the last day's articles, and what to do.

    The scored articles and the report are written as tables.
    """
    _, model = text_model(spark, root)
    folder = run_folder(spark, "forecast_report")
    newest = latest_articles(spark, root, as_of, hours, k).select("news_id", "symbol", "news_ts", "title", "text")
    polar = textops.polarity(newest, load(spark, root, "lexicon", ["term", "score", "kind"]), "news_id")
    scored = mops.class_probabilities(model, polar, ["news_id", "symbol", "news_ts", "title", "polarity"])
    scored.drop("probabilities").write.parquet(f"{folder}/articles")
    votes = [F.count_if(F.col("pred_label") == label).alias(name) for name, label in (("bullish", 2), ("bearish", 0), ("neutral", 1))]
    report = (spark.read.parquet(f"{folder}/articles").groupBy("symbol")
              .agg(F.count("*").alias("n_articles"), F.avg("polarity").alias("avg_sentiment"), *votes)
              .join(last_price(spark, root, as_of).select("symbol", F.col("close").alias("last_price")), "symbol", "left")
              .withColumn("action", recommendation("bullish", "bearish", "avg_sentiment")))
    report.write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")
