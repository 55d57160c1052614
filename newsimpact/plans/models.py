"""Training jobs: fit, save, publish and evaluate the direction models.

Training rows are split by time before anything is fitted, so the vocabulary, the price scaling
statistics and the class weights all come from training rows only. A fitted model is saved as an MLlib
``PipelineModel`` beside the rows it was split from, and published; the jobs of ``plans.scoring``
load it from there and never refit it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsimpact.functions.labels import direction_label
from newsimpact.functions.text import compose_text
from newsimpact.operators import metrics, models as mops, sequences, splits
from newsimpact.operators.returns import bracket_return
from newsimpact.plans.common import hourly_bars, matching_news, series_bound
from newsimpact.plans.training import SEQUENCE_BARS, TEST_SIZE, flagship_table, sequence_rows
from newsimpact.session import run_folder
from newsimpact.sources.registry import publish

LABEL_THRESHOLD = 0.0005
# Names under which the models are published.
TEXT_MODEL, MULTIMODAL_MODEL = "text", "multimodal"
# Candidate training lengths for early stopping, and how many steps without improvement stop it.
STEP_ITERATIONS = 5
PATIENCE = 3
VALIDATION_SHARE = 0.2
BAR_HOURS = 1


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _split(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` split by time, stored as ``folder/rows``. They are stored before the split too, since it
    reads them several times."""
    rows = _stored(rows, f"{folder}/unsplit")
    return _stored(splits.temporal_split(rows, "news_ts", "news_id", TEST_SIZE), f"{folder}/rows")


def _part(rows: DataFrame, split: str) -> DataFrame:
    return rows.where(F.col("split") == split).drop("split")


# ---------------------------------------------------------------- text model

def labelled_texts(spark: SparkSession, root: str) -> DataFrame:
    """Articles as 'title - description' with their ordinal next-bar direction and the bar that settles it."""
    news = matching_news(spark, root).select(
        "news_id", "symbol", "news_ts", compose_text("title", "description").alias("text"))
    moved = bracket_return(news, hourly_bars(spark, root), series_bound=series_bound(spark, root))
    return moved.select("news_id", "symbol", "news_ts", "b1_ts", "text",
                        direction_label("ret", LABEL_THRESHOLD, "ordinal").alias("label"))


def fit_text_model(spark: SparkSession, root: str) -> tuple[str, PipelineModel]:
    """Fit the text model on the training rows, save and publish it; returns its folder and the model."""
    folder = run_folder(spark, "text_model")
    rows = _split(labelled_texts(spark, root), folder)
    model = mops.fit_text(_part(rows, "train"))
    model.write().save(f"{folder}/model")
    publish(spark, TEXT_MODEL, root, folder)
    return folder, model


def held_out(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that the model in ``folder`` was not trained on."""
    return _part(spark.read.parquet(f"{folder}/rows"), "test")


def text_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Three-class direction model on text alone, fitted on the oldest 80 percent.

    Returns the held-out rows with their class probabilities (down, flat, up) and the
    predicted class.
    """
    folder, model = fit_text_model(spark, root)
    return mops.class_probabilities(model, held_out(spark, folder), ["news_id", "label"])


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Test-row probabilities of the fitted model beside those of its reloaded copy."""
    folder, fitted = fit_text_model(spark, root)
    test = held_out(spark, folder)
    scored = [mops.class_probabilities(model, test, ["news_id"]).select("news_id", F.col("probabilities").alias(name))
              for name, model in (("before", fitted), ("after", PipelineModel.load(f"{folder}/model")))]
    return scored[0].join(scored[1], "news_id", "inner")


def best_model_select(spark: SparkSession, root: str, step_iterations: int = STEP_ITERATIONS,
                      patience: int = PATIENCE) -> DataFrame:
    """Early stopping for the text model: one candidate per training step, judged on validation rows.

    Step ``k`` is the model trained for ``k * step_iterations`` optimiser iterations. The
    validation rows are the newest share of the training rows (the test rows are never
    looked at). Training stops once ``patience`` steps in a row fail to lower the validation
    loss, which happens at the latest when the optimiser has converged; the step with the least
    loss is the one kept, and its model is saved. Returns the history: one row per step tried
    with its validation loss and accuracy, the best loss so far, and flags for the chosen step
    and the step where training stopped.
    """
    folder = run_folder(spark, "model_select")
    train = _part(_split(labelled_texts(spark, root), folder), "train")
    inner = _stored(splits.temporal_split(train, "news_ts", "news_id", VALIDATION_SHARE), f"{folder}/inner")
    # All steps share the words of the rows they fit, so words are counted once.
    counts = mops.text_features(mops.frequent_words(_part(inner, "train")))
    counted = _stored(counts.transform(inner).select("news_id", "label", "features", "split"), f"{folder}/counted")
    fit_rows, checked = _part(counted, "train").sortWithinPartitions("news_id"), _part(counted, "test")
    best, since_best = None, 0
    for step in count(1):
        model = mops.fit_directions(fit_rows, max_iter=step * step_iterations)
        scored = mops.class_probabilities(model, checked, ["label"]) \
            .select(F.col("label").alias("actual"), F.col("pred_label").alias("predicted"), "probabilities")
        found = _stored(metrics.cross_entropy(scored, None), f"{folder}/history/step={step}").first()
        if best is None or found["loss"] < best:
            best, since_best = found["loss"], 0
            PipelineModel(stages=[*counts.stages, *model.stages]).write().save(f"{folder}/models/{step}")
        else:
            since_best += 1
        if since_best >= patience or found["loss"] is None:
            break
    running = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy()
    # One row per step tried, so one window partition is fine.
    return (spark.read.parquet(f"{folder}/history")
            .select("step", (F.col("step") * step_iterations).alias("max_iter"),
                    F.col("loss").alias("val_loss"), F.col("accuracy").alias("val_accuracy"))
            .withColumn("best_loss", F.min("val_loss").over(running))
            .withColumn("chosen", F.col("step") == F.first("step").over(whole.orderBy("val_loss", "step")))
            .withColumn("stopped", F.col("step") == F.max("step").over(whole))
            .orderBy("step"))


def known_by(rows: DataFrame, when: dt.date) -> DataFrame:
    """Labelled rows whose settling bar had closed at the start of the day ``when``."""
    closed = F.col("b1_ts") + F.make_dt_interval(F.lit(0), F.lit(BAR_HOURS))
    return rows.where(closed <= F.lit(when).cast("timestamp"))


def walk_forward(spark: SparkSession, root: str) -> DataFrame:
    """The text model retrained month by month on what was known by then, tested on the month that follows.

    Each month but the first gets a model with its own vocabulary. One row per month: rows
    trained on and tested, accuracy (null without training rows) and, for comparison, the
    share of the month's most frequent direction.
    """
    folder = run_folder(spark, "walk_forward")
    month = F.trunc(F.to_date("news_ts"), "month")
    rows = _stored(labelled_texts(spark, root).withColumn("month", month), f"{folder}/rows")
    # A few dozen months at most.
    months = [r[0] for r in rows.select("month").distinct().orderBy("month").collect()]
    reports = []
    for start in months[1:]:
        known, test = known_by(rows, start), rows.where(F.col("month") == F.lit(start))
        n_train = known.count()
        if n_train:
            model = mops.fit_text(known)
            model.write().save(f"{folder}/models/{start}")
            scored = mops.class_probabilities(model, test, ["label"])
            hit = F.sum((F.col("label") == F.col("pred_label")).cast("long"))
        else:
            scored, hit = test, F.lit(None).cast("long")
        labels = scored.groupBy("label").agg(F.count("*").alias("n"), hit.alias("hits"))
        reports.append(labels.agg(
            F.lit(start).alias("month"), F.lit(n_train).cast("long").alias("n_train"), F.sum("n").alias("n_test"),
            (F.sum("hits") / F.sum("n")).alias("accuracy"), (F.max("n") / F.sum("n")).alias("baseline")))
    none = spark.createDataFrame([], "month date, n_train long, n_test long, accuracy double, baseline double")
    return reduce(DataFrame.unionByName, reports, none)


# ---------------------------------------------------------------- multimodal model

def fit_multimodal(spark: SparkSession, root: str) -> tuple[str, PipelineModel]:
    """Fit the class-weighted text-and-prices model on training rows, save and publish it.

    The rows are those of the flagship dataset that have a full price sequence. Scaling
    statistics and class weights are computed on the training rows only.
    """
    folder = run_folder(spark, "multimodal_model")
    flagship = flagship_table(spark, root).select("news_id", "symbol", "news_ts", "b0_ts", "text", "label")
    # Rows are split before they carry their prices, which are most of their size.
    priced = sequence_rows(spark, root, flagship, SEQUENCE_BARS).drop("seq")
    split = _split(priced, f"{folder}/priced")
    rows = _stored(sequence_rows(spark, root, split, SEQUENCE_BARS)
                   .select("news_id", "news_ts", "text", "label", "seq", "split"), f"{folder}/rows")
    train = _part(rows, "train")
    stats = sequences.collect_stats(sequences.scaling_stats(train))
    weights = metrics.class_weights(train, "label").select("label", "weight")
    # One row per label: a bounded table, broadcast to the training rows.
    model = mops.fit_multimodal(train.join(F.broadcast(weights), "label", "inner"), stats, SEQUENCE_BARS)
    model.write().save(f"{folder}/model")
    publish(spark, MULTIMODAL_MODEL, root, folder)
    return folder, model


def multimodal_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Binary up/down model on text and scaled price sequences; held-out rows with p_up and pred."""
    folder, model = fit_multimodal(spark, root)
    return mops.up_probability(model, held_out(spark, folder), ["news_id", "label"])


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """End to end: stored training set, time split, weights, fit, score, confusion and report.

    The confusion matrix and the report are written beside the model; the report is returned.
    """
    folder, _ = fit_multimodal(spark, root)
    model = PipelineModel.load(f"{folder}/model")
    scored = _stored(mops.up_probability(model, held_out(spark, folder), ["news_id", "label"])
                     .select(F.col("label").alias("actual"), F.col("pred").alias("predicted")), f"{folder}/scored")
    metrics.confusion_counts(scored, None).write.parquet(f"{folder}/confusion_matrix")
    report = _stored(metrics.classification_report(scored, None), f"{folder}/report")
    return report.select("row", "precision", "recall", "f1", "support")
