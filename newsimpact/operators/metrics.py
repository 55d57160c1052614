"""Classification metrics and backtest summaries as grouped aggregates.

Inputs are one row per scored example with an actual and a predicted label; everything is
aggregated per ``by`` key (normally the model). After the first aggregation the data is a
handful of rows per key, so the later steps are cheap whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLIP_LOW, CLIP_HIGH = 1e-7, 1.0 - 1e-7


def _keys(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def label_sets(rows: DataFrame, by, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per key, the labels seen on either side."""
    keys = _keys(by)
    both = rows.select(*keys, F.col(actual).alias("label")).unionByName(
        rows.select(*keys, F.col(predicted).alias("label")))
    return both.distinct()


def confusion_counts(rows: DataFrame, by, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Dense (actual, predicted, count) per key over the labels seen on either side, zeros included."""
    keys = _keys(by)
    counts = rows.groupBy(*keys, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    labels = label_sets(rows, keys, actual, predicted)
    # The grid of one key is (labels seen)^2: a few classes, so the product stays tiny.
    sets = labels.groupBy(*keys).agg(F.array_sort(F.collect_set("label")).alias("_ls"))
    grid = sets.select(*keys, F.explode("_ls").alias("actual"), "_ls") \
               .select(*keys, "actual", F.explode("_ls").alias("predicted"))
    return (grid.join(counts, [*keys, "actual", "predicted"], "left")
            .select(*keys, "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def classification_report(rows: DataFrame, by, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-label precision, recall, F1 and support, plus accuracy, macro and weighted means.

    Any 0/0 is 0. The 'accuracy' row holds the share correct in f1, with null precision and
    recall; every summary row's support is the number of rows.
    """
    keys = _keys(by)
    cm = confusion_counts(rows, keys, actual, predicted)
    tp = cm.where(F.col("actual") == F.col("predicted")).select(*keys, F.col("actual").alias("label"),
                                                                F.col("count").alias("tp"))
    act = cm.groupBy(*keys, F.col("actual").alias("label")).agg(F.sum("count").alias("support"))
    pred = cm.groupBy(*keys, F.col("predicted").alias("label")).agg(F.sum("count").alias("n_pred"))
    per = tp.join(act, [*keys, "label"]).join(pred, [*keys, "label"])
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    per = per.withColumn("precision", p).withColumn("recall", r).withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")), F.lit(0.0)))
    totals = per.groupBy(*keys).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    share = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("n").cast("double")), F.lit(0.0))
    labels = per.select(*keys, F.col("label").cast("string").alias("row"), "precision", "recall", "f1",
                        F.col("support").cast("bigint").alias("support"))
    accuracy = totals.select(*keys, F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                             F.lit(None).cast("double").alias("recall"),
                             share("correct").alias("f1"), F.col("n").cast("bigint").alias("support"))
    macro = totals.select(*keys, F.lit("macro avg").alias("row"), F.col("mp").alias("precision"),
                          F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").cast("bigint").alias("support"))
    weighted = totals.select(*keys, F.lit("weighted avg").alias("row"), share("wp").alias("precision"),
                             share("wr").alias("recall"), share("wf").alias("f1"),
                             F.col("n").cast("bigint").alias("support"))
    return labels.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def cross_entropy(rows: DataFrame, by, probabilities: str = "probabilities", actual: str = "actual",
                  predicted: str = "predicted") -> DataFrame:
    """Per key: n, mean categorical cross-entropy of the normalised probabilities, accuracy."""
    keys = _keys(by)
    p = F.col(probabilities)
    total = F.aggregate(p, F.lit(0.0), lambda a, x: a + x)
    p_true = F.try_divide(F.try_element_at(p, (F.col(actual) + 1).cast("int")), total)
    clipped = F.least(F.greatest(p_true, F.lit(CLIP_LOW)), F.lit(CLIP_HIGH))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(-F.log(clipped)).alias("loss"),
        F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("accuracy"))


def binary_cross_entropy(rows: DataFrame, by, probability: str = "p_up", actual: str = "actual",
                         threshold: float = 0.5) -> DataFrame:
    """Per key: n, mean binary cross-entropy of one up-probability, and accuracy at ``threshold``.

    The probability is clipped to [1e-7, 1 - 1e-7] before the logarithm.
    """
    keys = _keys(by)
    p = F.least(F.greatest(F.col(probability), F.lit(CLIP_LOW)), F.lit(CLIP_HIGH))
    y = F.col(actual).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    hit = ((F.col(probability) > threshold).cast("int") == F.col(actual)).cast("double")
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"), F.avg(hit).alias("accuracy"))


def class_weights(labels: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights N / (K * n_c) keyed by label; absent labels get no row."""
    counts = labels.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    # One row per label present: a handful of rows, so a global window is harmless here.
    return counts.select("label", F.col("n").cast("bigint").alias("n"),
                         (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n"))).cast("double").alias("weight"))


def trade_summary(trades: DataFrame, by) -> DataFrame:
    """n, plain sum, mean and share of trades with a positive return, per key."""
    keys = _keys(by)
    return trades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("ret").alias("total"),
        (F.sum("ret") / F.count(F.lit(1))).alias("avg"),
        (F.count(F.when(F.col("ret") > 0, F.lit(1))) / F.count(F.lit(1))).alias("win_rate"))
