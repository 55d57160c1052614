"""Models learn a planted signal, give proper probabilities and score the same after reload."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from newsimpact.operators import models as mops
from newsimpact.operators.sequences import FEATURES


@pytest.fixture()
def planted(spark):
    # Made-up headlines: the verb carries the class, the rest is noise.
    rng = random.Random(5)
    verbs = {0: ["slumps", "tumbles"], 1: ["holds", "steadies"], 2: ["surges", "jumps"]}
    filler = ["euro", "yen", "gold", "desk", "traders", "said", "outlook", "rates", "demand", "week"]
    rows = []
    for i in range(600):
        label = i % 3
        words = rng.sample(filler, 4) + [rng.choice(verbs[label])]
        rng.shuffle(words)
        rows.append((i, " ".join(words), label))
    return spark.createDataFrame(rows, "news_id long, text string, label int")


def test_text_model_learns_and_reloads(spark, planted, tmp_path):
    train, test = planted.where("news_id < 480"), planted.where("news_id >= 480")
    model = mops.fit_text(train)
    scored = mops.class_probabilities(model, test, ["news_id", "label"]).cache()
    assert scored.select(F.avg((F.col("label") == F.col("pred_label")).cast("double"))).first()[0] > 0.95
    sums = scored.select(F.aggregate("probabilities", F.lit(0.0), lambda a, x: a + x).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-6 for r in sums)
    model.write().save(str(tmp_path / "m"))
    again = mops.class_probabilities(PipelineModel.load(str(tmp_path / "m")), test, ["news_id"])
    before = {r["news_id"]: r["probabilities"] for r in scored.collect()}
    for r in again.collect():
        assert max(abs(a - b) for a, b in zip(before[r["news_id"]], r["probabilities"])) < 1e-12


def test_multimodal_uses_prices(spark, tmp_path):
    # Made-up rows: the text is uninformative, the last close of the sequence carries the label.
    rng = random.Random(11)
    rows = []
    for i in range(400):
        label = i % 2
        seq = [[1.0 + rng.random() * 0.01] * 4 for _ in range(3)]
        seq[-1] = [v + (0.05 if label else -0.05) for v in seq[-1]]
        rows.append((i, "same words here", label, seq, 1.0))
    df = spark.createDataFrame(rows, "news_id long, text string, label int, seq array<array<double>>, weight double")
    stats = [(f, 1.0, 0.05) for f in FEATURES]
    model = mops.fit_multimodal(df.where("news_id < 300"), stats, 3)
    out = mops.up_probability(model, df.where("news_id >= 300"), ["news_id", "label"])
    assert out.select(F.avg((F.col("label") == F.col("pred")).cast("double"))).first()[0] > 0.9
    model.write().save(str(tmp_path / "mm"))
    reloaded = mops.up_probability(PipelineModel.load(str(tmp_path / "mm")), df.where("news_id >= 300"), ["news_id"])
    a = {r["news_id"]: r["p_up"] for r in out.collect()}
    assert all(abs(a[r["news_id"]] - r["p_up"]) < 1e-12 for r in reloaded.collect())
