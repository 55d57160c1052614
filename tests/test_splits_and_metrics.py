"""Exact splits, class weights, summaries and decisions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsimpact.functions.probs import first_argmax, recommendation, trade_side
from newsimpact.operators import metrics, sequences, splits


@pytest.fixture()
def rows94(spark):
    start = dt.datetime(2025, 11, 5)
    data = [(i, start + dt.timedelta(hours=(i * 37) % 94), 1 if i < 50 else 0) for i in range(94)]
    return spark.createDataFrame(data, "news_id long, news_ts timestamp, label int")


def sides(df):
    return {r["news_id"]: r["split"] for r in df.collect()}


def test_temporal_split_sizes(rows94):
    got = splits.temporal_split(rows94, "news_ts", "news_id", 0.2).cache()
    assert got.where("split = 'train'").count() == 75 and got.where("split = 'test'").count() == 19
    newest_train = got.where("split = 'train'").agg(F.max("news_ts")).first()[0]
    assert newest_train <= got.where("split = 'test'").agg(F.min("news_ts")).first()[0]


def test_random_split_exact_and_repeatable(rows94):
    a = sides(splits.random_split(rows94, "news_id", 0.2, 42))
    b = sides(splits.random_split(rows94.repartition(7).orderBy(F.rand(3)), "news_id", 0.2, 42))
    c = sides(splits.random_split(rows94, "news_id", 0.2, 7))
    assert sum(v == "test" for v in a.values()) == math.ceil(94 * 0.2)
    assert a == b and a != c and len(a) == 94


def test_stratified_split_quotas(rows94):
    got = splits.stratified_split(rows94, "news_id", "label", 0.2, 42).cache()
    counts = {(r["label"], r["split"]): r["count"] for r in got.groupBy("label", "split").count().collect()}
    quotas = splits.stratified_quotas({1: 50, 0: 44}, 19)
    assert quotas == {1: 10, 0: 9}
    assert counts[(1, "test")] == 10 and counts[(0, "test")] == 9
    again = sides(splits.stratified_split(rows94.repartition(5), "news_id", "label", 0.2, 42))
    assert again == sides(got)


def test_class_weights(spark):
    labels = spark.createDataFrame([(0,)] * 32 + [(1,)] * 43, "label int")
    got = {r["label"]: r["weight"] for r in metrics.class_weights(labels).collect()}
    assert got == {0: pytest.approx(75 / 64), 1: pytest.approx(75 / 86)}


def test_trade_summary(spark):
    trades = spark.createDataFrame([("m", 0.02), ("m", 0.0), ("m", -0.01)], "model string, ret double")
    r = metrics.trade_summary(trades, "model").first()
    assert (r["n"], r["total"], r["win_rate"]) == (3, pytest.approx(0.01), pytest.approx(1 / 3))


def test_decisions(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2], 3, 1, 0.1), ([0.1, 0.3, 0.6], 1, 3, -0.2),
                                ([float("nan"), 0.1, 0.9], 0, 0, None)],
                               "p array<double>, bu long, be long, s double")
    got = df.select(first_argmax("p").alias("a"), trade_side("p").alias("t"),
                    recommendation("bu", "be", "s").alias("r")).collect()
    assert [tuple(r) for r in got] == [(0, "none", "hold"), (2, "none", "sell"), (0, "long", "hold")]


def test_scaling(spark):
    seqs = spark.createDataFrame([([[1.0, 1.0, 1.0, 5.0], [2.0, 1.0, 1.0, 5.0], [3.0, 1.0, 1.0, 5.0]],)],
                                 "seq array<array<double>>")
    stats = sequences.collect_stats(sequences.scaling_stats(seqs))
    assert stats[0][1] == pytest.approx(2.0) and stats[1][2] == 1.0
    scaled = sequences.scale_sequences(seqs, stats).first()["seq"]
    assert [s[0] for s in scaled] == [pytest.approx(-1.224745, abs=1e-6), 0.0, pytest.approx(1.224745, abs=1e-6)]


def test_confusion_and_report(spark):
    rows = spark.createDataFrame([("m", 0, 0), ("m", 0, 2), ("m", 2, 2), ("m", 2, 2)],
                                 "model string, actual int, predicted int")
    cm = {(r["actual"], r["predicted"]): r["count"] for r in metrics.confusion_counts(rows, "model").collect()}
    assert cm == {(0, 0): 1, (0, 2): 1, (2, 0): 0, (2, 2): 2}
    rep = {r["row"]: r for r in metrics.classification_report(rows, "model").collect()}
    assert rep["0"]["precision"] == 1.0 and rep["0"]["recall"] == 0.5
    assert rep["2"]["precision"] == pytest.approx(2 / 3) and rep["accuracy"]["f1"] == 0.75


def test_binary_cross_entropy(spark):
    rows = spark.createDataFrame([(0.9, 1), (0.2, 0), (0.6, 0)], "p_up double, actual int")
    r = metrics.binary_cross_entropy(rows, None).first()
    want = -(math.log(0.9) + math.log(0.8) + math.log(0.4)) / 3
    assert r["n"] == 3 and r["loss"] == pytest.approx(want) and r["accuracy"] == pytest.approx(2 / 3)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offsets=st.lists(st.integers(min_value=0, max_value=5_000_000), min_size=1, max_size=60),
       parts=st.integers(min_value=1, max_value=6))
def test_temporal_split_is_exact_with_ties(spark, offsets, parts):
    # Offsets in microseconds within a few seconds, so many rows share a second or an instant.
    start = dt.datetime(2025, 1, 6, 12)
    rows = [(i, start + dt.timedelta(microseconds=o)) for i, o in enumerate(offsets)]
    df = spark.createDataFrame(rows, "news_id long, news_ts timestamp").repartition(parts)
    got = sides(splits.temporal_split(df, "news_ts", "news_id", 0.2))
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    n_train = math.floor(len(rows) * 0.8)
    assert got == {r[0]: ("train" if k < n_train else "test") for k, r in enumerate(order)}
