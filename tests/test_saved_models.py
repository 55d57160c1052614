"""Scoring jobs use the models that training jobs saved, and give the same answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from newsimpact.plans import matching, models, scoring, signals
from newsimpact.plans.common import hourly_bars
from newsimpact.plans.news import latest_news_topk
from newsimpact.sources import registry


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    """Held-out rows of both models as their training jobs score them."""
    return ({r.news_id: r for r in models.text_classifier(spark, small_dir).collect()},
            {r.news_id: r for r in models.multimodal_classifier(spark, small_dir).collect()})


@pytest.fixture
def no_fit(monkeypatch):
    def fit(*_):
        raise AssertionError("a scoring job fits a model")
    monkeypatch.setattr(Pipeline, "fit", fit)


def test_text_scores(spark, small_dir, trained, no_fit):
    scores = {r.news_id: r for r in scoring.batch_score(spark, small_dir).collect()}
    assert len(scores) > len(trained[0]) > 20
    for key, row in trained[0].items():
        assert scores[key].probabilities == pytest.approx(row.probabilities, abs=1e-9)
        assert scores[key].pred_label == row.probabilities.index(max(row.probabilities))


def test_multimodal_scores(spark, small_dir, trained, no_fit):
    scores = {r.news_id: r for r in scoring.multimodal_score(spark, small_dir).collect()}
    assert len(scores) > len(trained[1]) > 20
    assert all(scores[key].p_up == pytest.approx(row.p_up, abs=1e-9) for key, row in trained[1].items())
    # Every headline with 24 bars up to it has a score, whatever happened next.
    bars = [(r.symbol, r.bar_ts) for r in hourly_bars(spark, small_dir).select("symbol", "bar_ts").collect()]
    news = matching.headline_news(spark, small_dir).collect()
    assert set(scores) == {r.news_id for r in news if sum(s == r.symbol and t <= r.news_ts for s, t in bars) >= 24}


def test_trades_on_predictions(spark, small_dir, trained, no_fit):
    rows = {r.news_id: r for r in scoring.news_backtest(spark, small_dir).collect()}
    assert set(rows) == set(trained[0])
    closes = {}
    for r in sorted(hourly_bars(spark, small_dir).select("symbol", "bar_ts", "close").collect()):
        closes.setdefault(r.symbol, []).append((r.bar_ts, r.close))
    for r in rows.values():
        entry, leave = (next((c for t, c in closes[r.symbol] if t >= r.t0 + dt.timedelta(hours=h)), None) for h in (0, 24))
        assert (r.price_t0, r.price_exit) == (entry, leave)
        assert r.side == ("long" if r.p_up > 0.6 else "short" if r.p_down > 0.6 else "none")
        if r.side == "none" or None in (entry, leave):
            assert r.ret is None
        else:
            assert r.ret == pytest.approx((leave - entry) / entry * (1 if r.side == "long" else -1))


def test_forecast_counts_every_article(spark, small_dir, trained, no_fit):
    report = {r.symbol: r for r in scoring.forecast_report(spark, small_dir).collect()}
    news, scores = latest_news_topk(spark, small_dir), scoring.batch_score(spark, small_dir)
    labels = news.join(scores, "news_id").groupBy("symbol").agg(F.sort_array(F.collect_list("pred_label")).alias("labels"))
    assert {r.symbol: r.labels for r in labels.collect()} == {
        k: [0] * r.bearish + [1] * r.neutral + [2] * r.bullish for k, r in report.items()}
    for r in report.values():
        assert r.action == ("buy" if r.bullish > r.bearish and r.avg_sentiment > 0.1 else
                            "sell" if r.bearish > r.bullish and r.avg_sentiment < -0.1 else "hold")


def test_current_model(spark):
    assert registry.current(spark, "test", "a") is None
    for folder in ("first", "second"):
        registry.publish(spark, "test", "a/", folder)
    registry.publish(spark, "test", "b", "other")
    assert registry.current(spark, "test", "a") == "second" and registry.current(spark, "test", "c") is None


def test_only_settled_rows_are_known(spark):
    times = [dt.datetime(2025, 1, 31, 22), dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 1, 31, 23, 0, 1), dt.datetime(2025, 2, 3)]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(times)], "news_id long, b1_ts timestamp")
    assert [r.news_id for r in models.known_by(rows, dt.date(2025, 2, 1)).collect()] == [0, 1]


def test_walk_forward(spark, small_dir):
    got = models.walk_forward(spark, small_dir).collect()
    rows = models.labelled_texts(spark, small_dir).collect()
    months = sorted({r.news_ts.date().replace(day=1) for r in rows})
    assert [r.month for r in got] == months[1:]
    for r in got:
        start = dt.datetime.combine(r.month, dt.time())
        labels = [x.label for x in rows if x.news_ts.date().replace(day=1) == r.month]
        assert r.n_train == sum(x.b1_ts + dt.timedelta(hours=1) <= start for x in rows)
        assert r.n_test == len(labels) and 0 <= r.accuracy <= 1
        assert r.baseline == pytest.approx(max(map(labels.count, labels)) / len(labels))


def test_best_step(spark, small_dir):
    rows = models.best_model_select(spark, small_dir, step_iterations=2).collect()
    losses = [r.val_loss for r in rows]
    chosen = [r.step for r in rows if r.chosen]
    assert chosen == [losses.index(min(losses)) + 1] and [r.step for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) >= chosen[0] + 3 and min(losses[-3:]) >= min(losses[:-3]) and rows[-1].stopped


def test_steps_share_counted_words(spark, small_dir, monkeypatch):
    calls, transform = [], CountVectorizerModel._transform
    monkeypatch.setattr(CountVectorizerModel, "_transform", lambda model, rows: calls.append(1) or transform(model, rows))
    assert models.best_model_select(spark, small_dir, step_iterations=5).count() > 1
    assert len(calls) == 1


def test_evaluation_adds_up(spark, small_dir, trained):
    report = {r.row: r for r in models.train_and_evaluate(spark, small_dir).collect()}
    rows = trained[1].values()
    assert report["accuracy"].f1 == pytest.approx(sum(r.label == r.pred for r in rows) / len(rows))
    for label in (0, 1):
        told = [r for r in rows if r.pred == label]
        assert report[str(label)].support == sum(r.label == label for r in rows)
        assert report[str(label)].precision == pytest.approx(sum(r.label == label for r in told) / len(told) if told else 0)
