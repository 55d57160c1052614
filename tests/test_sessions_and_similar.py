"""Expected bar times and word similarity against step-by-step versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from newsimpact.operators.sessions import expected_positions
from newsimpact.operators.similar import most_similar
from plan_metrics import fixed_plans, shuffled

START = dt.datetime(2025, 1, 6)


def minutes(n):
    return START + dt.timedelta(minutes=n)


def test_positions_in_overlapping_sessions(spark):
    draw = random.Random(1)
    sessions = [("A", minutes(s), minutes(s + draw.randint(1, 2000))) for s in draw.choices(range(0, 14 * 1440, 5), k=12)]
    sessions += [sessions[0], ("A", sessions[1][2], sessions[1][2] + dt.timedelta(seconds=1)), ("C", START, minutes(60))]
    steps = {"7m": 7, "1h": 60, "7h": 420, "48h": 2880, "1d": 1440}
    bars = [("A", kind, minutes(m)) for kind in [*steps, "1w", "0m"] for m in range(0, 15 * 1440, 7 if kind == "7m" else 30)]
    got = expected_positions(spark.createDataFrame(bars + [("B", "1h", START)], "symbol string, interval string, bar_ts timestamp"),
                             spark.createDataFrame(sessions, "symbol string, opens_at timestamp, closes_at timestamp"))
    found = {(r.interval, r.bar_ts): r.position for r in got.collect()}
    own, want = [s for s in sessions if s[0] == "A"], {}
    for kind, step in steps.items():
        times = [minutes(day * 1440 + m) for day in range(17) for m in range(0, 1440, step)]
        if kind == "1d":
            times = [t for t in times if any(a < t + dt.timedelta(days=1) and b > t for _, a, b in own)]
        else:
            times = [t for t in times if any(a <= t < b for _, a, b in own)]
        want |= {(kind, t): k for k, t in enumerate(times) if ("A", kind, t) in bars}
    assert found == want


@pytest.mark.parametrize("per_key", [3, 10_000])
def test_most_similar(spark, per_key):
    # Made-up headlines; one word stands in all of them, and a third are copies.
    draw = random.Random(2)
    title = lambda: sorted({"the", *draw.choices("abcdefgh", k=draw.randint(0, 5))})
    past = [(k % 2, k, title() if k % 3 else ["a", "the"], draw.randrange(5)) for k in range(150)]
    asked = [(k % 3, k, title()) for k in range(30)] + [(0, 30, []), (0, 31, None), (1, 32, ["z"])]
    got = most_similar(spark.createDataFrame(asked, "g int, id int, words array<string>"),
                       spark.createDataFrame(past, "g int, past int, words array<string>, at int"),
                       "g", "id", "past", "words", [F.desc("at"), F.asc("past")], per_key=per_key)
    want = []
    for g, key, words in asked:
        close = [(-len({*words} & {*w}) / len({*words} | {*w}), -at, p) for h, p, w, at in past if h == g and words and {*words} & {*w}]
        want += [(key, rank, p, -s) for rank, (s, _, p) in enumerate(sorted(close)[:5], 1)]
    assert sorted((r.id, r["rank"], r.past, r.similarity) for r in got.collect()) == sorted(want)


def test_pairs_with_a_common_word_are_not_shuffled(spark):
    asked = spark.range(200).selectExpr("1 AS g", "id", "array('the', concat('a', id)) AS words")
    past = spark.range(3000).selectExpr("1 AS g", "id AS past", "array('the', concat('a', id)) AS words")
    with fixed_plans(spark):
        found = most_similar(asked, past, "g", "id", "past", "words", [F.asc("past")])
        plan = found._jdf.queryExecution().executedPlan()
        count = len(found.collect())
    assert count == 200 * 5
    assert 0 < shuffled(plan, "shuffleRecordsWritten") < 5 * (200 + 3000) + 2 * count
