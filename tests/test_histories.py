"""Price histories of headlines, from tables made for the test."""

from __future__ import annotations

import datetime as dt
import random

from newsimpact.plans.training import sequence_rows
from plan_metrics import fixed_plans, shuffled


def test_histories_move_each_bar_about_once(spark, tmp_path):
    draw, start, length = random.Random(3), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), 24
    # B trades seldom, so that its histories reach over weeks without bars; C has too few bars.
    hours = {"A": range(1500), "B": sorted(draw.sample(range(20_000), 60)), "C": range(length - 1)}
    bars = [(s, start + dt.timedelta(hours=h), float(n)) for s, own in hours.items() for n, h in enumerate(own, 1)]
    prices = [(s, "1h", t.isoformat(" "), *[str(p + k) for k in (1, 3, 0, 2)], "5") for s, t, p in bars]
    spark.createDataFrame(prices, ["ticker", "interval", "Datetime", "Open", "High", "Low", "Close", "Volume"]) \
        .write.parquet(f"{tmp_path}/price_rows.parquet")
    spark.createDataFrame([(s, s) for s in hours], ["symbol", "ticker"]).write.parquet(f"{tmp_path}/instruments.parquet")
    events = [(k, s, t) for k, (s, t, _) in enumerate(bars)]
    with fixed_plans(spark):
        found = sequence_rows(spark, str(tmp_path), spark.createDataFrame(events, "news_id long, symbol string, b0_ts timestamp"), length)
        plan = found._jdf.queryExecution().executedPlan()
        got = {r.news_id: r.seq for r in found.collect()}
    assert got == {k: [[n + 1, n + 3, n, n + 2] for n in range(int(p) - length + 1, int(p) + 1)]
                   for k, (_, _, p) in enumerate(bars) if p >= length}
    # A list of 24 bars takes over 1,000 bytes.
    assert shuffled(plan, "dataSize") < 700 * len(bars)
