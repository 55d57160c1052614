"""Price moves around events, built on the as-of join.

``bracket_return``: from the close of the last bar at or before the event to the close of the
bar after that one (the first bar strictly after the event). One backward join carries the
following bar along, so the event side is shuffled once.

``horizon_return``: from the first close at or after the event to the first close at or after
the event plus a horizon, measured from the event time, not from the entry bar. Across a gap
entry and exit can be the same bar, giving a return of 0.

Both drop events lacking a bar and events whose base close is 0 (``try_divide`` keeps ANSI
mode from failing on it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsimpact.operators.asof import DEFAULT_BUCKET_SECONDS, asof_join


def bracket_return(events: DataFrame, bars: DataFrame, *, on: str = "news_ts", by: str = "symbol",
                   bar_ts: str = "bar_ts", bucket_seconds: int = DEFAULT_BUCKET_SECONDS, series_bound: int | None = None) -> DataFrame:
    """Adds b0_ts, open, high, low, close (of b0), b1_ts, b1_close and ret; inner semantics."""
    series = Window.partitionBy(by).orderBy("b0_ts")
    right = (bars.select(by, F.col(bar_ts).alias("b0_ts"), "open", "high", "low", "close")
             .withColumn("b1_ts", F.lead("b0_ts").over(series))
             .withColumn("b1_close", F.lead("close").over(series)))
    matched = asof_join(events, right, left_on=on, right_on="b0_ts", by=by, direction="backward",
                        how="inner", bucket_seconds=bucket_seconds, series_bound=series_bound)
    return (matched.where(F.col("b1_ts").isNotNull() & (F.col("close") != 0))
            .withColumn("ret", F.try_divide(F.col("b1_close") - F.col("close"), F.col("close"))))


def bracket_match_flags(events: DataFrame, bars: DataFrame, *, on: str = "news_ts", by: str = "symbol",
                        bar_ts: str = "bar_ts", bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                        series_bound: int | None = None) -> DataFrame:
    """Every event with ``ret`` when both bars exist and the base is not 0, else null ret."""
    series = Window.partitionBy(by).orderBy("b0_ts")
    right = (bars.select(by, F.col(bar_ts).alias("b0_ts"), F.col("close").alias("b0_close"))
             .withColumn("b1_close", F.lead("b0_close").over(series)))
    matched = asof_join(events, right, left_on=on, right_on="b0_ts", by=by, direction="backward",
                        how="left", bucket_seconds=bucket_seconds, series_bound=series_bound)
    ok = F.col("b1_close").isNotNull() & F.col("b0_close").isNotNull() & (F.col("b0_close") != 0)
    return matched.withColumn(
        "ret", F.when(ok, F.try_divide(F.col("b1_close") - F.col("b0_close"), F.col("b0_close"))))


def bar_path_returns(events: DataFrame, bars: DataFrame, *, steps: int, on: str = "news_ts",
                     by: str = "symbol", bar_ts: str = "bar_ts", bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     series_bound: int | None = None) -> DataFrame:
    """Adds b0_ts, b0_close and ``path``: for k = 1..steps, the return from the close of the last
    bar at or before each event to the close k bars later (null where the series ends first).

    All k later closes come from one window pass over each series, so the bars are sorted
    once whatever ``steps`` is. Events without an earlier bar or with a zero base close drop.
    """
    series = Window.partitionBy(by).orderBy("b0_ts")
    right = bars.select(by, F.col(bar_ts).alias("b0_ts"), F.col("close").alias("b0_close"))
    right = right.withColumn("_later", F.array(*[F.lead("b0_close", k).over(series) for k in range(1, steps + 1)]))
    matched = asof_join(events, right, left_on=on, right_on="b0_ts", by=by, direction="backward",
                        how="inner", bucket_seconds=bucket_seconds, series_bound=series_bound)
    base = F.col("b0_close")
    return (matched.where(base != 0)
            .withColumn("path", F.transform("_later", lambda c: F.try_divide(c - base, base)))
            .drop("_later"))


def horizon_return(events: DataFrame, bars: DataFrame, *, on: str = "news_ts", by: str = "symbol",
                   hours: float = 1.0, bar_ts: str = "bar_ts", price: str = "close",
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS, series_bound: int | None = None, how: str = "inner") -> DataFrame:
    """Adds entry_ts, p0, exit_ts, p1 and ret; events lacking a bar or with p0 = 0 drop.

    With ``how="left"`` they stay, with a null return.
    """
    entry = bars.select(by, F.col(bar_ts).alias("entry_ts"), F.col(price).alias("p0"))
    exit_ = bars.select(by, F.col(bar_ts).alias("exit_ts"), F.col(price).alias("p1"))
    horizon = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))
    probe = events.withColumn("_exit_probe", F.col(on) + horizon)
    with_entry = asof_join(probe, entry, left_on=on, right_on="entry_ts", by=by, direction="forward",
                           how=how, bucket_seconds=bucket_seconds, series_bound=series_bound)
    with_exit = asof_join(with_entry, exit_, left_on="_exit_probe", right_on="exit_ts", by=by,
                          direction="forward", how=how, bucket_seconds=bucket_seconds, series_bound=series_bound)
    return (with_exit.where(F.col("p0") != 0 if how == "inner" else F.lit(True))
            .withColumn("ret", F.try_divide(F.col("p1") - F.col("p0"), F.col("p0")))
            .drop("_exit_probe"))
