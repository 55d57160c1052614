"""Trading sessions: which bars a series should have, counted without listing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsimpact.operators.asof import asof_join

DAY = 86_400_000_000
UNIT = {"m": 60_000_000, "h": 3_600_000_000}


def step_micros(interval: str) -> Column:
    """Microseconds of an interval of whole minutes or hours, or of one day; null for others."""
    number, unit = (F.regexp_extract(interval, r"^0*([1-9][0-9]*)([mh])$", k) for k in (1, 2))
    return F.when(F.col(interval) == "1d", DAY).otherwise(
        number.try_cast("long") * F.when(unit == "m", UNIT["m"]).when(unit == "h", UNIT["h"]))


def merged_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions of each series (``start`` and ``end``, end exclusive) without overlaps or repeats."""
    before = Window.partitionBy("series").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("series").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("long")
    return sessions.withColumn("apart", apart).withColumn("part", F.sum("apart").over(so_far)) \
        .groupBy("series", "part").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("part")


def times_before(time: Column, step: Column) -> Column:
    """How many multiples of ``step`` from midnight lie before ``time``, over all days since the epoch."""
    days, rest = F.floor(time / F.lit(DAY)), F.pmod(time, F.lit(DAY))
    return days * F.ceil(F.lit(DAY) / step) + F.ceil(rest / step)


def expected_positions(bars: DataFrame, trading: DataFrame) -> DataFrame:
    """The ``bars`` at expected times, with their ``position`` among all expected times of their series.

    ``trading`` has symbol, opens_at and closes_at. Times of a session are counted by arithmetic, so
    the work depends on the number of sessions and bars alone.
    """
    kinds = bars.select("symbol", "interval").distinct().withColumn("step", step_micros("interval")).where("step IS NOT NULL")
    series = F.to_json(F.struct("symbol", "interval")).alias("series")
    opens, closes = F.unix_micros("opens_at"), F.unix_micros("closes_at")
    # A day with any trading has one daily bar, at midnight.
    daily = F.col("interval") == "1d"
    open_ = merged_sessions(trading.join(kinds, "symbol").select(
        series, F.when(daily, F.floor(opens / F.lit(DAY)) * DAY).otherwise(opens).alias("start"),
        F.when(daily, F.ceil(closes / F.lit(DAY)) * DAY).otherwise(closes).alias("end")))
    counted = open_.join(kinds.select(series, "step"), "series") \
        .withColumn("first", times_before(F.col("start"), F.col("step"))) \
        .withColumn("n", times_before(F.col("end"), F.col("step")) - F.col("first"))
    before = Window.partitionBy("series").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))) \
        .select("series", F.timestamp_micros("start").alias("start_ts"), "end", "step", "first", "before")
    placed = asof_join(bars.withColumn("series", series), counted, left_on="bar_ts", right_on="start_ts", by="series", how="inner")
    time = F.unix_micros("bar_ts")
    return placed.where((time < F.col("end")) & (F.pmod(F.pmod(time, F.lit(DAY)), F.col("step")) == 0)).select(
        "symbol", "interval", "bar_ts", (F.col("before") + times_before(time, F.col("step")) - F.col("first")).alias("position"))
