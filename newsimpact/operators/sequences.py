"""Fixed-length bar histories per event and per-feature scaling statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["open", "high", "low", "close"]
# Bars of so long a time are listed together.
SPAN = dt.timedelta(days=7)


def with_histories(rows: DataFrame, bars: DataFrame, length: int = 24, by: str = "symbol", at: str = "b0_ts",
                   order: str = "bar_ts") -> DataFrame:
    """``rows`` whose bar ``at`` has ``length`` bars up to it (row order, gaps ignored), with these as ``seq``.

    ``seq`` lists the bars oldest first, each as [open, high, low, close]. Bars move in lists of one
    ``SPAN`` with the ``length`` - 1 bars before it, from which each row cuts its own: a history a bar
    would move every bar ``length`` times.
    """
    def span(time: str) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(SPAN.total_seconds() * 1e6))

    ahead = Window.partitionBy(by).orderBy(order).rowsBetween(0, length - 1)
    lists = (bars.select(by, order, *FEATURES, F.array_distinct(F.collect_list(span(order)).over(ahead)).alias("_spans"))
             .select(by, F.explode("_spans").alias("_span"), F.struct(order, *FEATURES).alias("_bar"))
             .groupBy(by, "_span").agg(F.sort_array(F.collect_list("_bar")).alias("_bars")))
    last = F.array_position(F.col(f"_bars.{order}"), F.col(at)).cast("int")
    found = rows.withColumn("_span", span(at)).join(lists, [by, "_span"]).withColumn("_last", last).where(F.col("_last") >= length)
    own = F.slice("_bars", F.col("_last") - (length - 1), length)
    return found.select(*rows.columns, F.transform(own, lambda bar: F.array(*[bar[name] for name in FEATURES])).alias("seq"))


def scaling_stats(sequences: DataFrame, seq: str = "seq") -> DataFrame:
    """(feature, mean, std) over all sequences and steps; population deviation, 0 becomes 1.

    A bar counts once per sequence it appears in.
    """
    steps = sequences.select(F.explode(seq).alias("_step"))
    aggs = []
    for i, name in enumerate(FEATURES):
        v = F.element_at("_step", i + 1)
        aggs += [F.avg(v).alias(f"{name}_mean"), F.stddev_pop(v).alias(f"{name}_std")]
    wide = steps.agg(*aggs)
    rows = [F.struct(F.lit(n).alias("feature"), F.col(f"{n}_mean").alias("mean"),
                     F.when(F.col(f"{n}_std") == 0, F.lit(1.0)).otherwise(F.col(f"{n}_std")).alias("std"))
            for n in FEATURES]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def scale_sequences(sequences: DataFrame, stats: list[tuple[str, float, float]], seq: str = "seq") -> DataFrame:
    """Apply (x - mean) / std per feature to every step; ``stats`` in feature order."""
    means = [m for _, m, _ in stats]
    stds = [s for _, _, s in stats]

    def scale_step(step):
        return F.array(*[(F.element_at(step, i + 1) - F.lit(means[i])) / F.lit(stds[i]) for i in range(len(FEATURES))])

    return sequences.withColumn(seq, F.transform(seq, scale_step))


def collect_stats(stats: DataFrame) -> list[tuple[str, float, float]]:
    """The four feature statistics as Python numbers, in feature order (four rows).

    Without any sequence, scaling with them changes nothing.
    """
    found = {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}
    return [(f, *((0.0, 1.0) if found[f][0] is None else map(float, found[f]))) for f in FEATURES]
