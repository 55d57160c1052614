"""As-of join: match each event to the bar of the same series nearest to it in a direction.

Spark has no public as-of join, and a plain range join is a nested loop. This operator turns
it into an equi-join:

1. Each right row (a bar) gets its *validity interval* from the neighbouring bars of its
   series (``lag``/``lead`` over the series, a window whose size is one series of bars).
   For a backward match a bar is valid from its own time until the next bar's time, for a
   forward match from just after the previous bar up to its own time, and so on. The
   intervals of one series never overlap, so every event matches at most one bar.
2. Each interval is cut into fixed time buckets, giving one row per (series key, bucket)
   that the interval touches. The open interval at either end of a series stops at the
   bucket of that series' first or last bar.
3. Each event computes its bucket, clipped to its own series' first and last bucket (a
   one-row-per-series table), and is joined on (series key, bucket), keeping the candidate
   whose interval contains the event's time.

The join key spreads a hot series over all its buckets, so one busy instrument does not land
in a single task, and each event meets only the few intervals that touch its bucket.
Join strategy is left to Spark: the bar side is broadcast only when its measured size is
below the broadcast threshold, otherwise both sides are shuffled on the key; adaptive
execution splits a skewed bucket. Results do not depend on the bucket width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = ("backward", "forward", "forward_strict", "nearest")
# A gap between bars gives a row for every bucket it touches, and an event meets all bars of its bucket.
DEFAULT_BUCKET_SECONDS = 8 * 3600
# The per-series bounds table (one row per series) is broadcast up to this many series.
BROADCAST_SERIES = 200_000


def _as_list(by: str | list[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def _bounds(direction: str, t: Column, r: Column, prev: Column, nxt: Column):
    """Condition on the event time ``t`` (micros) and the interval ends used for bucketing."""
    if direction == "backward":
        cond = (t >= r) & (nxt.isNull() | (t < nxt))
        lo, hi = r, nxt
    elif direction == "forward":
        cond = (prev.isNull() | (t > prev)) & (t <= r)
        lo, hi = prev, r
    elif direction == "forward_strict":
        cond = (prev.isNull() | (t >= prev)) & (t < r)
        lo, hi = prev, r
    elif direction == "nearest":
        # The bar is strictly nearer than the previous one and at least as near as the next;
        # on a tie the earlier bar wins. Compared on doubled times to stay in integers.
        cond = (prev.isNull() | (t * 2 > prev + r)) & (nxt.isNull() | (t * 2 <= r + nxt))
        lo = F.floor((prev + r) / 2).cast("long")
        hi = F.floor((r + nxt) / 2).cast("long")
    else:
        raise ValueError(f"direction must be one of {DIRECTIONS}")
    return cond, lo, hi


def asof_join(left: DataFrame, right: DataFrame, *, left_on: str, right_on: str,
              by: str | list[str] | None = None, direction: str = "backward", how: str = "left",
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS, right_prefix: str = "",
              series_bound: int | None = None) -> DataFrame:
    """Join every ``left`` row to at most one ``right`` row of the same ``by`` key.

    ``direction``: 'backward' (greatest ``right_on <= left_on``), 'forward' (least ``>=``),
    'forward_strict' (least ``>``) or 'nearest' (least distance, the earlier on a tie).
    ``right`` must be unique on (``by``, ``right_on``). ``how`` is 'left' (unmatched rows keep
    null right columns) or 'inner'. Right columns other than the keys are added, renamed with
    ``right_prefix`` if given, and must not clash with left columns.
    """
    keys = _as_list(by)
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}")
    width = int(bucket_seconds) * 1_000_000
    payload = [c for c in right.columns if c not in keys]
    renamed = {c: f"{right_prefix}{c}" for c in payload}
    clash = set(renamed.values()) & set(left.columns)
    if clash:
        raise ValueError(f"right columns clash with left columns: {sorted(clash)}")

    # With no series key every row belongs to one series, named by a constant key.
    key_exprs = [F.col(k) for k in keys] or [F.lit(0)]
    key_cols = [f"_k{i}" for i in range(len(key_exprs))]
    series = Window.partitionBy(*key_cols).orderBy("_r")
    bars = (right.where(F.col(right_on).isNotNull())
            .select(*[e.alias(kc) for e, kc in zip(key_exprs, key_cols)],
                    *[F.col(c).alias(renamed[c]) for c in payload],
                    F.unix_micros(F.col(right_on)).alias("_r"))
            .withColumn("_prev", F.lag("_r").over(series))
            .withColumn("_next", F.lead("_r").over(series)))

    # Each interval covers the buckets from its lower to its upper end; the open end of a
    # series' first or last bar stops at that bar's own bucket.
    own = F.floor(F.col("_r") / F.lit(width)).cast("long")
    _, lo, hi = _bounds(direction, F.lit(0), F.col("_r"), F.col("_prev"), F.col("_next"))
    first_b = F.coalesce(F.floor(lo / F.lit(width)).cast("long"), own)
    last_b = F.coalesce(F.floor(hi / F.lit(width)).cast("long"), own)
    expanded = bars.withColumn("_bx", F.explode(F.sequence(F.least(first_b, last_b), last_b)))

    # Each series' first and last bucket: one row per series. An event outside that range is
    # moved to its nearest end, where the series' open-ended first or last interval lies.
    edges = bars.groupBy(*key_cols).agg(F.min(own).alias("_lo_b"), F.max(own).alias("_hi_b"))
    if series_bound is None:
        series_bound = edges.limit(BROADCAST_SERIES + 1).count() if keys else 1
    if series_bound <= BROADCAST_SERIES:
        edges = F.broadcast(edges)
    l_us = F.unix_micros(F.col(left_on))
    events = (left.select("*", *[e.alias(f"_e{i}") for i, e in enumerate(key_exprs)], l_us.alias("_t"))
              .join(edges, [F.col(f"_e{i}") == F.col(kc) for i, kc in enumerate(key_cols)], "left")
              .drop(*key_cols))
    clipped = F.least(F.greatest(F.floor(F.col("_t") / F.lit(width)).cast("long"), F.col("_lo_b")), F.col("_hi_b"))
    events = events.withColumn("_bl", clipped)

    cond, _, _ = _bounds(direction, F.col("_t"), F.col("_r"), F.col("_prev"), F.col("_next"))
    on = [F.col(f"_e{i}") == F.col(kc) for i, kc in enumerate(key_cols)] + [F.col("_bl") == F.col("_bx")]
    joined = events.join(expanded, on=_and_all(on + [cond]), how=how)
    return joined.select(*left.columns, *[renamed[c] for c in payload])


def _and_all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
