"""Technical indicators over bar series: return, SMA, EMA, RSI, ATR and back-fill.

Series are ordered by bar time within each ``by`` key and rows are numbered from 1; frames
count rows, not time, so gaps are ignored. One series sits in one task for the window
functions, which is safe because bars are unique per (series, bar time): a series holds at
most (time span / bar interval) rows whatever the size of the news tables.

EMA, RSI and ATR are the linear recursion ``y[i] = (1 - a) * y[i-1] + a * x[i]``, which is not
a window aggregate. It is evaluated exactly, in the JVM and in O(1) per row, from its closed
form ``y[r] = c^(r-s+1) * seed + a * sum_{m<=r} c^(r-m) * x[m]`` with ``c = 1 - a``:

* rows are cut into blocks of ``B`` rows, with ``B`` chosen so that ``c^B < 1e-20``;
* inside a block, a running sum of ``x[m] * c^-j`` (``j`` the position in the block) gives the
  block's own part, rescaled by ``c^j``;
* the previous block's total, weighted to the block end, comes from a range frame over the
  block number. Blocks further back weigh less than ``c^B`` relative to it and vanish below
  double precision.

Exponents stay within ``c^-B = 1e20``, so nothing overflows and the result agrees with the
step-by-step recursion to rounding error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Indicator parameters.
SMA_WINDOW = 10
EMA_SPAN = 12
RSI_WINDOW = 14
ATR_WINDOW = 14


def _keys(by: str | list[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def block_size(alpha: float) -> int:
    """Rows per block so that the weight of anything two blocks back is below 1e-20."""
    c = 1.0 - alpha
    return max(1, math.ceil(math.log(1e-20) / math.log(c)))


def number_rows(bars: DataFrame, by: str | list[str], order: str = "bar_ts", name: str = "_rn") -> DataFrame:
    w = Window.partitionBy(*_keys(by)).orderBy(order)
    return bars.withColumn(name, F.row_number().over(w))


def smooth(df: DataFrame, specs: list[tuple[str, float, str, int, Column]], by: str | list[str],
           rn: str = "_rn") -> DataFrame:
    """Exponential smoothing of several columns at once.

    Each spec is ``(input column, alpha, output column, seed row s, seed value)``: the output
    is null before row ``s``, equals the seed on row ``s`` and follows
    ``y[i] = (1 - alpha) * y[i-1] + alpha * x[i]`` after it. Input values before row ``s``
    are ignored.
    """
    keys = _keys(by)
    B = max(block_size(alpha) for _, alpha, _, _, _ in specs)
    r = F.col(rn)
    df = df.withColumn("_blk", F.floor((r - 1) / B).cast("long")) \
           .withColumn("_j", (r - F.col("_blk") * B).cast("int"))
    whole = Window.partitionBy(*keys)
    in_block = Window.partitionBy(*keys, "_blk").orderBy(rn).rowsBetween(Window.unboundedPreceding, 0)
    prev_block = Window.partitionBy(*keys).orderBy("_blk").rangeBetween(-1, -1)
    j = F.col("_j").cast("double")
    for src, alpha, out, s, seed in specs:
        c = 1.0 - alpha
        # The seed row carries the seed itself: with a virtual y[s-1] = seed, row s gives seed.
        x = F.when(r == s, seed).when(r > s, F.col(src)).otherwise(F.lit(0.0))
        seed_all = F.max(F.when(r == s, seed)).over(whole)
        running = F.sum(x * F.pow(F.lit(c), -j)).over(in_block)
        prev_total = F.coalesce(F.sum(alpha * x * F.pow(F.lit(c), F.lit(float(B)) - j)).over(prev_block), F.lit(0.0))
        cj = F.pow(F.lit(c), j)
        y = F.pow(F.lit(c), (r - s + 1).cast("double")) * seed_all + cj * prev_total + alpha * cj * running
        df = df.withColumn(out, F.when(r >= s, y))
    return df.drop("_blk", "_j")


def add_indicators(bars: DataFrame, by: str | list[str] = "symbol", order: str = "bar_ts") -> DataFrame:
    """Adds ret, sma10, ema12, rsi14 and atr14, then back-fills any null, else 0."""
    keys = _keys(by)
    w = Window.partitionBy(*keys).orderBy(order)
    whole = Window.partitionBy(*keys)
    df = number_rows(bars, keys, order)
    r = F.col("_rn")
    prev_close = F.lag("close").over(w)
    df = (df.withColumn("_pc", prev_close)
          .withColumn("ret", F.when(r == 1, F.lit(0.0))
                      .otherwise(F.coalesce(F.try_divide(F.col("close"), F.col("_pc")) - 1, F.lit(0.0))))
          .withColumn("sma10", F.avg("close").over(w.rowsBetween(1 - SMA_WINDOW, 0)))
          .withColumn("_chg", F.when(r == 1, F.lit(0.0)).otherwise(F.col("close") - F.col("_pc")))
          .withColumn("_gain", F.greatest(F.col("_chg"), F.lit(0.0)))
          .withColumn("_loss", F.greatest(-F.col("_chg"), F.lit(0.0)))
          .withColumn("_tr", F.when(r == 1, F.col("high") - F.col("low"))
                      .otherwise(F.greatest(F.col("high") - F.col("low"),
                                            F.abs(F.col("high") - F.col("_pc")),
                                            F.abs(F.col("low") - F.col("_pc")))))
          .withColumn("_tr_mean", F.avg("_tr").over(w.rowsBetween(1 - ATR_WINDOW, 0))))
    a_ema, a_wilder = 2.0 / (EMA_SPAN + 1), 1.0 / RSI_WINDOW
    df = smooth(df, [
        ("close", a_ema, "_ema", 1, F.col("close")),
        ("_gain", a_wilder, "_g", 1, F.col("_gain")),
        ("_loss", a_wilder, "_l", 1, F.col("_loss")),
        ("_tr", 1.0 / ATR_WINDOW, "_atr", ATR_WINDOW, F.col("_tr_mean")),
    ], keys)
    n = F.count(F.lit(1)).over(whole)
    ema_at_span = F.max(F.when(r == EMA_SPAN, F.col("_ema"))).over(whole)
    rsi = F.when(F.col("_l") == 0, F.lit(100.0)).otherwise(100.0 - 100.0 / (1.0 + F.col("_g") / F.col("_l")))
    # A flat bar shrinks both means alike and leaves their ratio, so it keeps the last value; in a
    # long flat stretch both means would become 0.
    df = df.withColumn("_rsi", F.last(F.when((r == 1) | (F.col("_chg") != 0), rsi), ignorenulls=True).over(w))
    df = (df.withColumn("ema12", F.when(n < EMA_SPAN, F.lit(0.0))
                        .when(r < EMA_SPAN, ema_at_span).otherwise(F.col("_ema")))
          .withColumn("rsi14", F.when(r < RSI_WINDOW, F.lit(0.0)).otherwise(F.col("_rsi")))
          .withColumn("atr14", F.when(r < ATR_WINDOW, F.lit(0.0)).otherwise(F.col("_atr"))))
    out_cols = bars.columns + ["ret", "sma10", "ema12", "rsi14", "atr14"]
    filled = backfill(df, ["ret", "sma10", "ema12", "rsi14", "atr14"], keys, order)
    return filled.select(*out_cols)


def backfill(df: DataFrame, columns: list[str], by: str | list[str], order: str = "bar_ts",
             default: float | int = 0) -> DataFrame:
    """Fill each null with the next non-null value of its series, else ``default``.

    Uses a running frame over descending time rather than a frame ending in unbounded
    following, which Spark evaluates far more slowly.
    """
    keys = _keys(by)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    for c in columns:
        df = df.withColumn(c, F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(w), F.lit(default)))
    return df
