"""Decisions taken from class probabilities (down, flat, up) and from sentiment summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASS_NAMES = ["down", "flat", "up"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_argmax(probs: Column | str) -> Column:
    """0-based index of the first maximal element; a NaN counts as maximal, the first NaN wins.

    Null for a null array. Spark orders NaN above every number, so ``array_max`` already
    returns NaN when one is present, and ``array_position`` finds the first equal element
    (NaN equals NaN in Spark comparisons).
    """
    p = _c(probs)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def class_name(label: Column | str, names: list[str] = CLASS_NAMES) -> Column:
    lab = _c(label)
    out = F.lit(None).cast("string")
    for i, name in enumerate(names):
        out = F.when(lab == i, F.lit(name)).otherwise(out)
    return out


def above(value: Column, threshold: float) -> Column:
    """``value > threshold`` where NaN and null are never above."""
    return F.coalesce((value > F.lit(threshold)) & ~F.isnan(value), F.lit(False))


def threshold_prediction(p_up: Column | str, threshold: float = 0.5) -> Column:
    """1 if the probability exceeds the threshold, else 0; null stays null."""
    p = _c(p_up)
    return F.when(p.isNull(), F.lit(None).cast("int")).when(above(p, threshold), 1).otherwise(0)


def trade_side(probs: Column | str, threshold: float = 0.6) -> Column:
    """'long' if p_up > threshold, else 'short' if p_down > threshold, else 'none'."""
    p = _c(probs)
    p_down, p_up = F.try_element_at(p, F.lit(1)), F.try_element_at(p, F.lit(3))
    return (F.when(above(p_up, threshold), F.lit("long"))
            .when(above(p_down, threshold), F.lit("short")).otherwise(F.lit("none")))


def recommendation(bullish: Column | str, bearish: Column | str, avg_sentiment: Column | str,
                   band: float = 0.1) -> Column:
    """'buy', 'sell' or 'hold' from class counts and mean polarity; null polarity holds."""
    bu, be, s = _c(bullish), _c(bearish), _c(avg_sentiment)
    return (F.when((bu > be) & (s > band), F.lit("buy"))
            .when((be > bu) & (s < -band), F.lit("sell")).otherwise(F.lit("hold")))
