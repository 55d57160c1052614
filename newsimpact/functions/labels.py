"""Direction labels and labelling thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label codes under the two encodings used for direction.
ORDINAL = {"down": 0, "flat": 1, "up": 2}
NEUTRAL_LAST = {"down": 0, "up": 1, "flat": 2}
ENCODINGS = {"ordinal": ORDINAL, "neutral_last": NEUTRAL_LAST}

# Intervals labelled with the fine threshold; any other interval uses the coarse one.
FINE_INTERVALS = ["1m", "5m", "15m", "60m", "1h"]
FINE_THRESHOLD = 0.0005
COARSE_THRESHOLD = 0.002


def direction(ret: Column | str, threshold: Column | float) -> Column:
    """'up' if ret > threshold, 'down' if ret < -threshold, else 'flat' (equal is flat)."""
    r = F.col(ret) if isinstance(ret, str) else ret
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold)).cast("double")
    return (F.when(r > thr, F.lit("up")).when(r < -thr, F.lit("down"))
            .when(r.isNotNull(), F.lit("flat")))


def direction_label(ret: Column | str, threshold: Column | float, encoding: str = "ordinal") -> Column:
    """Integer label of the move under ``encoding`` ('ordinal' or 'neutral_last')."""
    codes = ENCODINGS[encoding]
    d = direction(ret, threshold)
    out = F.lit(None).cast("int")
    for name, code in codes.items():
        out = F.when(d == name, F.lit(code)).otherwise(out)
    return out


def interval_threshold(interval: Column | str) -> Column:
    """Labelling threshold of a bar interval, compared exactly."""
    i = F.col(interval) if isinstance(interval, str) else interval
    return (F.when(i.isin(FINE_INTERVALS), F.lit(FINE_THRESHOLD))
            .otherwise(F.lit(COARSE_THRESHOLD)).cast("double"))
