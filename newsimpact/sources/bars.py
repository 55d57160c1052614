"""Vendor bar downloads to a typed bar table.

Landed lines are text: header echoes, 'Ticker' rows, junk cells and overlapping pages all
arrive as rows. A line becomes a bar when its time and its four prices parse as finite
numbers and its ticker names an instrument; the rest is quarantined. Overlapping downloads
repeat lines, and distinct lines may name one instant in different zones; per
(ticker, interval, instant) the least ``Datetime`` string wins, so the result is unique on
that key. That is an aggregation with map-side combining, so repeats never travel twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsimpact.functions.time import parse_bar_time
from newsimpact.sources.tables import BROADCAST_ROWS, bounded_broadcast

PRICE_FIELDS = ["open", "high", "low", "close"]
DECIMAL = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
BAR_COLUMNS = ["symbol", "ticker", "interval", "bar_ts", "open", "high", "low", "close", "volume"]


def finite_number(col: str) -> F.Column:
    """The cell as a double if it is a finite decimal number, else null.

    A cast alone also takes type suffixes (``1.5d``) and hexadecimal notation (``0x1p3``).
    """
    v = F.col(col).try_cast("double")
    return F.when(F.col(col).rlike(DECIMAL) & (F.abs(v) != F.lit(float("inf"))), v)


RAW_CELLS = ["Datetime", "Open", "High", "Low", "Close", "Volume"]


def typed_lines(price_rows: DataFrame, allow_dates: bool = True) -> DataFrame:
    """Landed lines with bar_ts, open, high, low, close (finite or null) and volume typed."""
    # Spark resolves names without case, so the raw cells are renamed before typed columns
    # named open, high, ... are added.
    raw = price_rows.select("ticker", "interval", *[F.col(c).alias(f"raw_{c.lower()}") for c in RAW_CELLS])
    return raw.select(
        "*", parse_bar_time("raw_datetime", allow_dates).alias("bar_ts"),
        *[finite_number(f"raw_{c}").alias(c) for c in PRICE_FIELDS],
        F.col("raw_volume").try_cast("bigint").alias("volume"))


def is_bar() -> F.Column:
    """True for a typed line whose time and four prices all parsed."""
    return F.col("bar_ts").isNotNull() & F.col("open").isNotNull() & F.col("high").isNotNull() \
        & F.col("low").isNotNull() & F.col("close").isNotNull()


def ingest_bars(price_rows: DataFrame, instruments: DataFrame,
                intervals: list[str] | None = None, allow_dates: bool = True,
                instrument_rows: int | None = None) -> DataFrame:
    """Typed bars unique on (symbol, interval, bar_ts); optionally only some intervals.

    ``allow_dates`` accepts bare dates (daily bars) as 00:00 UTC. ``instrument_rows``, when
    known, is the size of ``instruments`` and decides its broadcast without counting it again.
    """
    rows = price_rows
    if intervals is not None:
        rows = rows.where(F.col("interval").isin(intervals))
    typed = typed_lines(rows, allow_dates).where(is_bar())
    inst = instruments.select("symbol", "ticker")
    if instrument_rows is not None and instrument_rows <= BROADCAST_ROWS:
        inst = F.broadcast(inst)
    elif instrument_rows is None:
        inst = bounded_broadcast(inst)
    winners = (typed.groupBy("ticker", "interval", "bar_ts")
               .agg(F.min(F.struct("raw_datetime", *PRICE_FIELDS, "volume")).alias("w"))
               .select("ticker", "interval", "bar_ts", *[F.col(f"w.{c}").alias(c) for c in PRICE_FIELDS + ["volume"]]))
    return winners.join(inst, "ticker", "inner").select(*BAR_COLUMNS)


def quarantined_bars(price_rows: DataFrame, instruments: DataFrame, instrument_rows: int | None = None) -> DataFrame:
    """Lines failing the time or a price, or whose ticker is not an instrument, with raw cells."""
    typed = typed_lines(price_rows)
    known = instruments.select("ticker").distinct().withColumn("_known", F.lit(True))
    known = F.broadcast(known) if instrument_rows is not None and instrument_rows <= BROADCAST_ROWS \
        else bounded_broadcast(known)
    marked = typed.join(known, "ticker", "left")
    bad = ~is_bar() | F.col("_known").isNull()
    reason = (F.when(F.col("bar_ts").isNull(), F.lit("time"))
              .when(F.col("_known").isNull(), F.lit("ticker")).otherwise(F.lit("price")))
    return (marked.where(bad)
            .select("ticker", "interval", *[F.col(f"raw_{c.lower()}").alias(c) for c in RAW_CELLS],
                    reason.alias("reason")))


def hourly_bars(price_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Hourly bars keyed by (symbol, bar_ts): the series the as-of jobs match against."""
    return (ingest_bars(price_rows.where(F.col("interval") == "1h"), instruments, None, allow_dates=False)
            .select("symbol", "bar_ts", *PRICE_FIELDS, "volume"))
