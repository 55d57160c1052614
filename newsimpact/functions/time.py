"""Parsing of the time formats found in landed news and bar files.

Each parser is a Column expression: a strict shape check by regular expression followed by a
``try_`` conversion, so junk, empty strings and impossible dates become null instead of
failing the job, and no row ever leaves the JVM. Results are UTC instants whatever the
session zone, because every accepted shape carries or implies its zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted news publication shapes.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
NAIVE_UTC = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})$"
WEEKDAY = "(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)"
RFC822_GMT = r"^" + WEEKDAY + r", (\d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2}) GMT$"
RFC822_ANY = r"^" + WEEKDAY + r", (\d{1,2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2}) (GMT|[+-]\d{4})$"
ISO_UTC_ONLY = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{1,9})?Z$"

# Accepted bar time shapes.
BAR_INSTANT = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})([+-]\d{2}:\d{2})$"
BAR_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _cast_ts(text: Column) -> Column:
    return text.try_cast("timestamp")


def _iso(col: Column, pattern: str = ISO_INSTANT) -> Column:
    # Fractions longer than microseconds are cut to six digits before the cast.
    return F.when(col.rlike(pattern),
                  _cast_ts(F.regexp_replace(col, r"(\.\d{6})\d+", "$1")))


def _rfc822(col: Column, pattern: str) -> Column:
    body = F.regexp_extract(col, pattern, 1)
    zone = F.regexp_extract(col, pattern, 2) if pattern == RFC822_ANY else F.lit("GMT")
    offset = F.when(zone == "GMT", F.lit("+0000")).otherwise(zone)
    return F.when(col.rlike(pattern),
                  F.try_to_timestamp(F.concat_ws(" ", body, offset), F.lit("d MMM yyyy HH:mm:ss Z")))


def parse_news_time(col: Column | str) -> Column:
    """Publication time of a vendor news line as a UTC instant, or null.

    Accepts ISO ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction and ``Z`` or ``+hh:mm``,
    ``yyyy-MM-dd HH:mm:ss`` read as UTC, and ``EEE, dd MMM yyyy HH:mm:ss GMT``.
    """
    c = F.col(col) if isinstance(col, str) else col
    naive = F.when(c.rlike(NAIVE_UTC), _cast_ts(F.concat(F.regexp_replace(c, " ", "T"), F.lit("Z"))))
    dated = _rfc822(c, RFC822_GMT)
    # The day of the week has to be that of the date; the first day of the epoch was a Thursday.
    days = F.array(*[F.lit(day) for day in ("Thu", "Fri", "Sat", "Sun", "Mon", "Tue", "Wed")])
    right_day = F.get(days, F.pmod(F.floor(F.unix_seconds(dated) / 86400), F.lit(7)).cast("int"))
    return F.coalesce(_iso(c), naive, F.when(right_day == F.substring(c, 1, 3), dated))


def parse_iso_instant(col: Column | str) -> Column:
    """ISO instant with ``Z`` or an offset, as used by the search API; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return _iso(c)


def parse_feed_date(col: Column | str) -> Column:
    """RSS ``pubDate``: RFC 822 with ``GMT`` or ``+hhmm``, or ISO with ``Z``; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_rfc822(c, RFC822_ANY), _iso(c, ISO_UTC_ONLY))


def parse_bar_time(col: Column | str, allow_dates: bool = True) -> Column:
    """Bar open time: ``yyyy-MM-dd HH:mm:ss+hh:mm`` in UTC, or a bare date at 00:00 UTC."""
    c = F.col(col) if isinstance(col, str) else col
    instant = F.when(c.rlike(BAR_INSTANT), _cast_ts(F.regexp_replace(c, " ", "T")))
    if not allow_dates:
        return instant
    day = F.when(c.rlike(BAR_DATE), _cast_ts(F.concat(c, F.lit("T00:00:00Z"))))
    return F.coalesce(instant, day)


def epoch_micros(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)
