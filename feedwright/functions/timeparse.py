"""Parsing of slot and fetch times.

Both parsers are plain column expressions (regex guard, then Spark's own string to
TIMESTAMP_NTZ cast), so they stay inside whole-stage codegen and never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forecast slots: minute-precision ISO text, e.g. 2026-03-01T05:00.
SLOT_MINUTE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"
# Fallback: a date and a time to the second, separated by a space or T, optional fraction.
SLOT_SECOND_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"
# Fetch times: ISO to the second, up to six fraction digits, optional Z or +HH:MM / -HH:MM.
FETCH_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_slot_time(col: Column | str) -> Column:
    """Slot text to TIMESTAMP_NTZ: minute ISO first, then date-time to the second.

    Anything else (bare times, other separators, impossible dates such as
    2026-04-31T10:00) gives NULL, so that downstream not-null checks catch it.
    """
    text = strip_space(F.col(col) if isinstance(col, str) else col)
    shaped = text.rlike(SLOT_MINUTE_PATTERN) | text.rlike(SLOT_SECOND_PATTERN)
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def parse_fetch_time(col: Column | str) -> Column:
    """Fetch-time text with an optional UTC offset to a UTC TIMESTAMP_NTZ.

    ``2026-03-01T05:00:00+02:00`` gives ``2026-03-01 03:00:00``; text without an offset,
    or with ``Z``, is already UTC. Microseconds are kept exactly.
    """
    text = F.col(col) if isinstance(col, str) else col
    local = F.regexp_extract(text, FETCH_PATTERN, 1)
    zone = F.regexp_extract(text, FETCH_PATTERN, 3)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        F.length(zone) == 6,
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")),
    ).otherwise(F.lit(0))
    base = local.try_cast("timestamp_ntz")
    shifted = F.timestamp_add("MINUTE", -offset_minutes, base)
    return F.when(text.rlike(FETCH_PATTERN), shifted)


def day_of(ts: Column | str) -> Column:
    """Calendar day of a TIMESTAMP_NTZ."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def nanos_to_timestamp(ns: Column | str) -> Column:
    """Epoch nanoseconds to a timestamp, truncated toward the past to the microsecond.

    Integer arithmetic only (no double rounding), so values near 2^63 stay exact.
    """
    n = F.col(ns) if isinstance(ns, str) else ns
    return F.timestamp_micros(F.call_function("div", n - F.pmod(n, F.lit(1000)), F.lit(1000)))
