"""Strict, zone-independent parsing of the date and time fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact shape accepted: four-digit year, two-digit month, day, hour, minute, second.
_INSTANT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def strict_utc_millis(date: Column, time: Column) -> Column:
    """Epoch milliseconds of ``date`` 'yyyy-MM-dd' and ``time`` 'HH:mm:ss' in UTC.

    Null when either part is null, does not match the pattern exactly, or names
    a day or time that does not exist ('2026-04-31' is null, not 1 May). The
    offset is part of the parsed text, so the session time zone plays no part.
    Dates before 1970 give negative values.
    """
    text = F.concat(date, F.lit("T"), time, F.lit("Z"))
    ts = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(text.rlike(_INSTANT_RE), F.unix_millis(ts))


def utc_day(ts_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, by integer arithmetic."""
    return F.date_from_unix_date(F.floor(ts_ms / 86400000).cast("int"))
