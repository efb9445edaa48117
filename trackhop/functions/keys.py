"""Row keys that sort newest first within an id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest signed 64-bit integer; subtracting the time from it reverses the order.
MAX_LONG = 9223372036854775807


def reversed_time_key(id_col: Column, ts_ms: Column) -> Column:
    """``<id>|<MAX_LONG - ts_ms>`` in decimal.

    Within one id, a plain string scan of these keys returns the newest time
    first. The subtraction is overflow-safe: it yields null instead of failing
    for times that cannot be reversed.
    """
    rev = F.try_subtract(F.lit(MAX_LONG).cast("bigint"), ts_ms.cast("bigint"))
    return F.concat(id_col, F.lit("|"), rev.cast("string"))
