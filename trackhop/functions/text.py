"""Text helpers for feed lines: decoding, splitting and trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space around a field: space, tab, LF, VT, FF, CR.
WHITESPACE = " \t\n\u000b\f\r"


def decode_utf8(value: Column) -> Column:
    """Decode message bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def strip_ws(s: Column) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.btrim(s, F.lit(WHITESPACE))


def split_fields(line: Column) -> Column:
    """Split a line on commas, keeping empty trailing fields."""
    return F.split(line, ",", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` of a split line, trimmed; null when the line is shorter."""
    return strip_ws(F.get(fields, i))
