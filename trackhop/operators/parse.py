"""Feed lines to typed readings, with a reason for every line that is set aside.

A feed line has 9 comma-separated fields and no quoting: user, trajectory id,
latitude, longitude, an unused 0, altitude in feet, a fractional day number,
date ``yyyy-MM-dd`` and time ``HH:mm:ss``. Extra fields are ignored. Each
field is trimmed of white space, a trailing carriage return included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackhop.functions import decode_utf8, field, split_fields, strict_utc_millis

# Altitude value that marks an invalid fix.
INVALID_ALTITUDE = -777.0
# Reasons written to the rejects tables.
MALFORMED = "malformed"
INVALID_ALTITUDE_REASON = "invalid_altitude"

# Columns that parse_lines adds.
PARSED_COLUMNS = ("user_id", "traj_id", "lat", "lon", "alt", "ts_ms", "n_fields", "reason")


# Largest finite double; NaN and infinities compare above it.
_MAX_DOUBLE = 1.7976931348623157e308
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def is_finite(d: Column) -> Column:
    """True for a finite double, false for NaN or an infinity, null for null."""
    return F.abs(d) <= F.lit(_MAX_DOUBLE)


def number(s: Column) -> Column:
    """``s`` as a double if it is a plain decimal number; a cast alone also takes ``39.9d``."""
    return F.when(s.rlike(DECIMAL), s.try_cast("double"))


def finite(d: Column) -> Column:
    """``d``, null when it is not finite."""
    return F.when(is_finite(d), d)


def field_values(f: Column) -> dict[str, Column]:
    """The fields of a split feed line as text, numbers and a time, null where a field is not one.

    ``f`` is the line split on commas (:func:`trackhop.functions.split_fields`).
    """
    return {
        "_user": field(f, 0),
        "_traj": field(f, 1),
        "_lat": number(field(f, 2)),
        "_lon": number(field(f, 3)),
        "_alt": number(field(f, 5)),
        "_ts": strict_utc_millis(field(f, 7), field(f, 8)),
    }


def parse_columns(f: Column) -> dict[str, Column]:
    """The typed fields of a split feed line ``f`` and its ``reason``, from the columns of :func:`field_values`.

    ``reason`` is null for a valid reading, ``'malformed'`` when the line has
    fewer than 9 fields, an empty user or trajectory id, a non-finite
    coordinate or altitude, or a date and time that is not a strict UTC
    instant at or after 1970; otherwise ``'invalid_altitude'`` when the
    altitude is -777. Malformed wins when both apply. Nothing here fails on
    bad input: every field is parsed with ``try_`` functions.
    """
    user, traj, lat, lon, alt, ts = (F.col(c) for c in field_values(f))
    well_formed = (
        (F.size(f) >= 9)
        & (F.length(user) > 0)
        & (F.length(traj) > 0)
        & is_finite(lat)
        & is_finite(lon)
        & is_finite(alt)
        & (ts >= 0)
    )
    reason = (
        F.when(~F.coalesce(well_formed, F.lit(False)), F.lit(MALFORMED))
        .when(alt == F.lit(INVALID_ALTITUDE), F.lit(INVALID_ALTITUDE_REASON))
        .otherwise(F.lit(None).cast("string"))
    )
    return {
        "user_id": F.when(F.length(user) > 0, user),
        "traj_id": F.when(F.length(traj) > 0, traj),
        "lat": finite(lat),
        "lon": finite(lon),
        "alt": finite(alt),
        "ts_ms": ts,
        "n_fields": F.when(f.isNull(), 0).otherwise(F.size(f)).cast("int"),
        "reason": reason,
    }


def parse_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the typed fields of each feed line and a ``reason`` (see :func:`parse_columns`).

    Each line is split once into an array column, and each field is parsed once
    into a column of its own; a generator then yields one struct of parsed
    fields per line. Filters on the result (``reason IS NULL``) apply to the
    parsed values: the optimizer cannot push them below a generator, so each
    line is decoded, split and parsed once instead of once per condition. The
    fields are parsed before the generator, as that works out an expression
    again wherever it occurs.
    """
    split = df.withColumn("_fields", split_fields(F.col(line_col)))
    fields = F.col("_fields")
    values = field_values(fields)
    one = F.array(F.struct(*[e.alias(n) for n, e in parse_columns(fields).items()]))
    return split.withColumns(values).select("*", F.inline(one)).drop("_fields", *values)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``line``: the message value decoded as UTF-8, invalid bytes replaced."""
    return messages.withColumn("line", decode_utf8(F.col("value")))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode and parse Kafka-shaped rows (``key``, ``value``, ``topic``, ...)."""
    return parse_lines(decode_messages(messages), "line")


def split_valid(parsed: DataFrame, rule: str = "altitude") -> tuple[DataFrame, DataFrame]:
    """Split parsed rows into (valid, rejected) by ``reason``.

    ``rule="altitude"`` rejects altitude -777. ``rule="substring"`` is the
    original merge rule: any well-formed line containing the characters
    ``777`` is invalid as well, good coordinates included.
    """
    if rule == "altitude":
        reason = F.col("reason")
    elif rule == "substring":
        reason = F.when(F.col("reason") == MALFORMED, F.lit(MALFORMED)).when(
            F.col("line").contains("777"), F.lit(INVALID_ALTITUDE_REASON)
        ).otherwise(F.col("reason"))
    else:
        raise ValueError(f"unknown validity rule {rule!r}")
    marked = parsed.withColumn("reason", reason)
    return marked.filter(F.col("reason").isNull()), marked.filter(F.col("reason").isNotNull())


def feed_line(line: Column) -> Column:
    """The 9 trimmed fields of a line joined by commas (extra fields dropped)."""
    f = split_fields(line)
    return F.concat_ws(",", *[field(f, i) for i in range(9)])
