"""Declared schemas of the landed topic, the stores and our own tables.

Schemas are fixed and declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Messages as a Kafka consumer lands them.
FEED_MESSAGES = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# The track-file archive as a table: one row per file.
TRACK_FILES = _schema(
    ("path", StringType()),
    ("modified_at", TimestampType()),
    ("length", LongType()),
    ("content", StringType()),
)

# Snapshot of the readings store, columns as stored.
STORED_READINGS = _schema(
    ("rowkey", StringType()),
    ("trajid", StringType()),
    ("lat", FloatType()),
    ("lon", FloatType()),
    ("alt", FloatType()),
    ("ts", LongType()),
    ("userid", StringType()),
)

# Snapshot of the segments store, columns as stored (lat and lon swapped).
STORED_SEGMENTS = _schema(
    ("rowkey", StringType()),
    ("plat", FloatType()),
    ("plon", FloatType()),
    ("lon", FloatType()),
    ("lat", FloatType()),
    ("dist", DoubleType()),
    ("pts", LongType()),
    ("ts", LongType()),
    ("tdiffs", LongType()),
    ("trajid", StringType()),
    ("userid", StringType()),
)

# Our readings table.
READINGS = _schema(
    ("row_key", StringType()),
    ("user_id", StringType()),
    ("traj_id", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("alt", DoubleType()),
    ("ts_ms", LongType()),
)

# Our segments table.
SEGMENTS = _schema(
    ("row_key", StringType()),
    ("user_id", StringType()),
    ("traj_id", StringType()),
    ("prev_lat", DoubleType()),
    ("prev_lon", DoubleType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("prev_ts_ms", LongType()),
    ("ts_ms", LongType()),
    ("distance_m", DoubleType()),
    ("elapsed_ms", LongType()),
)

READING_COLUMNS = tuple(READINGS.fieldNames())
SEGMENT_COLUMNS = tuple(SEGMENTS.fieldNames())
