"""Reading the landed tables under declared schemas.

Every reader takes the folder that holds the tables; each table is the
Parquet dataset ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackhop import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Full scan of a Parquet table under a declared schema.

    Declared columns that the files lack read as null; ``rename`` maps stored
    names to the names the caller wants. Filters and projections applied to
    the result reach the Parquet scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    return df


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic: one row per delivered message, copies included."""
    return read_table(spark, table_path(folder, "feed_messages"), schemas.FEED_MESSAGES)


def track_files(spark: SparkSession, folder: str) -> DataFrame:
    """The track-file archive as a table of (path, modified_at, length, content)."""
    return read_table(spark, table_path(folder, "track_files"), schemas.TRACK_FILES)


def stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings store snapshot, columns as stored."""
    return read_table(spark, table_path(folder, "stored_readings"), schemas.STORED_READINGS)


def stored_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments store snapshot, columns as stored."""
    return read_table(spark, table_path(folder, "stored_segments"), schemas.STORED_SEGMENTS)


def readings_typed(stored: DataFrame) -> DataFrame:
    """Stored readings under our names, FLOAT widened exactly to DOUBLE."""
    return stored.select(
        F.col("rowkey").alias("row_key"),
        F.col("userid").alias("user_id"),
        F.col("trajid").alias("traj_id"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
        F.col("alt").cast("double").alias("alt"),
        F.col("ts").alias("ts_ms"),
    )


# Declared view of the segments store: stored name -> our name. The store holds
# the current latitude in ``lon`` and the longitude in ``lat``; the mapping
# undoes that swap. ``alt`` is declared but the store has no such column.
SEGMENTS_VIEW = (
    ("rowkey", "row_key", "string"),
    ("userid", "user_id", "string"),
    ("trajid", "traj_id", "string"),
    ("plat", "prev_lat", "double"),
    ("plon", "prev_lon", "double"),
    ("lon", "lat", "double"),
    ("lat", "lon", "double"),
    ("alt", "alt", "double"),
    ("pts", "prev_ts_ms", "bigint"),
    ("ts", "ts_ms", "bigint"),
    ("dist", "distance_m", "double"),
    ("tdiffs", "elapsed_ms", "bigint"),
)


def segments_typed(stored: DataFrame) -> DataFrame:
    """Stored segments under our names and types; absent columns are null."""
    present = set(stored.columns)
    return stored.select(
        *[
            (F.col(src) if src in present else F.lit(None)).cast(t).alias(dst)
            for src, dst, t in SEGMENTS_VIEW
        ]
    )


def stored_readings_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The readings store read under our declared schema."""
    return readings_typed(stored_readings(spark, folder))


def stored_segments_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The segments store read under our declared schema."""
    return segments_typed(stored_segments(spark, folder))
