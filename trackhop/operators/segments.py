"""Segments: each reading paired with the previous reading of its trajectory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackhop.functions import FEET_TO_M, distance_3d_m, haversine_m, reversed_time_key
from trackhop.operators.readings import latest_per_key
from trackhop.operators.scan import DEFAULT_BUCKET_MS, previous_within

# A trajectory told apart by user; the original store used the id alone.
BY_USER_TRAJ = ("user_id", "traj_id")
BY_TRAJ = ("traj_id",)
# Default pairing order: fix time, then arrival position in the topic.
TIME_ORDER = ("ts_ms", "partition", "offset")


def with_previous_point(
    readings: DataFrame,
    by: Sequence[str] = BY_USER_TRAJ,
    order: Sequence[str] = TIME_ORDER,
    cols: Sequence[str] = ("lat", "lon", "ts_ms"),
    dedup: Sequence[str] | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    lead_col: str | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` and ``is_first``; the first point is its own predecessor."""
    return previous_within(readings, by, order, cols, bucket_ms, dedup, lead_col)


def with_distance(df: DataFrame) -> DataFrame:
    """Add ``distance_m``: haversine metres from the previous to the current point."""
    return df.withColumn(
        "distance_m",
        haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")),
    )


def with_distance_3d(df: DataFrame, prev_alt: str = "prev_alt", alt: str = "alt") -> DataFrame:
    """Add ``climb_m`` (feet converted to metres) and ``distance_3d_m``."""
    climb = (F.col(alt) - F.col(prev_alt)) * F.lit(FEET_TO_M)
    return df.withColumn("climb_m", climb).withColumn(
        "distance_3d_m", distance_3d_m(F.col("distance_m"), F.col("climb_m"))
    )


def elapsed_ms(ts: Column, prev_ts: Column) -> Column:
    """Milliseconds since the previous point, never negative."""
    return F.greatest(ts - prev_ts, F.lit(0)).cast("bigint")


def with_elapsed(df: DataFrame) -> DataFrame:
    """Add ``elapsed_ms``."""
    return df.withColumn("elapsed_ms", elapsed_ms(F.col("ts_ms"), F.col("prev_ts_ms")))


def with_row_key(df: DataFrame, id_col: str = "traj_id") -> DataFrame:
    """Add ``row_key``: ``<id>|<MAX_LONG - ts_ms>``."""
    return df.withColumn("row_key", reversed_time_key(F.col(id_col), F.col("ts_ms")))


def with_coord_type(df: DataFrame, coord_type: str = "double") -> DataFrame:
    """Coordinates as read (``"double"``) or rounded to 32-bit floats (``"float"``),
    as the original store kept them; either way the columns stay doubles."""
    if coord_type == "double":
        return df
    if coord_type == "float":
        return df.withColumns({c: F.col(c).cast("float").cast("double") for c in ("lat", "lon")})
    raise ValueError(f"unknown coordinate type {coord_type!r}")


def within_second() -> Column:
    """True for a paired reading with others of its very time both before (or itself) and after it."""
    return F.coalesce(F.col("next_ts_ms") == F.col("ts_ms"), F.lit(False)) & (F.col("prev_ts_ms") == F.col("ts_ms"))


def segments_table(
    valid: DataFrame,
    by: Sequence[str] = BY_USER_TRAJ,
    order: Sequence[str] = TIME_ORDER,
    dedup: Sequence[str] | None = ("topic", "partition", "offset"),
    bucket_ms: int = DEFAULT_BUCKET_MS,
    keep: Sequence[str] = ("partition", "offset"),
    coord_type: str = "double",
) -> DataFrame:
    """Exactly one segment per reading, then collapse repeated keys.

    Within each trajectory ``by`` in ``order`` (which must start with
    ``ts_ms``), a reading gives a segment from its predecessor with distance,
    elapsed time and row key. Segments equal in (*by, ts_ms, prev_ts_ms) keep
    only the latest in the order. Those are consecutive rows of one second, so
    the collapse is a filter on the following row, with no extra shuffle.
    """
    if order[0] != "ts_ms":
        raise ValueError("segments_table orders by fix time first; use arrival_segments")
    valid = with_coord_type(valid, coord_type)
    paired = with_previous_point(valid, by, order, dedup=dedup, bucket_ms=bucket_ms, lead_col="ts_ms")
    seg = with_row_key(with_elapsed(with_distance(paired.filter(~within_second()))))
    return seg.select(
        "row_key",
        "user_id",
        "traj_id",
        "prev_lat",
        "prev_lon",
        "lat",
        "lon",
        "prev_ts_ms",
        "ts_ms",
        "distance_m",
        "elapsed_ms",
        *keep,
    )


def arrival_segments(
    valid: DataFrame,
    by: Sequence[str] = BY_USER_TRAJ,
    arrival: Sequence[str] = ("timestamp", "partition", "offset"),
    dedup: Sequence[str] | None = ("topic", "partition", "offset"),
    key: Sequence[str] = ("user_id", "traj_id", "ts_ms", "prev_ts_ms"),
    bucket_ms: int = DEFAULT_BUCKET_MS,
    keep: Sequence[str] = ("partition", "offset"),
    coord_type: str = "double",
) -> DataFrame:
    """Segments paired in arrival order, as a stream pairs them.

    'Previous' is the reading of the trajectory that arrived just before. A
    late reading gets elapsed 0, its distance counts and it becomes the
    predecessor of the next arrival. Of segments with one ``key``, the last to
    arrive remains.
    """
    valid = with_coord_type(valid, coord_type)
    paired = with_previous_point(valid, by, arrival, dedup=dedup, bucket_ms=bucket_ms)
    seg = with_row_key(with_elapsed(with_distance(paired)))
    cols = [
        "row_key",
        "user_id",
        "traj_id",
        "prev_lat",
        "prev_lon",
        "lat",
        "lon",
        "prev_ts_ms",
        "ts_ms",
        "distance_m",
        "elapsed_ms",
        *keep,
    ]
    extra = [c for c in arrival if c not in cols]
    latest = latest_per_key(seg.select(*cols, *extra), key, arrival, [*cols, *extra])
    return latest.select(*cols)
