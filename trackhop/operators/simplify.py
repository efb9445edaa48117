"""Thinning the line of a trajectory to the points that carry its shape.

Between two points that stay, the one farthest from the straight line joining
them stays too if it is farther than the tolerance, and so on to both sides of
it (Douglas and Peucker, 1973). What happens between two such points depends on
nothing outside them. A very long trajectory is therefore split at these points,
by aggregates over all tasks, until each piece is small enough for one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackhop.functions import EARTH_RADIUS_M
from trackhop.session import checkpointed

# Readings that one task thins at a time.
PIECE = 100_000
_POINT = "struct<lat:double,lon:double>"


def _flat(lat, lon, origin_lat, origin_lon, lib):
    """Metres north and east of the origin on a plane; ``lib`` holds the functions to compute them with."""
    east = (lon - origin_lon + 540.0) % 360.0 - 180.0
    return lib.radians(lat) * EARTH_RADIUS_M, lib.radians(east) * lib.cos(lib.radians(origin_lat)) * EARTH_RADIUS_M


def distance_mm(p: tuple, a: tuple, b: tuple, lib, clamp):
    """Whole millimetres from a point to the straight line from ``a`` to ``b``, ends included."""
    up, right = b[0] - a[0], b[1] - a[1]
    along = clamp((p[0] - a[0]) * up + (p[1] - a[1]) * right, up * up + right * right)
    return lib.floor(lib.hypot(p[0] - a[0] - along * up, p[1] - a[1] - along * right) * 1000 + 0.5)


def _clamp_columns(part: Column, whole: Column) -> Column:
    return F.coalesce(F.least(F.greatest(F.try_divide(part, whole), F.lit(0.0)), F.lit(1.0)), F.lit(0.0))


def _clamp_array(part: np.ndarray, whole: float) -> np.ndarray:
    return np.clip(part / whole, 0, 1) if whole > 0 else np.zeros_like(part)


def points_that_stay(north: np.ndarray, east: np.ndarray, tolerance_m: float) -> np.ndarray:
    """Which points of one line stay, as booleans; the first and last always do."""
    stays = np.zeros(len(north), bool)
    stays[[0, -1]] = True
    open_parts = [(0, len(north) - 1)]
    while open_parts:
        a, b = open_parts.pop()
        if b - a < 2:
            continue
        inner = slice(a + 1, b)
        off = distance_mm((north[inner], east[inner]), (north[a], east[a]), (north[b], east[b]), np, _clamp_array)
        farthest = int(off.argmax())
        if off[farthest] > tolerance_m * 1000:
            middle = a + 1 + farthest
            stays[middle] = True
            open_parts += [(a, middle), (middle, b)]
    return stays


def _split_long(rows: DataFrame, by: list[str], tolerance_m: float, piece: int) -> DataFrame:
    """Readings of long trajectories with ``start``, where their piece begins, and ``end``, the point after it.

    Every round splits each piece that is still too large at its farthest point,
    or drops what lies inside it if that point is within the tolerance.
    """
    flat = lambda p: _flat(p["lat"], p["lon"], F.col("origin.lat"), F.col("origin.lon"), F)
    while True:
        rows = checkpointed(rows)
        pieces = rows.groupBy(*by, "start").agg(F.count("*").alias("n"), F.min_by("point", "at").alias("begin"))
        order = f"OVER (PARTITION BY {', '.join(by)} ORDER BY start)"
        pieces = checkpointed(pieces.selectExpr("*", f"lead(begin) {order} AS end"))
        large = pieces.where((F.col("n") > piece) & F.col("end").isNotNull()).drop("n")
        off = distance_mm(flat(F.col("point")), flat(F.col("begin")), flat(F.col("end")), F, _clamp_columns)
        farthest = rows.join(large, [*by, "start"]).groupBy(*by, "start").agg(F.min(F.struct((-off).alias("off"), "at")).alias("far"))
        farthest = checkpointed(farthest)
        if farthest.isEmpty():
            return rows.join(pieces.drop("n", "begin"), [*by, "start"])
        bends = -F.col("far.off") > tolerance_m * 1000
        moved = F.when(bends & (F.col("at") >= F.col("far.at")), F.col("far.at")).otherwise(F.col("start"))
        rows = rows.join(farthest, [*by, "start"], "left").where(F.col("far").isNull() | bends | (F.col("at") == F.col("start")))
        rows = rows.withColumn("start", moved).drop("far")


def simplified(
    readings: DataFrame,
    tolerance_m: float = 10.0,
    by: Sequence[str] = ("user_id", "traj_id"),
    order: Sequence[str] = ("ts_ms", "partition", "offset"),
    piece: int = PIECE,
) -> DataFrame:
    """The readings that stay when each line ``by`` is thinned, with the columns of ``by`` and ``order``, ``lat`` and ``lon``.

    Distances are taken on a plane around the line's first reading and rounded to
    millimetres; of points equally far, the earliest stays. ``order`` must tell all
    readings of a line apart.
    """
    by, order = list(by), list(order)
    rows = checkpointed(readings.select(*by, F.struct("lat", "lon").alias("point"), F.struct(*order).alias("at")))
    lines = rows.groupBy(*by).agg(
        F.count("*").alias("n"), F.min_by("point", "at").alias("origin"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    long = checkpointed(lines.where(F.col("n") > piece).drop("n"))
    no_split = {"start": rows.schema["at"].dataType, "origin": _POINT, "end": _POINT}
    pieces = rows.join(long.select(*by), by, "left_anti").withColumns({c: F.lit(None).cast(t) for c, t in no_split.items()})
    if not long.isEmpty():
        # The last reading is a piece of its own, so that every other piece ends at the start of the next.
        start = F.when(F.col("at") == F.col("last"), F.col("last")).otherwise(F.col("first"))
        split = _split_long(rows.join(long, by).withColumn("start", start).drop("first", "last"), by, tolerance_m, piece)
        pieces = pieces.unionByName(split)

    def thin(table: pa.Table) -> pa.Table:
        at = table["at"].combine_chunks()
        table = table.take(np.lexsort([at.field(c).to_numpy(zero_copy_only=False) for c in reversed(order)]))
        point, origin, end = table["point"].to_pylist(), table["origin"][0].as_py(), table["end"][0].as_py()
        origin = origin or point[0]
        lat, lon = (np.array([p[c] for p in (*point, *([end] if end else []))]) for c in ("lat", "lon"))
        stays = points_that_stay(*_flat(lat, lon, origin["lat"], origin["lon"], np), tolerance_m)
        return table.select([*by, "point", "at"]).filter(pa.array(stays[: len(point)]))

    schema = StructType([rows.schema[c] for c in (*by, "point", "at")])
    stay = pieces.groupBy(*by, "start").applyInArrow(thin, schema)
    return stay.select(*by, "point.*", "at.*")
