"""Tracks that can be given away without telling who made them."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.functions import haversine_m
from trackhop.functions.pseudonyms import keyed_digest
from trackhop.operators.nearby import in_cell, in_cells_around, place_axes
from trackhop.operators.segments import TIME_ORDER
from trackhop.plans import topic as T
from trackhop.session import checkpointed, new_run_dir

RELEASED = ("person", "track", "lat", "lon", "ts_ms")
CELL = ["user_id", "_x", "_y", "_z"]


def away_from(readings: DataFrame, places: DataFrame, radius_m: float) -> DataFrame:
    """The readings farther than ``radius_m`` from every one of their user's ``places`` (user_id, lat, lon).

    Most readings near a place often visited share a small cell with it and go
    first, by a plain equality. Only the rest is measured against single places.
    """
    axes = place_axes(F.col("lat"), F.col("lon"), radius_m)
    # Points of one such cell are less than half the radius apart.
    small = 0.25
    rest = in_cell(readings, axes, small).join(in_cell(places, axes, small).select(CELL).distinct(), CELL, "left_anti")
    near = in_cells_around(places, axes).select(*CELL, F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    r, p = in_cell(rest, axes).alias("r"), near.alias("p")
    same_cell = [F.col(f"r.{c}") == F.col(f"p.{c}") for c in CELL]
    distance = haversine_m(F.col("_lat"), F.col("_lon"), F.col("lat"), F.col("lon"))
    return r.join(p, [*same_cell, F.round(distance, 3) <= radius_m], "left_anti").select(readings.columns)


def release_private_tracks(
    spark: SparkSession, folder: str, radius_m: float = 200.0, secret: bytes | None = None, out: str | None = None
) -> DataFrame:
    """The topic's readings for research: none within ``radius_m`` of where one of the user's trips starts or ends.

    Writes them to ``out``, a fresh folder below the checkpoint root when not
    given, failing if it exists. What is written holds nothing that names a
    message; the returned rows do, for checks of one's own.

    ``person`` and ``track`` stand for the ids. They are the same in every
    release made with one ``secret``; without one, a new secret is drawn, and
    this release can't be linked with others.
    """
    secret = secret or secrets.token_bytes(32)
    readings = checkpointed(T.distinct_valid(spark, folder).select(*T.BY, "lat", "lon", "ts_ms", "topic", "partition", "offset"))
    point, order = F.struct("lat", "lon"), F.struct(*TIME_ORDER)
    ends = readings.groupBy(*T.BY).agg(F.array(F.min_by(point, order), F.max_by(point, order)).alias("ends"))
    places = ends.select("user_id", F.inline("ends")).distinct()
    # The length keeps ids apart that read the same when joined.
    track = F.concat(F.lit("track:"), F.length("user_id").cast("string"), F.lit(":"), "user_id", "traj_id")
    released = away_from(readings, places, radius_m).select(
        "topic",
        "partition",
        "offset",
        keyed_digest(secret, F.concat(F.lit("person:"), "user_id")).alias("person"),
        keyed_digest(secret, track).alias("track"),
        "lat",
        "lon",
        "ts_ms",
    )
    released = checkpointed(released)
    released.select(*RELEASED).write.mode("errorifexists").parquet(out or new_run_dir(spark, "release"))
    return released
