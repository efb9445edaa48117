"""What the topic tells about places and ways of travel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.functions import haversine_m, utc_day
from trackhop.operators.breaks import class_starts
from trackhop.operators.components import connected_components
from trackhop.operators.nearby import in_cell, in_cells_around, place_axes, time_axis
from trackhop.operators.readings import MESSAGE_ID
from trackhop.operators.scan import rank_within
from trackhop.operators.segments import with_previous_point
from trackhop.operators.simplify import simplified
from trackhop.plans import topic as T
from trackhop.plans.history import area_cell
from trackhop.session import checkpointed

CELLS_PER_DEGREE = 100
# Half of a cell's neighbours; the other half have the cell as theirs.
NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))
# Web maps end here, north and south.
MAP_EDGE_LAT = 85.0511


def popular_areas(spark: SparkSession, folder: str, min_users: int = 2) -> DataFrame:
    """Areas of touching map cells that each have readings of ``min_users`` users or more.

    An area is named by its first cell. Readings are first counted per cell,
    user and trajectory, so a busy cell costs one row per visit in every later step.
    """
    readings = T.distinct_valid(spark, folder).withColumn("cell", area_cell("lat", "lon", CELLS_PER_DEGREE))
    visits = checkpointed(readings.groupBy("cell", "user_id", "traj_id").agg(F.count("*").alias("n")))
    popular = visits.groupBy("cell").agg(F.count_distinct("user_id").alias("users")).where(F.col("users") >= min_users)
    popular = checkpointed(popular.select("cell"))
    beside = F.array(
        *(
            F.struct(
                F.try_add(F.col("cell.lat"), F.lit(up)).alias("lat"),
                F.pmod(F.col("cell.lon") + right, F.lit(360 * CELLS_PER_DEGREE)).cast("bigint").alias("lon"),
            )
            for up, right in NEIGHBOURS
        )
    )
    links = popular.select(F.col("cell").alias("other"), F.explode(beside).alias("cell")).join(popular, "cell")
    areas = connected_components(links.select("other", "cell")).withColumnRenamed("node", "cell")
    cells = popular.join(areas, "cell", "left").select("cell", F.coalesce("component", "cell").alias("area"))
    return (
        visits.join(cells, "cell")
        .groupBy("area")
        .agg(
            F.count_distinct("cell").alias("n_cells"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("user_id", "traj_id").alias("n_trajectories"),
            F.sum("n").alias("n_readings"),
        )
        .select(
            F.col("area.lat").alias("lat_cell"),
            F.col("area.lon").alias("lon_cell"),
            "n_cells",
            "n_users",
            "n_trajectories",
            "n_readings",
        )
    )


def trajectory_travel_modes(spark: SparkSession, folder: str, modes: int = 4) -> DataFrame:
    """Each moving trajectory's travel mode, from 1 for the slowest to ``modes``.

    Modes are the classes of the logarithm of the mean speed.
    """
    moving = T.trajectory_summary(spark, folder).where("mean_speed_mps > 0")
    speeds = checkpointed(moving.select("user_id", "traj_id", "mean_speed_mps", F.ln("mean_speed_mps").alias("_s")))
    starts = class_starts(speeds.select("_s"), modes)
    mode = reduce(lambda m, start: m + (F.col("_s") >= start).cast("int"), starts[1:], F.lit(1))
    return speeds.select("user_id", "traj_id", "mean_speed_mps", mode.alias("mode"))


def trajectory_simplified_lines(spark: SparkSession, folder: str, tolerance_m: float = 10.0) -> DataFrame:
    """The points a map needs of each trajectory: the line drawn through them passes all readings within ``tolerance_m``."""
    points = simplified(T.distinct_valid(spark, folder), tolerance_m)
    numbered = rank_within(points, T.BY, ("ts_ms", "partition", "offset"), "point_no")
    return numbered.select("user_id", "traj_id", "point_no", "lat", "lon", "ts_ms", "partition", "offset")


def user_encounters(spark: SparkSession, folder: str, radius_m: float = 100.0, apart_ms: int = 5 * 60 * 1000) -> DataFrame:
    """Pairs of users who were within ``radius_m`` of each other at times at most ``apart_ms`` apart.

    Readings meet in cells of space and time, so neither a user nor a place
    gathers in one task. Contacts are summed up per pair and day where they are found.
    Cells multiply the rows, which size estimates don't see, so neither side may be broadcast.
    """
    readings = T.valid_readings(spark, folder).select("user_id", "ts_ms", "lat", "lon").distinct()
    readings = checkpointed(readings)
    axes = place_axes(F.col("lat"), F.col("lon"), radius_m) | time_axis(F.col("ts_ms"), apart_ms)
    reading = F.struct("user_id", "ts_ms", "lat", "lon")
    a = in_cells_around(readings, axes).select(*axes, reading.alias("a"))
    b = in_cell(readings, axes).select(*axes, reading.alias("b"))
    met = a.join(b.hint("merge"), list(axes)).where("a.user_id < b.user_id").where(F.abs(F.col("a.ts_ms") - F.col("b.ts_ms")) <= apart_ms)
    distance = haversine_m(*(F.col(c) for c in ("a.lat", "a.lon", "b.lat", "b.lon")))
    contacts = met.withColumn("distance_m", distance).where(F.round("distance_m", 3) <= radius_m)
    days = F.array(utc_day(F.col("a.ts_ms")), utc_day(F.col("b.ts_ms")))
    per_day = contacts.groupBy(F.col("a.user_id").alias("user_a"), F.col("b.user_id").alias("user_b"), days.alias("days")).agg(
        F.min(F.least("a.ts_ms", "b.ts_ms")).alias("first_ts_ms"),
        F.max(F.greatest("a.ts_ms", "b.ts_ms")).alias("last_ts_ms"),
        F.min("distance_m").alias("min_distance_m"),
    )
    return per_day.withColumn("day", F.explode("days")).groupBy("user_a", "user_b").agg(
        F.min("first_ts_ms").alias("first_ts_ms"),
        F.max("last_ts_ms").alias("last_ts_ms"),
        F.count_distinct("day").alias("n_days"),
        F.min("min_distance_m").alias("min_distance_m"),
    )


def heat_map_tiles(spark: SparkSession, folder: str, deepest: int = 16) -> DataFrame:
    """Readings and users in every web map tile, from the whole world (zoom 0) to zoom ``deepest``.

    Readings are first counted per user and smallest tile. Only those counts
    are added up for the other zooms, per user too, so that no tile is too large for a task.
    """
    tiles = float(1 << deepest)
    phi = F.radians("lat")
    x = F.pmod(F.floor((F.col("lon") + 180) / 360 * tiles), F.lit(1 << deepest))
    y = F.floor((1 - F.ln(F.tan(phi) + 1 / F.cos(phi)) / F.pi()) / 2 * tiles)
    on_map = T.distinct_valid(spark, folder).where(F.col("lat").between(-MAP_EDGE_LAT, MAP_EDGE_LAT))
    visits = on_map.groupBy(x.alias("x"), y.alias("y"), "user_id").agg(F.count("*").alias("n"))
    zoomed = visits.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    halved = (F.call_function("shiftright", F.col(c), deepest - F.col("zoom")).alias(c) for c in ("x", "y"))
    per_user = zoomed.groupBy("zoom", *halved, "user_id").agg(F.sum("n").alias("n"))
    return per_user.groupBy("zoom", "x", "y").agg(F.sum("n").alias("n_readings"), F.count("*").alias("n_users"))


def round_the_globe(lon: Column) -> Column:
    """The longitude from -180 up to but not including 180."""
    turned = F.pmod(lon + 180, F.lit(360.0)) - 180
    return F.when((lon >= -180) & (lon < 180), lon).when(turned < 180, turned).otherwise(-180.0)


def trajectory_minute_positions(
    spark: SparkSession, folder: str, step_ms: int = 60_000, longest_gap_ms: int = 5 * 60 * 1000
) -> DataFrame:
    """Every trajectory's position at each full ``step_ms``, between readings at most ``longest_gap_ms`` apart.

    Each reading gives the positions since the one before it, and its own if it
    was taken at a full step. So the gap bounds how many rows one reading gives.
    """
    point = ("lat", "lon", "alt", "ts_ms")
    hops = with_previous_point(T.valid_readings(spark, folder), cols=point, dedup=MESSAGE_ID, lead_col="ts_ms")
    first, end = F.floor(F.col("prev_ts_ms") / step_ms) + 1, F.ceil(F.col("ts_ms") / step_ms)
    between = F.when((first < end) & (F.col("ts_ms") - F.col("prev_ts_ms") <= longest_gap_ms), F.sequence(first, end - 1))
    # Of several readings at one full step, the last counts.
    own = (F.col("ts_ms") % step_ms == 0) & ~F.coalesce(F.col("next_ts_ms") == F.col("ts_ms"), F.lit(False))
    steps = F.flatten(F.array_compact(F.array(between, F.when(own, F.array(end)))))
    at = hops.withColumn("step", F.explode(steps)).withColumn("at_ms", F.col("step") * step_ms)
    at = at.withColumn("measured", F.col("at_ms") == F.col("ts_ms"))
    share = (F.col("at_ms") - F.col("prev_ts_ms")) / (F.col("ts_ms") - F.col("prev_ts_ms"))
    way = {c: F.col(c) - F.col(f"prev_{c}") for c in ("lat", "lon", "alt")}
    way["lon"] = round_the_globe(way["lon"])
    there = {c: F.when(F.col("measured"), F.col(c)).otherwise(F.col(f"prev_{c}") + way[c] * share) for c in way}
    there["lon"] = round_the_globe(there["lon"])
    return at.select(*T.BY, "at_ms", *(p.alias(c) for c, p in there.items()), "measured")
