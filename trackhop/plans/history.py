"""The whole movement history from every source, and what it says about trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.operators.parse import INVALID_ALTITUDE, INVALID_ALTITUDE_REASON
from trackhop.operators.readings import MESSAGE_ID
from trackhop.operators.segments import (
    BY_USER_TRAJ,
    TIME_ORDER,
    with_distance,
    with_elapsed,
    with_previous_point,
    within_second,
)
from trackhop.plans import archive as AR
from trackhop.plans import topic as T
from trackhop.sources.tables import stored_readings_typed

FIX = (*BY_USER_TRAJ, "ts_ms")
SOURCES = ("topic", "archive", "store")


def stored_fix_problem() -> Column:
    """Why a stored reading can't join the history; null if it can."""
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    complete = F.col("user_id").isNotNull() & F.col("traj_id").isNotNull() & F.col("ts_ms").isNotNull()
    return F.when(~(complete & finite("lat") & finite("lon")), "incomplete").when(
        F.col("alt") == INVALID_ALTITUDE, INVALID_ALTITUDE_REASON
    )


def all_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (user, trajectory, time) found in the topic, the archive or the readings store.

    The point comes from the first of these sources that has the fix, and there
    from its last message, file line or row key. One aggregate merges all
    copies where they are read, so a fix costs one row per task.
    """
    types = {"priority": "int", "timestamp": "timestamp", "name": "string", "major": "bigint", "minor": "bigint"}
    none = F.lit(None)
    rank = lambda **parts: F.struct(*(parts.get(p, none).cast(t).alias(p) for p, t in types.items()))
    rows = {
        "topic": (
            T.valid_readings(spark, folder),
            rank(priority=F.lit(3), timestamp=F.col("timestamp"), major=F.col("partition"), minor=F.col("offset")),
        ),
        "archive": (
            AR.kept_lines(spark, folder),
            rank(priority=F.lit(2), name=F.col("path"), major=F.col("line_no")),
        ),
        "store": (
            stored_readings_typed(spark, folder).where(stored_fix_problem().isNull()),
            rank(priority=F.lit(1), name=F.col("row_key")),
        ),
    }
    found = reduce(
        DataFrame.unionByName,
        (
            df.select(*FIX, F.struct("lat", "lon", "alt").alias("_point"), order.alias("_rank"), F.lit(name).alias("_source"))
            for name, (df, order) in rows.items()
        ),
    )
    fixes = found.groupBy(*FIX).agg(
        F.max_by("_point", "_rank").alias("_point"), *(F.bool_or(F.col("_source") == s).alias(f"in_{s}") for s in SOURCES)
    )
    return fixes.select(*FIX, "_point.*", *(f"in_{s}" for s in SOURCES))


def with_hops(fixes: DataFrame) -> DataFrame:
    """Add each fix's hop from the one before it in its trajectory; the first pairs with itself."""
    paired = with_elapsed(with_distance(with_previous_point(fixes, order=("ts_ms",))))
    return paired.select(*fixes.columns, "prev_ts_ms", "distance_m", "elapsed_ms")


def full_history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Every fix that survives in any source, once, with its hop from the previous fix."""
    return with_hops(all_fixes(spark, folder))


def area_cell(lat: str, lon: str, per_degree: int) -> Column:
    """The map cell of a point, ``per_degree`` cells to a degree; longitudes wrap around."""
    row, column = (F.floor(F.col(c) * F.lit(float(per_degree))) for c in (lat, lon))
    return F.struct(row.alias("lat"), F.pmod(column, F.lit(360 * per_degree)).alias("lon"))


def origin_destination_flows(spark: SparkSession, folder: str, per_degree: int = 10) -> DataFrame:
    """Trips between areas: how many, by how many users, their mean length and duration.

    A trip is a trajectory; it leads from the cell of its first reading to that
    of its last. Ends and totals come from one aggregate over paired readings.
    """
    paired = with_previous_point(T.valid_readings(spark, folder), dedup=MESSAGE_ID, lead_col="ts_ms")
    hops = with_elapsed(with_distance(paired)).withColumn("_cell", area_cell("lat", "lon", per_degree))
    at = F.struct(*TIME_ORDER)
    trips = hops.groupBy(*BY_USER_TRAJ).agg(
        F.min_by("_cell", at).alias("_from"),
        F.max_by("_cell", at).alias("_to"),
        # As in the segments table, only the last of several readings in one second counts.
        F.sum(F.when(within_second(), 0.0).otherwise(F.col("distance_m"))).alias("_distance"),
        F.sum("elapsed_ms").alias("_duration"),
    )
    ends = [F.col(f"_{end}")[c].alias(f"{end}_{c}") for end in ("from", "to") for c in ("lat", "lon")]
    return trips.groupBy(*ends).agg(
        F.count("*").alias("n_trips"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("_distance").alias("mean_distance_m"),
        F.avg("_duration").alias("mean_duration_ms"),
    )
