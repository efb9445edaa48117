"""Jobs over the two keyed stores: typed reads, key scans, audits, upserts.

Key filters are plain comparisons on the string row key, so they reach the
Parquet scan as pushed filters. Upserts write a new version of a table and
never change the one being read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.functions import MAX_LONG, haversine_m, reversed_time_key, utc_day
from trackhop.operators import analytics as A
from trackhop.operators import keyed as K
from trackhop.operators.parse import parse_messages
from trackhop.operators.readings import distinct_messages, latest_per_key
from trackhop.operators.scan import rank_within
from trackhop.operators.segments import elapsed_ms
from trackhop.operators.upsert import upsert
from trackhop.plans import topic as T
from trackhop.sources.tables import (
    feed_messages,
    readings_typed,
    segments_typed,
    stored_readings,
    stored_segments,
)

DAY_MS = 86_400_000
READINGS_OUT = ("row_key", "user_id", "traj_id", "lat", "lon", "alt", "ts_ms")
SEGMENTS_OUT = (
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
)

# Default key range scanned when the caller names none: every row key of
# users '001' up to, not including, '002'.
DEFAULT_RANGE = K.KeyRange(K.Bound("001|", True), K.Bound("002|", False))


def stored_readings_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Readings store under our names; FLOAT widened exactly; nothing filtered."""
    return readings_typed(stored_readings(spark, folder))


def stored_segments_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Segments store under our names, lat/lon swap undone, absent ``alt`` null."""
    return segments_typed(stored_segments(spark, folder))


# ------------------------------------------------------------- key scans


def store_key_range(spark: SparkSession, folder: str, r: K.KeyRange = DEFAULT_RANGE) -> DataFrame:
    """Readings-store rows whose row key lies in ``r``."""
    return K.key_range(stored_readings(spark, folder), "rowkey", r)


def _first_key_part(df: DataFrame) -> str | None:
    """Leading part of the smallest row key; only the key column is read."""
    row = df.agg(F.min("rowkey").alias("k")).first()
    return None if row is None or row["k"] is None else row["k"].split("|", 1)[0]


def store_key_lookup(
    spark: SparkSession, folder: str, value: str | None = None, mode: str = "prefix"
) -> DataFrame:
    """Readings-store rows by exact key or by user id (the key's leading part).

    Without ``value``, the user of the smallest row key is fetched.
    """
    df = stored_readings(spark, folder)
    if value is None:
        value = _first_key_part(df) or ""
    return K.key_lookup(df, "rowkey", value, mode)


# Default union scanned when the caller names none: one closed and one
# half-open range, plus single keys (one of which matches no row).
DEFAULT_RANGES = (
    K.KeyRange(K.Bound("000|", True), K.Bound("000|9223370260", False)),
    K.KeyRange(K.Bound("002|9223370258", False), K.Bound("002|9223370262", True)),
)
DEFAULT_KEYS = ("001|9223370261000000807", "no-such-key")


def store_key_ranges_any(
    spark: SparkSession,
    folder: str,
    ranges: Sequence[K.KeyRange] = DEFAULT_RANGES,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Readings-store rows in any range or equal to any key, each row once."""
    return K.key_ranges_any(stored_readings(spark, folder), "rowkey", ranges, keys)


DEFAULT_COMPOSITE = {
    "userid": K.KeyRange(K.Bound("000", True), K.Bound("001", True)),
    "ts": K.KeyRange(K.Bound(1775000000000, True), K.Bound(1778000000000, False)),
}


def store_composite_key_filter(
    spark: SparkSession, folder: str, bounds: dict[str, K.KeyRange] | None = None
) -> DataFrame:
    """Readings-store rows within bounds on both key parts, user and time."""
    return K.composite_key_filter(stored_readings(spark, folder), bounds or DEFAULT_COMPOSITE)


def store_row_count(spark: SparkSession, folder: str, table: str = "stored_readings") -> DataFrame:
    """One row: the table's name and its number of rows."""
    reader = {"stored_readings": stored_readings, "stored_segments": stored_segments}[table]
    return A.row_count(reader(spark, folder)).select(F.lit(table).alias("table_name"), "n")


def store_count_in_range(
    spark: SparkSession, folder: str, column: str = "alt", r: K.KeyRange = DEFAULT_RANGE
) -> DataFrame:
    """One row: non-null values of ``column`` among rows within the key range."""
    return A.count_in_range(stored_readings(spark, folder), column, K.range_predicate("rowkey", r))


# Default columns of the preview: the stored names, unchanged.
PREVIEW_COLUMNS = tuple(
    (c, c) for c in ("trajid", "plat", "plon", "lon", "lat", "dist", "pts", "ts", "tdiffs")
)


def store_preview(
    spark: SparkSession, folder: str, n: int = 2, cols: Sequence[tuple[str, str]] = PREVIEW_COLUMNS
) -> DataFrame:
    """The first ``n`` rows of the segments store in key order."""
    return K.preview(stored_segments(spark, folder), "rowkey", n, cols)


def store_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's stored readings, ranked newest first."""
    ranked = K.newest_first(stored_readings(spark, folder), ["userid"], "ts", "rowkey")
    return ranked.select("userid", "newest_rank", "rowkey", "trajid", "lat", "lon", "alt", "ts")


def trajectory_history(spark: SparkSession, folder: str, traj_id: str | None = None) -> DataFrame:
    """One trajectory id's stored segments, newest first, by the key's leading part.

    Without ``traj_id``, the trajectory of the smallest row key is fetched.
    """
    seg = stored_segments(spark, folder)
    if traj_id is None:
        traj_id = _first_key_part(seg) or ""
    rows = seg.filter(F.col("rowkey").startswith(traj_id + "|"))
    # Newest first; a missing time sorts after every real one.
    rows = rows.withColumn("_neg_ts", F.coalesce(-F.col("ts"), F.lit(MAX_LONG).cast("bigint")))
    ranked = rank_within(rows, [], ["_neg_ts", "rowkey"], "newest_rank")
    return ranked.select(
        "newest_rank", "rowkey", "userid", "plat", "plon", "lon", "lat", "dist", "pts", "ts", "tdiffs"
    )


# ---------------------------------------------------------------- audits


def store_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Readings-store rows whose key parts are missing or disagree with the key."""
    r = stored_readings(spark, folder)
    expected = reversed_time_key(F.col("userid"), F.col("ts"))
    problem = (
        F.when(F.col("userid").isNull(), F.lit("missing_userid"))
        .when(F.col("ts").isNull(), F.lit("missing_ts"))
        .when(~F.col("rowkey").eqNullSafe(expected), F.lit("key_mismatch"))
        .when(F.col("trajid").isNull(), F.lit("missing_trajid"))
        .when(F.col("alt") == F.lit(-777.0), F.lit("invalid_altitude"))
    )
    return r.select("rowkey", problem.alias("problem")).filter(F.col("problem").isNotNull())


def stored_distance_check(spark: SparkSession, folder: str, rel_tol: float = 1e-6) -> DataFrame:
    """Recompute each stored segment's distance and elapsed time and flag disagreements."""
    s = stored_segments(spark, folder).filter(
        F.col("plat").isNotNull()
        & F.col("plon").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("pts").isNotNull()
        & F.col("ts").isNotNull()
    )
    d = haversine_m(
        F.col("plat").cast("double"),
        F.col("plon").cast("double"),
        F.col("lon").cast("double"),
        F.col("lat").cast("double"),
    )
    out = s.select("rowkey", "dist", "tdiffs", d.alias("distance_m"), elapsed_ms(F.col("ts"), F.col("pts")).alias("elapsed_ms"))
    tol = F.lit(rel_tol) * F.greatest(F.lit(1.0), F.col("distance_m"))
    return out.select(
        "rowkey",
        "distance_m",
        "elapsed_ms",
        F.coalesce(F.abs(F.col("dist") - F.col("distance_m")) <= tol, F.lit(False)).alias("dist_ok"),
        F.coalesce(F.col("tdiffs") == F.col("elapsed_ms"), F.lit(False)).alias("tdiffs_ok"),
    )


def readings_user_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trajectories and collection period of every user in the readings store."""
    return stored_readings(spark, folder).groupBy(F.col("userid").alias("user_id")).agg(
        F.count_distinct("trajid").alias("n_trajectories"),
        F.min("ts").alias("first_ts_ms"),
        F.max("ts").alias("last_ts_ms"),
    )


# --------------------------------------------------------------- upserts


def new_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's readings table without message columns."""
    return T.topic_batch_readings(spark, folder).select(*READINGS_OUT)


def upsert_readings_store(spark: SparkSession, folder: str) -> DataFrame:
    """The readings store with the topic's readings merged in, new rows winning."""
    return upsert(stored_readings_typed(spark, folder).select(*READINGS_OUT), new_readings(spark, folder), "row_key")


def new_segments_by_store_key(spark: SparkSession, folder: str) -> DataFrame:
    """Topic segments, one per store key (trajectory id, time): greatest (partition, offset) wins."""
    seg = T.topic_batch_segments(spark, folder)
    return latest_per_key(seg, ["row_key"], ["partition", "offset"], [*SEGMENTS_OUT]).select(*SEGMENTS_OUT)


def upsert_segments_store(spark: SparkSession, folder: str) -> DataFrame:
    """The segments store with the topic's segments merged in under the store key."""
    old = stored_segments_typed(spark, folder).select(*SEGMENTS_OUT)
    return upsert(old, new_segments_by_store_key(spark, folder), "row_key")


def daily_batches(spark: SparkSession, folder: str, days: Sequence[date] | None = None) -> DataFrame:
    """Distinct valid messages with ``day``, the UTC date of their send time.

    With ``days``, only messages of these dates are read and parsed.
    """
    landed = feed_messages(spark, folder)
    if days is not None:
        at = lambda day: F.timestamp_millis(F.lit((day - date(1970, 1, 1)).days * DAY_MS))
        sent = F.col("timestamp")
        landed = landed.where(reduce(or_, ((sent >= at(d)) & (sent < at(d + timedelta(days=1))) for d in days)))
    v = distinct_messages(parse_messages(landed).where("reason IS NULL"))
    return v.withColumn("day", utc_day(F.unix_millis(F.col("timestamp"))))


def day_readings(batch: DataFrame) -> DataFrame:
    """One day's readings: per (user_id, ts_ms) the greatest (timestamp, partition, offset)."""
    latest = latest_per_key(
        batch, ["user_id", "ts_ms"], ["timestamp", "partition", "offset"], ["traj_id", "lat", "lon", "alt"]
    )
    return latest.select(reversed_time_key(F.col("user_id"), F.col("ts_ms")).alias("row_key"), *READINGS_OUT[1:])


def store_topic_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Per row key of either side: store_only, topic_only, same or changed."""
    old = stored_readings_typed(spark, folder).alias("o")
    new = new_readings(spark, folder).withColumns(
        {c: F.col(c).cast("float").cast("double") for c in ("lat", "lon", "alt")}
    ).alias("n")
    j = old.join(new, F.col("o.row_key") == F.col("n.row_key"), "full_outer")
    same = F.lit(True)
    for c in ("traj_id", "lat", "lon", "alt", "ts_ms", "user_id"):
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    status = (
        F.when(F.col("n.row_key").isNull(), F.lit("store_only"))
        .when(F.col("o.row_key").isNull(), F.lit("topic_only"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return j.select(F.coalesce(F.col("n.row_key"), F.col("o.row_key")).alias("row_key"), status.alias("status"))
