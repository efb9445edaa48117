"""Batch jobs over the landed topic (``feed_messages``).

Every function takes the folder holding the tables and returns a lazy
DataFrame. The shared steps are: decode each message as UTF-8, parse the
feed line, give malformed and invalid lines a reason, and treat rows repeated
under one (topic, partition, offset) as one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.functions import decode_utf8, utc_day
from trackhop.operators import analytics as A
from trackhop.operators.parse import MALFORMED, feed_line, parse_messages
from trackhop.operators.readings import MESSAGE_ID, distinct_messages, readings_table
from trackhop.operators.scan import global_rank, rank_within, running_count, running_max_before
from trackhop.operators.segments import (
    BY_TRAJ,
    BY_USER_TRAJ,
    arrival_segments,
    segments_table,
    with_distance,
    with_distance_3d,
    with_previous_point,
)
from trackhop.sources.tables import feed_messages

BY = list(BY_USER_TRAJ)
# Keys that the sketch of frequent ones keeps at a time; its error falls with them.
TRACKED_KEYS = 10_000


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row, decoded and parsed, copies included."""
    return parse_messages(feed_messages(spark, folder))


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed valid readings, copies of a message included (callers dedup)."""
    return parsed(spark, folder).filter(F.col("reason").isNull())


def distinct_valid(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid message."""
    return distinct_messages(valid_readings(spark, folder))


# ---------------------------------------------------------------- parsing


def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of every distinct message; unparsable fields are null."""
    p = distinct_messages(parsed(spark, folder))
    return p.select("partition", "offset", "user_id", "traj_id", "lat", "lon", "alt", "ts_ms", "n_fields")


def topic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message that is not a valid reading, with its reason."""
    p = parsed(spark, folder).filter(F.col("reason").isNotNull())
    return distinct_messages(p).select("topic", "partition", "offset", "line", "reason")


def split_valid_substring_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed messages judged by both the substring rule and the altitude rule."""
    p = distinct_messages(parsed(spark, folder).filter(~F.col("reason").eqNullSafe(MALFORMED)))
    return p.select(
        "partition",
        "offset",
        "line",
        (~F.col("line").contains("777")).alias("valid_by_substring"),
        F.col("reason").isNull().alias("valid_by_altitude"),
    )


# ------------------------------------------------------- readings, segments


def topic_batch_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed readings table: one row per (user_id, ts_ms), last arrival wins."""
    return readings_table(valid_readings(spark, folder))


def topic_batch_segments(spark: SparkSession, folder: str) -> DataFrame:
    """One segment per valid reading, paired in time order within (user, trajectory)."""
    return segments_table(valid_readings(spark, folder))


def readings_with_previous_point(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid message with the previous reading of its trajectory in time order."""
    paired = with_previous_point(
        valid_readings(spark, folder),
        BY,
        ("ts_ms", "partition", "offset"),
        cols=("lat", "lon", "ts_ms", "alt"),
        dedup=MESSAGE_ID,
    )
    return paired.select(
        "partition",
        "offset",
        "user_id",
        "traj_id",
        "lat",
        "lon",
        "alt",
        "ts_ms",
        "prev_lat",
        "prev_lon",
        "prev_alt",
        "prev_ts_ms",
        "is_first",
    )


def segments_3d_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Hops whose length includes the height difference (feet to metres)."""
    seg = with_distance_3d(with_distance(readings_with_previous_point(spark, folder)))
    return seg.select(
        "partition", "offset", "user_id", "traj_id", "ts_ms", "distance_m", "climb_m", "distance_3d_m"
    )


def segments_reference_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Segments as the original stream built them.

    Trajectory id alone, arrival order, coordinates rounded to 32-bit floats,
    and the store key (traj_id, ts_ms) where the last arrival overwrites.
    """
    seg = arrival_segments(
        valid_readings(spark, folder), by=BY_TRAJ, key=("traj_id", "ts_ms"), keep=(), coord_type="float"
    )
    return seg.select(
        "row_key",
        "user_id",
        "traj_id",
        *[F.col(c).cast("float").alias(c) for c in ("prev_lat", "prev_lon", "lat", "lon")],
        "prev_ts_ms",
        "ts_ms",
        "distance_m",
        "elapsed_ms",
    )


# ------------------------------------------------------------------ report


def topic_top_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Ten longest trajectories by distance, told apart by user."""
    totals = A.trajectory_distance(topic_batch_segments(spark, folder), BY)
    return A.top_trajectories_by(totals, "distance_m", BY)


def topic_top_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Ten longest-lasting trajectories, told apart by user."""
    totals = A.trajectory_duration(topic_batch_segments(spark, folder), BY)
    return A.top_trajectories_by(totals, "duration_ms", BY)


def topic_top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Ten users with the most distinct trajectories among valid readings."""
    return A.top_users_by_trajectories(A.user_trajectory_count(valid_readings(spark, folder)))


def topic_collection_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: first and last fix time, readings and distinct trajectories."""
    return distinct_valid(spark, folder).groupBy("user_id").agg(
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("traj_id").alias("n_trajectories"),
    )


def trajectory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per trajectory: points, start, end, length, duration and mean speed."""
    s = topic_batch_segments(spark, folder).groupBy(*BY).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("ts_ms").alias("start_ts_ms"),
        F.max("ts_ms").alias("end_ts_ms"),
        F.sum("distance_m").alias("distance_m"),
        F.sum("elapsed_ms").cast("bigint").alias("duration_ms"),
    )
    return s.withColumn(
        "mean_speed_mps",
        F.when(F.col("duration_ms") != 0, F.col("distance_m") / (F.col("duration_ms") / F.lit(1000.0))),
    )


def user_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, moving time and trajectories per user per UTC day of the segment's end."""
    seg = topic_batch_segments(spark, folder).withColumn("day", utc_day(F.col("ts_ms")))
    return seg.groupBy("user_id", "day").agg(
        F.sum("distance_m").alias("distance_m"),
        F.sum("elapsed_ms").cast("bigint").alias("moving_ms"),
        F.count_distinct("traj_id").alias("n_trajectories"),
    )


# ----------------------------------------------------------- data quality


def shared_trajectory_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Trajectory ids used by more than one user."""
    g = distinct_valid(spark, folder).groupBy("traj_id").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.array_sort(F.collect_set("user_id")).alias("users"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return g.filter(F.col("n_users") > 1).select("traj_id", "n_users", "users", "n_readings")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per trajectory, readings that arrived after a later-timed reading, and by how much."""
    v = valid_readings(spark, folder).select(*BY, "ts_ms", "timestamp", "topic", "partition", "offset")
    scanned = running_max_before(
        v, BY, ("timestamp", "partition", "offset"), "ts_ms", "_seen_max", dedup=MESSAGE_ID
    )
    late = F.coalesce(F.col("_seen_max") > F.col("ts_ms"), F.lit(False))
    g = scanned.groupBy(*BY).agg(
        F.sum(late.cast("bigint")).alias("n_late"),
        F.max(F.when(late, F.col("_seen_max") - F.col("ts_ms"))).alias("max_lateness_ms"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return g.filter(F.col("n_late") > 0)


def same_second_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds in which one trajectory has several readings."""
    g = distinct_valid(spark, folder).groupBy(*BY, "ts_ms").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("lat", "lon").alias("n_positions"),
    )
    return g.filter(F.col("n_messages") > 1)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: landed rows, distinct messages, relanded rows, resent lines."""
    line = F.struct("key", "value").alias("line")
    messages = feed_messages(spark, folder).groupBy(*MESSAGE_ID).agg(F.count("*").alias("n_rows"), F.any_value(line).alias("line"))
    lines = messages.groupBy("partition", "line").agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_messages"))
    resent = F.when(F.col("line.value").isNotNull(), F.col("n_messages") - 1).otherwise(0)
    return lines.groupBy("partition").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_messages").alias("n_messages"),
        F.sum(F.col("n_rows") - F.col("n_messages")).alias("n_relanded"),
        F.sum(resent).alias("n_resent"),
    )


def _key_counts(spark: SparkSession, folder: str) -> DataFrame:
    msgs = distinct_messages(feed_messages(spark, folder).select("topic", "partition", "offset", "key"))
    return msgs.withColumn("key", decode_utf8(F.col("key"))).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("partition").alias("n_partitions")
    )


def _with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row total to every row through a constant equi-join key."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")


def message_key_skew(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with most messages, their share and partition spread."""
    counts = _key_counts(spark, folder)
    order = [F.col("n_messages").desc(), F.col("key").asc_nulls_last()]
    top = A.top_k(counts, order, k)
    total = counts.agg(F.sum("n_messages").alias("_total"))
    out = _with_total(top, total)
    return out.select(
        "rank", "key", "n_messages", (F.col("n_messages") / F.col("_total")).alias("share"), "n_partitions"
    )


def approx_heavy_keys(spark: SparkSession, folder: str, min_share: float = 0.0075) -> DataFrame:
    """Keys holding about ``min_share`` of the messages or more, with estimated counts.

    One sketch of frequent items reads the messages once. Its counts are off by
    less than 0.1% of all messages, however many keys there are.
    """
    messages = distinct_messages(feed_messages(spark, folder).select(*MESSAGE_ID, "key"))
    top = F.call_function("approx_top_k", decode_utf8(F.col("key")), F.lit(int(1 / min_share) + 1), F.lit(TRACKED_KEYS))
    found = messages.agg(top.alias("top"), F.count("*").alias("total")).select("total", F.inline("top"))
    return found.where(F.col("count") >= F.col("total") * min_share).select(
        F.col("item").alias("key"), F.col("count").alias("approx_messages")
    )


def approx_trajectories_per_user(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct trajectories per user."""
    return valid_readings(spark, folder).groupBy("user_id").agg(
        F.approx_count_distinct("traj_id", rsd).alias("approx_trajectories")
    )


def approx_daily_active_users(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users with valid readings per UTC day."""
    v = valid_readings(spark, folder).withColumn("day", utc_day(F.col("ts_ms")))
    return v.groupBy("day").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_segment_distance_quantiles(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of segment length per user."""
    seg = topic_batch_segments(spark, folder)
    q = F.percentile_approx("distance_m", [0.5, 0.95], accuracy)
    g = seg.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_segments"), q.alias("_q"))
    return g.select("user_id", "n_segments", F.col("_q")[0].alias("p50_m"), F.col("_q")[1].alias("p95_m"))


# ---------------------------------------------------------------- exports


def topic_to_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages as one time-ordered feed of 9-field lines with positions."""
    v = distinct_valid(spark, folder).select(
        feed_line(F.col("line")).alias("line"), *BY, "ts_ms", "partition", "offset"
    )
    ranked = global_rank(v, ("ts_ms", "user_id", "traj_id", "partition", "offset"), "position")
    return ranked.select("position", "line", *BY, "ts_ms")


def rekey_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages keyed by trajectory, numbered within each key in time order."""
    v = valid_readings(spark, folder).select(
        F.concat_ws("|", *BY).alias("key"),
        feed_line(F.col("line")).alias("value"),
        "ts_ms",
        "timestamp",
        "topic",
        "partition",
        "offset",
    )
    ranked = rank_within(v, ["key"], ("ts_ms", "timestamp", "partition", "offset"), "key_seq", dedup=MESSAGE_ID)
    return ranked.select("key", "value", "key_seq")



# ------------------------------------------------------- movement checks


def segment_speed_outliers(spark: SparkSession, folder: str, max_speed_mps: float = 70.0) -> DataFrame:
    """Segments whose implied speed exceeds ``max_speed_mps``: likely GPS jumps.

    ``speed_mps`` is distance over elapsed time, null when no time elapsed. A
    hop within one second (elapsed 0) is flagged when it is longer than one
    second of travel at the limit.
    """
    seg = topic_batch_segments(spark, folder)
    speed = F.when(F.col("elapsed_ms") > 0, F.col("distance_m") * F.lit(1000.0) / F.col("elapsed_ms"))
    flagged = seg.withColumn("speed_mps", speed).filter(
        (F.col("speed_mps") > F.lit(max_speed_mps))
        | ((F.col("elapsed_ms") == 0) & (F.col("distance_m") > F.lit(max_speed_mps)))
    )
    return flagged.select(
        "user_id", "traj_id", "ts_ms", "prev_ts_ms", "distance_m", "elapsed_ms", "speed_mps", "partition", "offset"
    )


def trajectory_gaps(spark: SparkSession, folder: str, min_gap_ms: int = 300_000) -> DataFrame:
    """Hops of at least ``min_gap_ms`` between consecutive readings: signal loss within a trajectory."""
    seg = topic_batch_segments(spark, folder).filter(F.col("elapsed_ms") >= F.lit(min_gap_ms))
    return seg.select(
        "user_id", "traj_id", "prev_ts_ms", "ts_ms", F.col("elapsed_ms").alias("gap_ms"), "distance_m"
    )


def trajectory_stops(
    spark: SparkSession, folder: str, max_speed_mps: float = 1.0, min_duration_ms: int = 120_000
) -> DataFrame:
    """Stops: runs of consecutive still segments lasting at least ``min_duration_ms``.

    A segment is still when its implied speed is at most ``max_speed_mps``
    (a zero-time hop only when it has zero length). Still segments between
    two moving ones form one stop, from the previous time of its first
    segment to the time of its last; its position is the mean of the points.
    """
    seg = topic_batch_segments(spark, folder)
    still = F.coalesce(
        F.when(F.col("elapsed_ms") > 0, F.col("distance_m") * F.lit(1000.0) / F.col("elapsed_ms") <= F.lit(max_speed_mps)),
        F.col("distance_m") == F.lit(0.0),
    )
    marked = seg.withColumn("_still", still).withColumn("_moving", ~F.col("_still"))
    numbered = running_count(marked, BY, ("ts_ms", "partition", "offset"), "_moving", "_run")
    stops = numbered.filter(F.col("_still")).groupBy(*BY, "_run").agg(
        F.min("prev_ts_ms").alias("start_ts_ms"),
        F.max("ts_ms").alias("end_ts_ms"),
        F.count(F.lit(1)).alias("n_segments"),
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
        F.sum("distance_m").alias("distance_m"),
    )
    stops = stops.withColumn("duration_ms", F.col("end_ts_ms") - F.col("start_ts_ms"))
    return stops.filter(F.col("duration_ms") >= F.lit(min_duration_ms)).select(
        *BY, "start_ts_ms", "end_ts_ms", "duration_ms", "n_segments", "lat", "lon", "distance_m"
    )
