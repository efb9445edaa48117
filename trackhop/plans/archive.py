"""Batch jobs over the track-file archive (``track_files``).

The archive is merged into one time-ordered feed of 9-field lines, with every
rejected data line kept with a reason, or turned straight into segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.functions import field, split_fields, strict_utc_millis
from trackhop.operators.parse import parse_lines
from trackhop.operators.scan import global_rank, rank_within
from trackhop.operators.segments import segments_table
from trackhop.plans import topic as T
from trackhop.sources.archive import archive_lines
from trackhop.sources.tables import track_files

FEED_ORDER = ("ts_ms", "user_id", "traj_id", "path", "line_no")


def parsed_lines(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Data lines of the chosen users' files, parsed from their feed form."""
    lines = archive_lines(track_files(spark, folder), first, last)
    parsed = parse_lines(lines.withColumnRenamed("user_id", "_u").withColumnRenamed("traj_id", "_t"), "feed")
    # The user and trajectory come from the path; keep those, not the re-parsed fields.
    return parsed.drop("user_id", "traj_id").withColumnsRenamed({"_u": "user_id", "_t": "traj_id"})


def kept_lines(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Valid archive lines."""
    return parsed_lines(spark, folder, first, last).filter(F.col("reason").isNull())


def archive_to_feed(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Kept lines as one feed ordered by (ts_ms, user, trajectory, path, line number)."""
    kept = kept_lines(spark, folder, first, last).select(
        F.col("feed").alias("line"), "user_id", "traj_id", "ts_ms", "path", "line_no"
    )
    ranked = global_rank(kept, FEED_ORDER, "position")
    return ranked.select("position", "line", "user_id", "traj_id", "ts_ms")


def archive_rejects(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Every malformed or invalid data line with its file, line number and reason."""
    p = parsed_lines(spark, folder, first, last).filter(F.col("reason").isNotNull())
    return p.select("path", "line_no", "line", "reason")


def archive_to_topic(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Kept lines as messages keyed by trajectory, numbered within each key in feed order."""
    kept = kept_lines(spark, folder, first, last).select(
        F.concat_ws("|", "user_id", "traj_id").alias("key"),
        F.col("feed").alias("value"),
        "ts_ms",
        "path",
        "line_no",
    )
    ranked = rank_within(kept, ["key"], ("ts_ms", "path", "line_no"), "key_seq")
    return ranked.select("key", "value", "key_seq")


def archive_batch_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments straight from the archive, one batch job, no feed or stream."""
    kept = kept_lines(spark, folder)
    return segments_table(kept, order=("ts_ms", "path", "line_no"), dedup=None, keep=("path", "line_no"))


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch milliseconds of every data line's date and time, strictly in UTC."""
    lines = archive_lines(track_files(spark, folder))
    f = split_fields(F.col("line"))
    out = lines.select("path", "line_no", field(f, 5).alias("date"), field(f, 6).alias("time"))
    return out.withColumn("ts_ms", strict_utc_millis(F.col("date"), F.col("time")))


def archive_topic_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Trajectories of the archive and the topic side by side, with point counts."""
    a = kept_lines(spark, folder).groupBy("user_id", "traj_id").agg(F.count_distinct("ts_ms").alias("n_archive"))
    t = T.valid_readings(spark, folder).groupBy("user_id", "traj_id").agg(
        F.count_distinct("ts_ms").alias("n_topic")
    )
    j = a.join(t, ["user_id", "traj_id"], "full_outer").select(
        "user_id",
        "traj_id",
        F.coalesce("n_archive", F.lit(0)).alias("n_archive"),
        F.coalesce("n_topic", F.lit(0)).alias("n_topic"),
    )
    status = (
        F.when(F.col("n_archive") == 0, F.lit("topic_only"))
        .when(F.col("n_topic") == 0, F.lit("archive_only"))
        .when(F.col("n_archive") == F.col("n_topic"), F.lit("equal"))
        .otherwise(F.lit("different"))
    )
    return j.withColumn("status", status)

