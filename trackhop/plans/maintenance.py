"""Repairs of the stored tables: missing users found again, one person's data erased."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.functions import decode_utf8, strip_ws
from trackhop.session import new_run_dir
from trackhop.sources.tables import stored_readings, stored_segments, table_path

ERASED_TABLES = ("track_files", "feed_messages", "stored_readings", "stored_segments")


def key_id(key: str) -> Column:
    """The part of a row key before its first ``|``."""
    return F.substring_index(key, "|", 1)


def key_time(key: str) -> Column:
    """The part of a row key after its first ``|``."""
    return F.regexp_extract(key, r"(?s)\|(.*)", 1)


def _only_user(name: str) -> Column:
    """The user of a group if it has exactly one, else null."""
    return F.when(F.min("_user") == F.max("_user"), F.min("_user")).alias(name)


def with_found_users(segments: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored segments with missing ``userid`` values filled in, and a ``status``.

    A segment's user is the only one with stored readings of its trajectory.
    If there are several, it is the only one with a reading at the segment's
    time and current point. ``status`` is 'kept', 'filled' or 'unknown'.

    Readings are reduced to one row per trajectory and per point before the
    joins, so a join adds no rows. Segments that have a user take no part.
    """
    owned = readings.select("trajid", key_id("rowkey").alias("_user"), key_time("rowkey").alias("_time"), "lat", "lon")
    by_track = owned.groupBy(F.col("trajid").alias("_track")).agg(
        _only_user("_only"), (F.min("_user") != F.max("_user")).alias("_shared")
    )
    by_point = owned.groupBy(
        F.col("trajid").alias("_track"), "_time", F.col("lat").alias("_lat"), F.col("lon").alias("_lon")
    ).agg(_only_user("_here"))
    # The store holds the current latitude in ``lon`` and the longitude in ``lat``.
    missing = segments.where("userid IS NULL").withColumns(
        {"_track": key_id("rowkey"), "_time": key_time("rowkey"), "_lat": F.col("lon"), "_lon": F.col("lat")}
    )
    found = missing.join(by_track, "_track", "left").join(by_point, ["_track", "_time", "_lat", "_lon"], "left")
    found = found.withColumn("userid", F.when(F.col("_shared"), F.col("_here")).otherwise(F.col("_only")))
    status = F.when(F.col("userid").isNull(), "unknown").otherwise("filled")
    kept = segments.where("userid IS NOT NULL").withColumn("status", F.lit("kept"))
    return kept.unionByName(found.select(*segments.columns, status.alias("status")))


def backfill_segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored segment's user, missing ones found in the readings store."""
    found = with_found_users(stored_segments(spark, folder), stored_readings(spark, folder))
    return found.select("rowkey", F.col("userid").alias("user_id"), "status")


def without_user(tables: dict[str, DataFrame], user: str) -> dict[str, DataFrame]:
    """The four tables without the rows that hold ``user``'s positions.

    Segments go by trajectory: tracks of several users that share an id were
    chained in the store, so other users' rows there can hold this user's points.
    """
    files, messages, readings, segments = (tables[t] for t in ERASED_TABLES)
    other = lambda *signs: ~reduce(Column.__or__, (F.coalesce(s, F.lit(False)) for s in signs))
    own_key = lambda key: F.col(key).startswith(f"{user}|")
    own_reading = other(F.col("userid") == user, own_key("rowkey"))
    tracks = (
        readings.where(~own_reading)
        .select(F.col("trajid").alias("_track"))
        .union(segments.where(F.col("userid") == user).select(key_id("rowkey")))
        .distinct()
    )
    sender = strip_ws(F.substring_index(decode_utf8(F.col("value")), ",", 1))
    return {
        "track_files": files.where(other(F.regexp_extract("path", r"(^|/)archive/([^/]+)/", 2) == user)),
        "feed_messages": messages.where(
            other(sender == user, decode_utf8(F.col("key")).startswith(f"{user}|"))
        ),
        "stored_readings": readings.where(own_reading),
        "stored_segments": segments.where(other(F.col("userid") == user)).join(
            tracks, key_id("rowkey") == F.col("_track"), "left_anti"
        ),
    }


def erase_user_data(spark: SparkSession, folder: str, user: str = "001", out: str | None = None) -> DataFrame:
    """Write the archive, the topic and both stores anew without ``user``'s data.

    The tables go to ``out`` (a fresh folder below the checkpoint root when not
    given), failing if they exist; those in ``folder`` stay as they are. Returns
    the number of rows removed and kept per table, taken from the file footers.
    """
    out = out or new_run_dir(spark, "erased")
    tables = {t: spark.read.parquet(table_path(folder, t)) for t in ERASED_TABLES}
    reports = []
    for name, kept in without_user(tables, user).items():
        path = table_path(out, name)
        kept.write.mode("errorifexists").parquet(path)
        total = tables[name].agg(F.count("*").alias("n_total"))
        left = spark.read.parquet(path).agg(F.count("*").alias("n_kept"))
        # One row each.
        both = total.crossJoin(left)
        reports.append(both.select(F.lit(name).alias("table_name"), (F.col("n_total") - F.col("n_kept")).alias("n_removed"), "n_kept"))
    return reduce(DataFrame.unionByName, reports)
