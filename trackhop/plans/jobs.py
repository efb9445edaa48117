"""Jobs that write their tables: what a scheduler runs.

Each job writes to paths its caller names and returns them. The query
functions in the other plan modules return the same results as DataFrames.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.functions import field, reversed_time_key, split_fields, utc_day
from trackhop.operators.readings import MESSAGE_ID, latest_per_key
from trackhop.operators.scan import rank_within
from trackhop.operators.upsert import upsert
from trackhop.plans import archive as AR
from trackhop.plans import history as H
from trackhop.plans import maintenance as M
from trackhop.plans import store as S
from trackhop.plans import topic as T
from trackhop.session import checkpointed, new_run_dir
from trackhop.sinks.archive import write_track_files
from trackhop.sinks.feed import as_messages, feed_folder_name, read_feed, stream_feed, write_feed
from trackhop.sinks.kafka import publish_topic
from trackhop.sinks.keyed import write_keyed
from trackhop.sinks.versioned import committed_versions, read_latest, version_path, write_changes, write_version
from trackhop.sources.archive import HEADER_LINES, USER_FOLDER, user_number
from trackhop.sources.tables import feed_messages, stored_readings, stored_segments, table_path, track_files
from trackhop.streaming.ingest import IngestRun, read_segments, start_ingest


def run_topic_batch(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Topic to tables in one batch: readings, segments and rejects."""
    paths = {k: f"{out}/{k}" for k in ("readings", "segments", "rejects")}
    T.topic_batch_readings(spark, folder).write.mode("errorifexists").parquet(paths["readings"])
    T.topic_batch_segments(spark, folder).write.mode("errorifexists").parquet(paths["segments"])
    T.topic_quarantine(spark, folder).write.mode("errorifexists").parquet(paths["rejects"])
    return paths


def user_bounds(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Smallest and greatest numeric user folder of the archive (paths only are read)."""
    u = track_files(spark, folder).select(user_number("path").alias("u"))
    row = u.agg(F.min("u").alias("lo"), F.max("u").alias("hi")).first()
    return int(row["lo"]), int(row["hi"])


def run_archive_feed(
    spark: SparkSession, folder: str, out: str, first: int | None = None, last: int | None = None
) -> dict[str, str]:
    """Archive to feed: the ordered feed folder ``<first>-<last>.pltdata`` and the rejects."""
    if first is None or last is None:
        lo, hi = user_bounds(spark, folder)
        first = lo if first is None else first
        last = hi if last is None else last
    feed_path = f"{out}/{feed_folder_name(first, last)}"
    write_feed(AR.archive_to_feed(spark, folder, first, last), feed_path)
    rejects = f"{out}/rejects-{first:03d}-{last:03d}"
    AR.archive_rejects(spark, folder, first, last).write.mode("errorifexists").parquet(rejects)
    return {"feed": feed_path, "rejects": rejects}


def run_archive_segments(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Archive straight to the segments table, with the rejected lines."""
    paths = {"segments": f"{out}/segments", "rejects": f"{out}/rejects"}
    AR.archive_batch_segments(spark, folder).write.mode("errorifexists").parquet(paths["segments"])
    AR.archive_rejects(spark, folder).write.mode("errorifexists").parquet(paths["rejects"])
    return paths


def run_topic_to_feed(spark: SparkSession, folder: str, path: str) -> str:
    """Export the topic's valid readings as one ordered feed folder."""
    return write_feed(T.topic_to_feed(spark, folder), path)


def compact_segments_store(spark: SparkSession, folder: str, path: str | None = None, ranges: int = 5) -> DataFrame:
    """Rewrite the segments store into a new table of ``ranges`` contiguous key ranges.

    Writes to ``path`` (a fresh folder below the checkpoint root when not
    given), failing if it exists, and returns the new table as read back.
    """
    path = path or new_run_dir(spark, "segments-compacted")
    typed = S.stored_segments_typed(spark, folder).drop("alt")
    write_keyed(typed, path, "row_key", ranges)
    return spark.read.parquet(path).select(*typed.columns, F.col("key_range").cast("int"))


def bulk_load_archive_readings(spark: SparkSession, folder: str, out: str | None = None, ranges: int = 5) -> DataFrame:
    """Load the whole archive into a new readings table keyed by user and time, in ``ranges`` key ranges.

    Writes ``readings`` and ``rejects`` (lines set aside, with a reason) below ``out``, a fresh
    folder below the checkpoint root when not given, failing if they exist. Returns the
    readings as read back. Bounds on both ``user_id`` and ``ts_ms`` let a read skip files.
    """
    out = out or new_run_dir(spark, "archive-readings")
    parsed = checkpointed(AR.parsed_lines(spark, folder))
    kept = parsed.where("reason IS NULL")
    latest = latest_per_key(kept, ["user_id", "ts_ms"], ["traj_id", "path", "line_no"], ["traj_id", "lat", "lon", "alt"])
    readings = latest.select(reversed_time_key(F.col("user_id"), F.col("ts_ms")).alias("row_key"), *S.READINGS_OUT[1:])
    write_keyed(checkpointed(readings), f"{out}/readings", ("user_id", "ts_ms"), ranges)
    rejected = parsed.where("reason IS NOT NULL").select("path", "line_no", "line", "reason")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/readings").select(*S.READINGS_OUT, F.col("key_range").cast("int"))


def unarchived_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid messages whose fix no archive file has, with the ``reason`` why one can't become a file's line."""
    fix = [*T.BY, "ts_ms"]
    archived = AR.kept_lines(spark, folder).select(*fix).distinct()
    reason = F.when(~F.col("user_id").rlike(r"\A[0-9]+\z"), "user_is_no_folder").when(
        ~F.col("traj_id").rlike(r"\A[0-9]{14}\z"), "trajectory_is_no_file_name"
    )
    # Only what a saved or set-aside line needs is shuffled.
    messages = T.distinct_valid(spark, folder).select(*MESSAGE_ID, "line", *fix)
    return messages.join(archived, fix, "left_anti").withColumn("reason", reason)


def topic_to_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the fixes that only the topic holds as new track files; returns their lines.

    Writes the files below ``out`` (a fresh folder below the checkpoint root when not
    given) as ``archive/<user>/Trajectory/<file>``, one for each trajectory, and
    leaves files that are there unchanged. A folder of this run's own beside them
    lists the new files in ``saved`` and, with a reason, the messages that fit no
    file in ``set_aside``.
    """
    out = out or new_run_dir(spark, "saved-tracks")
    run = uuid.uuid4().hex[:12]
    missing = checkpointed(unarchived_fixes(spark, folder))
    aside = missing.where("reason IS NOT NULL").select(*MESSAGE_ID, "line", "reason")
    aside.write.parquet(f"{out}/run-{run}/set_aside")
    fields = split_fields(F.col("line"))
    line = F.concat_ws(",", *(field(fields, i) for i in range(2, 9)))
    fixes = missing.where("reason IS NULL").select(*T.BY, line.alias("line"), "ts_ms").distinct()
    ranked = rank_within(fixes, T.BY, ("ts_ms", "line"), "place")
    lines = checkpointed(ranked.select(*T.BY, (F.col("place") + HEADER_LINES).alias("line_no"), "line", "ts_ms"))
    write_track_files(lines, out, run).write.parquet(f"{out}/run-{run}/saved")
    return lines


def publish_archive(spark: SparkSession, folder: str, servers: str, topic: str) -> None:
    """Publish the archive's kept lines to a Kafka topic, keyed by trajectory and in time order."""
    publish_topic(AR.archive_to_topic(spark, folder), servers, topic)


def publish_rekeyed(spark: SparkSession, folder: str, servers: str, topic: str) -> None:
    """Publish the landed topic's valid readings to another topic, keyed by trajectory."""
    publish_topic(T.rekey_topic(spark, folder), servers, topic)


def run_archive_by_user(spark: SparkSession, folder: str, out: str) -> str:
    """Copy the track-file table into ``out`` with a folder for each user.

    Archive jobs on ``out`` then open only the folders of the users they are asked for.
    """
    path = table_path(out, "track_files")
    files = track_files(spark, folder).withColumn(USER_FOLDER, user_number("path"))
    # A user with many files is written by several tasks.
    files.repartitionByRange(USER_FOLDER, "path").write.mode("errorifexists").partitionBy(USER_FOLDER).parquet(path)
    return path


def feed_files_stream_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments from a stream of feed files: the archive's feed, read as it lands."""
    root = new_run_dir(spark, "feed-stream")
    run_archive_feed(spark, folder, f"{root}/incoming")
    run = IngestRun(out=f"{root}/tables", checkpoint=f"{root}/checkpoints")
    q = start_ingest(as_messages(stream_feed(spark, f"{root}/incoming")), run)
    q.awaitTermination()
    seg = read_segments(spark, run.out)
    return seg.select(
        "row_key", "user_id", "traj_id", "prev_lat", "prev_lon", "lat", "lon", "prev_ts_ms", "ts_ms",
        "distance_m", "elapsed_ms", F.col("offset").alias("position"),
    )


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of the feed files in ``folder``: (path, position, line), lines as written."""
    return read_feed(spark, folder)


def run_history_rebuild(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Rebuild readings and segments from all sources, setting rejected rows aside with a reason."""
    names = ("readings", "segments", "rejected_lines", "rejected_messages", "rejected_stored_readings")
    paths = {k: f"{out}/{k}" for k in names}
    H.all_fixes(spark, folder).write.mode("errorifexists").parquet(paths["readings"])
    stored = S.stored_readings_typed(spark, folder).withColumn("reason", H.stored_fix_problem())
    tables = {
        "segments": H.with_hops(spark.read.parquet(paths["readings"])),
        "rejected_lines": AR.archive_rejects(spark, folder),
        "rejected_messages": T.topic_quarantine(spark, folder),
        "rejected_stored_readings": stored.where("reason IS NOT NULL"),
    }
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(paths[name])
    return paths


def _run_upsert(old: DataFrame, new: DataFrame, store_root: str, batch_id: int) -> list[int]:
    spark = old.sparkSession
    done = committed_versions(spark, store_root)
    if batch_id not in done:
        if done and batch_id < done[-1]:
            raise ValueError(f"batch {batch_id} comes before the committed batch {done[-1]}")
        if done:
            write_changes(new, store_root, batch_id)
        else:
            write_version(upsert(old, new, "row_key", origin=None), store_root, batch_id)
    return committed_versions(spark, store_root)


def run_readings_upsert(spark: SparkSession, folder: str, store_root: str, batch_id: int) -> list[int]:
    """Merge the topic's readings into the readings store as version ``batch_id`` of ``store_root``.

    The first batch writes the store in ``folder`` with its rows merged in. Later
    ones write their own rows only, and readers merge them. A batch id that is
    committed already changes nothing. Returns the committed versions.
    """
    old = S.stored_readings_typed(spark, folder).select(*S.READINGS_OUT)
    return _run_upsert(old, S.new_readings(spark, folder), store_root, batch_id)


def run_segments_upsert(spark: SparkSession, folder: str, store_root: str, batch_id: int) -> list[int]:
    """As :func:`run_readings_upsert`, for the topic's segments and the segments store."""
    old = S.stored_segments_typed(spark, folder).select(*S.SEGMENTS_OUT)
    return _run_upsert(old, S.new_segments_by_store_key(spark, folder), store_root, batch_id)


def run_user_backfill(spark: SparkSession, folder: str, store_root: str, version: int) -> str:
    """Write the segments store with the users found again as version ``version`` of ``store_root``."""
    found = M.with_found_users(stored_segments(spark, folder), stored_readings(spark, folder))
    return write_version(found.drop("status"), store_root, version)


def run_daily_upsert(spark: SparkSession, folder: str, store_root: str) -> list[int]:
    """Load the topic into the readings store one UTC day at a time.

    Version 0 is the store as it is. The rows of each day not yet loaded are
    written as the next one, and ``days`` below the store names each
    version's day and how many messages it had. A rerun resumes after the last
    committed day, and loads a day again if it has more messages by then. A day
    that lands after later ones is loaded too; where a later day has the same
    row key, that day's reading stays.
    """
    write_version(S.stored_readings_typed(spark, folder).select(*S.READINGS_OUT), store_root, 0)
    log = f"{store_root.rstrip('/')}/days"
    versions = committed_versions(spark, store_root)
    logged = [version_path(log, v) for v in versions[1:]]
    log_schema = "day date, messages bigint"
    log_rows = spark.read.schema(log_schema).parquet(*logged).groupBy("day").agg(F.max("messages")).collect() if logged else []
    loaded = {day: messages or 0 for day, messages in log_rows}
    sent = feed_messages(spark, folder).groupBy(utc_day(F.unix_millis("timestamp")).alias("day")).count()
    landed = {day: messages for day, messages in sent.collect()}
    for day in sorted(day for day, messages in landed.items() if messages > loaded.get(day, 0)):
        version = committed_versions(spark, store_root)[-1] + 1
        new = S.day_readings(S.daily_batches(spark, folder, [day, *(d for d in loaded if d > day)]))
        # The day is named first: it counts once its version is committed.
        spark.createDataFrame([(day, landed[day])], log_schema).write.mode("overwrite").parquet(version_path(log, version))
        write_changes(new, store_root, version)
        loaded[day] = landed[day]
    return committed_versions(spark, store_root)


def daily_loaded_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings store after :func:`run_daily_upsert` has committed every day to a new store."""
    store_root = new_run_dir(spark, "daily_upsert")
    run_daily_upsert(spark, folder, store_root)
    return read_latest(spark, store_root).select(*S.READINGS_OUT)
