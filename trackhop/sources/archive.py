"""The track-file archive: ``archive/<user>/Trajectory/<file>``.

A track file has 6 header lines, then one fix per line: latitude, longitude,
an unused 0, altitude, a fractional day number, date and time. The user is the
folder name (leading zeros matter) and the trajectory id is the first 14
characters of the file name. Files can be read from a folder tree or from a
table that holds each file's path and content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.functions import strip_ws

HEADER_LINES = 6
# Path layout of a track file, relative to the archive root.
PATH_RE = r"(^|/)archive/([^/]+)/Trajectory/([^/]+)$"
# Partition column of a track-file table with a folder for each user.
USER_FOLDER = "user_number"


def user_folder_glob(first: int, last: int) -> str:
    """Glob alternatives for user folders ``first..last``, zero-padded to 3 digits."""
    return "{" + ",".join(f"{u:03d}" for u in range(first, last + 1)) + "}"


def read_archive_files(
    spark: SparkSession, root: str, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Read whole track files below ``root`` as (path, content).

    With a user range, the path glob names only the requested folders, so no
    other folder is listed or opened. Each file is one row.
    """
    users = "*" if first is None or last is None else user_folder_glob(first, last)
    pattern = f"{root.rstrip('/')}/archive/{users}/Trajectory/*"
    df = spark.read.text(pattern, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def user_number(path_col: str) -> Column:
    """The user folder of a track file's path, as a number."""
    return F.regexp_extract(F.col(path_col), PATH_RE, 2).try_cast("bigint")


def in_user_range(files: DataFrame, first: int | None, last: int | None) -> Column:
    """Predicate: a file's user, as a number, lies in [first, last].

    In a table with a folder for each user, other folders are then not opened.
    """
    user = F.col(USER_FOLDER) if USER_FOLDER in files.columns else user_number("path")
    pred = F.lit(True)
    if first is not None:
        pred = pred & (user >= F.lit(first))
    if last is not None:
        pred = pred & (user <= F.lit(last))
    return pred


def archive_lines(files: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Every data line of the chosen files, tagged with its user and trajectory.

    Drops the 6 header lines, strips one trailing carriage return and skips
    empty or all-space lines. ``line_no`` counts lines of the file from 1,
    header included. ``line`` is the raw data line; ``feed`` prefixes it with
    the user and trajectory id to form a 9-field feed line.
    """
    f = files.filter(F.col("path").rlike(PATH_RE))
    if first is not None or last is not None:
        f = f.filter(in_user_range(files, first, last))
    exploded = f.select(
        "path",
        F.regexp_extract("path", PATH_RE, 2).alias("user_id"),
        F.substring(F.regexp_extract("path", PATH_RE, 3), 1, 14).alias("traj_id"),
        F.posexplode(F.split(F.col("content"), "\n", -1)).alias("pos", "raw"),
    )
    lines = exploded.filter(F.col("pos") >= HEADER_LINES).select(
        "path",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "user_id",
        "traj_id",
        F.regexp_replace("raw", "\r$", "").alias("line"),
    )
    lines = lines.filter(F.length(strip_ws(F.col("line"))) > 0)
    return lines.withColumn("feed", F.concat_ws(",", "user_id", "traj_id", "line"))
