"""Feed folders: a time-ordered feed of 9-field lines as plain text parts.

A feed is written as a folder ``<first>-<last>.pltdata`` of blocks. Block
``start=<p>`` holds the lines at positions ``p, p+1, ...`` in order, in a
single text file written by one task, so the position of every line can be
recovered from its block and its place in the file. Blocks are bounded in
size; nothing passes through one task but a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.functions import strip_ws
from trackhop.session import stream_session

FEED_SUFFIX = ".pltdata"
DEFAULT_BLOCK_LINES = 200_000


def feed_folder_name(first: str | int, last: str | int) -> str:
    """``<first>-<last>.pltdata`` with user numbers zero-padded to 3 digits."""

    def fmt(u: str | int) -> str:
        return f"{u:03d}" if isinstance(u, int) else str(u)

    return f"{fmt(first)}-{fmt(last)}{FEED_SUFFIX}"


def write_feed(feed: DataFrame, path: str, block_lines: int = DEFAULT_BLOCK_LINES) -> str:
    """Write ``feed`` (``position``, ``line``) as an ordered feed folder; fail if it exists."""
    start = (F.floor((F.col("position") - 1) / F.lit(block_lines)) * F.lit(block_lines) + 1).cast("bigint")
    blocks = feed.select("position", "line", start.alias("start")).repartition("start")
    ordered = blocks.sortWithinPartitions("start", "position").select("line", "start")
    ordered.write.mode("errorifexists").option("maxRecordsPerFile", 0).partitionBy("start").text(path)
    return path


def feed_lines(files: DataFrame) -> DataFrame:
    """Lines of whole feed files (``path``, ``content``) with their feed position.

    Empty lines are skipped. Files of a block folder ``start=<p>`` number
    their lines from ``p``; other files number them from 1.
    """
    start = F.coalesce(F.regexp_extract("path", r"start=([0-9]+)", 1).try_cast("bigint"), F.lit(1))
    ex = files.select("path", start.alias("_start"), F.posexplode(F.split("content", "\n", -1)).alias("_i", "raw"))
    ex = ex.withColumn("line", F.regexp_replace("raw", "\r$", ""))
    ex = ex.filter(F.length(strip_ws(F.col("line"))) > 0)
    return ex.select("path", (F.col("_start") + F.col("_i")).alias("position"), "line")


def _files(df: DataFrame) -> DataFrame:
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed file or folder named ``*.pltdata*`` directly in ``folder``."""
    df = spark.read.option("recursiveFileLookup", "true").text(f"{folder.rstrip('/')}/*{FEED_SUFFIX}*", wholetext=True)
    return feed_lines(_files(df))


def stream_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New feed files below ``folder`` as a stream of (path, position, line)."""
    r = stream_session(spark).readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    df = r.text(f"{folder.rstrip('/')}/*{FEED_SUFFIX}*", wholetext=True)
    return feed_lines(_files(df))


def as_messages(lines: DataFrame) -> DataFrame:
    """Feed lines as Kafka-shaped rows whose arrival order is feed position.

    The feed folder is the topic and the position the offset, so a file that
    is picked up again yields the same message ids and is dropped as a copy.
    """
    feed_name = F.regexp_extract("path", r"([^/]*\.pltdata[^/]*)", 1)
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("line", "UTF-8").alias("value"),
        feed_name.alias("topic"),
        F.lit(0).alias("partition"),
        F.col("position").alias("offset"),
        F.lit(0).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
