"""Readings: the keyed table of valid position fixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackhop.functions import reversed_time_key

# Message identity and arrival order of the landed topic.
MESSAGE_ID = ("topic", "partition", "offset")
ARRIVAL = ("timestamp", "partition", "offset", "topic")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); relanded copies are dropped.

    Message ids are spread evenly over the shuffle, so this stays balanced
    even when one key or partition carries a large share of the topic.
    """
    return messages.dropDuplicates(list(MESSAGE_ID))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """One row per ``key``: the values of ``cols`` from the row greatest in ``order``.

    Built as a ``max_by`` aggregate, so each task combines its rows before the
    shuffle and a hot key costs one partial row per task.
    """
    key, cols = list(key), [c for c in cols if c not in key]
    win = F.max_by(F.struct(*cols), F.struct(*order)).alias("_w")
    return df.groupBy(*key).agg(win).select(*key, *[F.col("_w")[c].alias(c) for c in cols])


def readings_table(valid: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """The readings table: one row per (user_id, ts_ms), the last arrival winning.

    ``valid`` holds parsed valid readings with their message columns. The
    winner keeps its ``partition`` and ``offset``. ``row_key`` is
    ``<user_id>|<MAX_LONG - ts_ms>``, newest first within a user.
    """
    cols = ["traj_id", "lat", "lon", "alt", "partition", "offset"]
    latest = latest_per_key(valid, ["user_id", "ts_ms"], order, cols)
    return latest.select(
        reversed_time_key(F.col("user_id"), F.col("ts_ms")).alias("row_key"),
        "user_id",
        "traj_id",
        "lat",
        "lon",
        "alt",
        "ts_ms",
        "partition",
        "offset",
    )
