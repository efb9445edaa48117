"""Bulk load of a table split into contiguous key ranges, sorted within each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Pieces per range that are counted to find where the ranges start.
PIECES = 32


def range_starts(df: DataFrame, key: Sequence[str], ranges: int) -> list[Row]:
    """The first key of each range but the first, for ranges of about equal size.

    Only the columns of ``key`` are read. The keys are cut into many more pieces than
    ranges; one row per piece reaches the driver. No range is empty if there are
    at least as many different keys as ranges.
    """
    pieces = df.select(*key).repartitionByRange(PIECES * ranges, *key).groupBy(F.spark_partition_id().alias("piece"))
    sizes = sorted(pieces.agg(F.min(F.struct(*key)).alias("first"), F.count("*").alias("n")).collect(), key=lambda p: p["piece"])
    total, before, starts = sum(p["n"] for p in sizes), 0, []
    for left, piece in zip(range(len(sizes), 0, -1), sizes):
        due = before * ranges >= (len(starts) + 1) * total
        needed = before > 0 and left <= ranges - 1 - len(starts)
        if due or needed:
            starts.append(piece["first"])
        before += piece["n"]
    return starts


def _from(df: DataFrame, key: Sequence[str], start: Row) -> Column:
    """True for rows whose key is ``start`` or comes after it; columns count in their order."""
    first = F.struct(*(F.lit(start[c]).cast(df.schema[c].dataType).alias(c) for c in key))
    return F.coalesce(F.struct(*key) >= first, F.lit(False))


def write_keyed(df: DataFrame, path: str, key: str | Sequence[str], ranges: int = 5, name: str = "key_range") -> str:
    """Write a new table at ``path`` (failing if it exists), one folder per key range.

    ``key`` is a column or several, the first one counting most. Ranges are
    contiguous in key order, so one value of the first column can spread over several.
    Each is written by as many tasks as its size asks for; every file is sorted by the
    key and covers a stretch of its own, so Parquet statistics prune key scans.
    """
    key = [key] if isinstance(key, str) else list(key)
    in_range = sum((_from(df, key, s).cast("int") for s in range_starts(df, key, ranges)), F.lit(0))
    ranged = df.withColumn(name, in_range).repartitionByRange(name, *key).sortWithinPartitions(name, *key)
    ranged.write.mode("errorifexists").partitionBy(name).parquet(path)
    return path
