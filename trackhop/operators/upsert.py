"""Keyed merge of new rows onto an existing table, the new row winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(old: DataFrame, new: DataFrame, key: str, origin: str | None = "origin") -> DataFrame:
    """One row per ``key`` of either side; where both have it, the new row wins.

    One full outer join of whole rows: each side is read once and nothing is
    compared column by column. Both sides must hold one row per key. Applying
    the same new rows again gives the same table. With ``origin`` set, a column
    of that name says 'topic' for new rows and 'store' for kept old rows.
    """
    row = F.struct(*old.columns)
    both = old.select(row.alias("_old")).join(
        new.select(row.alias("_new")), F.col("_old")[key] == F.col("_new")[key], "full_outer"
    )
    merged = both.select(
        F.coalesce("_new", "_old").alias("_row"), F.when(F.col("_new").isNotNull(), "topic").otherwise("store").alias("_from")
    )
    return merged.select("_row.*", *([F.col("_from").alias(origin)] if origin else []))
