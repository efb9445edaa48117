"""Report aggregates over readings or segments, and ranked top-k lists.

All aggregates are exact and built from ``groupBy().agg()``, so Spark splits
them into a partial aggregate before the shuffle and a final one after it.
Top-k lists always finish the ordering with the grouping key, so ties at the
cut are broken the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trajectory_distance(seg: DataFrame, by: Sequence[str] = ("user_id", "traj_id")) -> DataFrame:
    """Path length (sum of ``distance_m``) and segment count per trajectory."""
    return seg.groupBy(*by).agg(
        F.sum("distance_m").alias("distance_m"), F.count(F.lit(1)).alias("n_segments")
    )


def trajectory_duration(seg: DataFrame, by: Sequence[str] = ("user_id", "traj_id")) -> DataFrame:
    """Sum of elapsed times and time span (greatest minus least ``ts_ms``)."""
    return seg.groupBy(*by).agg(
        F.sum("elapsed_ms").cast("bigint").alias("duration_ms"),
        (F.max("ts_ms") - F.min("ts_ms")).alias("span_ms"),
    )


def user_trajectory_count(df: DataFrame) -> DataFrame:
    """Distinct non-null trajectory ids per user."""
    return df.groupBy("user_id").agg(F.count_distinct("traj_id").alias("n_trajectories"))


def user_collection_period(df: DataFrame) -> DataFrame:
    """First and last fix time per user."""
    return df.groupBy("user_id").agg(
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank from 1.

    ``orderBy().limit()`` plans as a top-k (each task keeps ``k`` rows, the
    final merge sees ``k`` per task); the rank is then numbered over those
    ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_trajectories_by(
    totals: DataFrame, measure: str, by: Sequence[str], k: int = 10
) -> DataFrame:
    """The ``k`` trajectories greatest in ``measure``, ties by the key ascending."""
    order = [F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in by]]
    return top_k(totals, order, k).select("rank", *by, measure)


def top_users_by_trajectories(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most distinct trajectories, ties by user id."""
    order = [F.col("n_trajectories").desc(), F.col("user_id").asc_nulls_last()]
    return top_k(counts, order, k).select("rank", "user_id", "n_trajectories")


def first_distinct(df: DataFrame, col: str, n: int, nulls_first: bool = True) -> DataFrame:
    """The first ``n`` distinct values of ``col`` in ascending order."""
    o = F.col(col).asc_nulls_first() if nulls_first else F.col(col).asc_nulls_last()
    return df.select(col).distinct().orderBy(o).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, nulls and all."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_in_range(df: DataFrame, col: str, predicate: Column) -> DataFrame:
    """One row: non-null values of ``col`` among rows meeting ``predicate``."""
    return df.filter(predicate).agg(F.count(F.col(col)).alias("n"))
