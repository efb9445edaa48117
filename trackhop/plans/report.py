"""The analytics report over the segments store.

The store was keyed by trajectory id alone, so these results group by the id
as stored: two users sharing an id form one trajectory. Rows with a null id or
user form one group of their own. Every list finishes its ordering with the
group key, so ties at a cut-off are broken the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.operators import analytics as A
from trackhop.sources.tables import stored_readings, stored_segments

# Names under which the report binds the two stores for SQL.
SEGMENTS_VIEW = "segments_store"
READINGS_VIEW = "readings_store"


def _seg(spark: SparkSession, folder: str) -> DataFrame:
    return stored_segments(spark, folder)


def report_trajectory_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Path length and segment count of every stored trajectory id."""
    return _seg(spark, folder).groupBy(F.col("trajid").alias("traj_id")).agg(
        F.sum("dist").alias("distance_m"), F.count(F.lit(1)).alias("n_segments")
    )


def report_trajectory_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Summed elapsed time and time span of every stored trajectory id."""
    return _seg(spark, folder).groupBy(F.col("trajid").alias("traj_id")).agg(
        F.sum("tdiffs").cast("bigint").alias("duration_ms"),
        (F.max("ts") - F.min("ts")).alias("span_ms"),
    )


def report_top_distance(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` stored trajectory ids with the greatest total distance."""
    totals = report_trajectory_distance(spark, folder)
    return A.top_trajectories_by(totals, "distance_m", ["traj_id"], k)


def report_top_duration(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` stored trajectory ids with the greatest summed elapsed time."""
    totals = report_trajectory_duration(spark, folder)
    return A.top_trajectories_by(totals, "duration_ms", ["traj_id"], k)


def report_top_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most distinct stored trajectory ids."""
    counts = _seg(spark, folder).groupBy(F.col("userid").alias("user_id")).agg(
        F.count_distinct("trajid").alias("n_trajectories")
    )
    return A.top_users_by_trajectories(counts, k)


def report_collection_period(spark: SparkSession, folder: str) -> DataFrame:
    """First and last stored fix time per user."""
    return _seg(spark, folder).groupBy(F.col("userid").alias("user_id")).agg(
        F.min("ts").alias("first_ts_ms"), F.max("ts").alias("last_ts_ms")
    )


def report_row_keys(spark: SparkSession, folder: str, n: int = 24) -> DataFrame:
    """The ``n`` smallest distinct row keys, ranked."""
    keys = _seg(spark, folder).select(F.col("rowkey").alias("row_key")).filter(F.col("row_key").isNotNull())
    return A.top_k(keys.distinct(), [F.col("row_key").asc()], n).select("rank", "row_key")


def report_distinct_users(spark: SparkSession, folder: str, n: int = 11) -> DataFrame:
    """The first ``n`` distinct users, a null user sorting first."""
    users = _seg(spark, folder).select(F.col("userid").alias("user_id"))
    return A.first_distinct(users, "user_id", n, nulls_first=True)


# The five statements of the report, over the view SEGMENTS_VIEW.
REPORT_STATEMENTS = {
    "row_keys": f"""
        SELECT CAST(row_number() OVER (ORDER BY rowkey) AS INT) AS rank, rowkey AS item,
               CAST(NULL AS DOUBLE) AS value, CAST(NULL AS BIGINT) AS first_ts_ms, CAST(NULL AS BIGINT) AS last_ts_ms
        FROM (SELECT DISTINCT rowkey FROM {SEGMENTS_VIEW} WHERE rowkey IS NOT NULL ORDER BY rowkey LIMIT 24)""",
    "collection_period": f"""
        SELECT CAST(NULL AS INT) AS rank, userid AS item, CAST(NULL AS DOUBLE) AS value,
               min(ts) AS first_ts_ms, max(ts) AS last_ts_ms
        FROM {SEGMENTS_VIEW} GROUP BY userid""",
    "top_users": f"""
        SELECT CAST(row_number() OVER (ORDER BY n DESC, userid ASC NULLS LAST) AS INT) AS rank, userid AS item,
               CAST(n AS DOUBLE) AS value, CAST(NULL AS BIGINT) AS first_ts_ms, CAST(NULL AS BIGINT) AS last_ts_ms
        FROM (SELECT userid, count(DISTINCT trajid) AS n FROM {SEGMENTS_VIEW} GROUP BY userid
              ORDER BY n DESC, userid ASC NULLS LAST LIMIT 10)""",
    "top_duration": f"""
        SELECT CAST(row_number() OVER (ORDER BY d DESC NULLS LAST, trajid ASC NULLS LAST) AS INT) AS rank,
               trajid AS item, CAST(d AS DOUBLE) AS value, CAST(NULL AS BIGINT) AS first_ts_ms,
               CAST(NULL AS BIGINT) AS last_ts_ms
        FROM (SELECT trajid, sum(tdiffs) AS d FROM {SEGMENTS_VIEW} GROUP BY trajid
              ORDER BY d DESC NULLS LAST, trajid ASC NULLS LAST LIMIT 10)""",
    "top_distance": f"""
        SELECT CAST(row_number() OVER (ORDER BY d DESC NULLS LAST, trajid ASC NULLS LAST) AS INT) AS rank,
               trajid AS item, d AS value, CAST(NULL AS BIGINT) AS first_ts_ms, CAST(NULL AS BIGINT) AS last_ts_ms
        FROM (SELECT trajid, sum(dist) AS d FROM {SEGMENTS_VIEW} GROUP BY trajid
              ORDER BY d DESC NULLS LAST, trajid ASC NULLS LAST LIMIT 10)""",
}


def register_views(spark: SparkSession, folder: str) -> None:
    """Bind both stores as temp views for ad-hoc SQL, replacing any earlier ones."""
    _seg(spark, folder).createOrReplaceTempView(SEGMENTS_VIEW)
    stored_readings(spark, folder).createOrReplaceTempView(READINGS_VIEW)


def report_results(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five report results as lazy DataFrames, keyed by name."""
    register_views(spark, folder)
    return {name: spark.sql(stmt) for name, stmt in REPORT_STATEMENTS.items()}


def analytics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole report in one run, one row per result line.

    ``report`` names the result; ``item`` is the row key, user or trajectory
    id; ``value`` the measure; the collection period fills the two times.
    """
    parts = [df.select(F.lit(name).alias("report"), "*") for name, df in report_results(spark, folder).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
