"""The report job: five results from one bound view equal the report functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from trackhop.plans import report as R


def test_report_results_match_functions(spark):
    folder = data_dir("odd")
    res = R.report_results(spark, folder)
    assert set(res) == {"row_keys", "collection_period", "top_users", "top_duration", "top_distance"}
    pairs = [
        ("row_keys", R.report_row_keys(spark, folder).select("rank", "row_key")),
        ("top_users", R.report_top_users(spark, folder).select("rank", "user_id", F.col("n_trajectories").cast("double"))),
        ("top_duration", R.report_top_duration(spark, folder).select("rank", "traj_id", F.col("duration_ms").cast("double"))),
        ("top_distance", R.report_top_distance(spark, folder).select("rank", "traj_id", "distance_m")),
    ]
    for name, want in pairs:
        cols = ["rank", "item"] + (["value"] if name != "row_keys" else [])
        got = res[name].select(*cols).collect()
        assert_same_rows(got, want.collect(), cols)
    period = res["collection_period"].select("item", "first_ts_ms", "last_ts_ms").collect()
    assert_same_rows(period, R.report_collection_period(spark, folder).collect(), ["item", "first_ts_ms", "last_ts_ms"])


def test_analytics_report_is_one_table(spark):
    df = R.analytics_report(spark, data_dir("odd"))
    counts = {r["report"]: r["n"] for r in df.groupBy("report").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts["row_keys"] == 24 and counts["top_distance"] == 10


def test_views_answer_ad_hoc_sql(spark):
    R.register_views(spark, data_dir("odd"))
    n = spark.sql(f"SELECT count(*) AS n FROM {R.READINGS_VIEW} WHERE rowkey LIKE '000|%'").first()["n"]
    assert n == spark.read.parquet(f"{data_dir('odd')}/stored_readings.parquet").filter(F.col("rowkey").startswith("000|")).count()
