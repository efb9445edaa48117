"""Approximate queries against exact values, within their allowed error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trackhop.functions import decode_utf8, utc_day
from trackhop.operators.readings import distinct_messages
from trackhop.plans import topic as T

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_trajectories_per_user(spark, scale):
    folder = data_dir(scale)
    exact = {r["user_id"]: r["n"] for r in T.distinct_valid(spark, folder).groupBy("user_id").agg(F.count_distinct("traj_id").alias("n")).collect()}
    est = {r["user_id"]: r["approx_trajectories"] for r in T.approx_trajectories_per_user(spark, folder).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[u] - n) <= 0.05 * n for u, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[u] - n) <= max(0.10 * n, 2) for u, n in exact.items())


@pytest.mark.parametrize("scale", SCALES)
def test_daily_active_users(spark, scale):
    folder = data_dir(scale)
    v = T.distinct_valid(spark, folder).withColumn("day", utc_day(F.col("ts_ms")))
    exact = {r["day"]: r["n"] for r in v.groupBy("day").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r["day"]: r["approx_users"] for r in T.approx_daily_active_users(spark, folder).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_keys(spark, scale):
    folder = data_dir(scale)
    m = distinct_messages(T.feed_messages(spark, folder)).withColumn("k", decode_utf8(F.col("key")))
    total = m.count()
    exact = {r["k"]: r["n"] for r in m.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    est = {r["key"]: r["approx_messages"] for r in T.approx_heavy_keys(spark, folder).collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in est
        if n < 0.005 * total:
            assert k not in est
    for k, e in est.items():
        assert abs(e - exact[k]) <= 0.001 * total


@pytest.mark.parametrize("scale", SCALES)
def test_segment_distance_quantiles(spark, scale):
    folder = data_dir(scale)
    seg = T.topic_batch_segments(spark, folder)
    values = {}
    for r in seg.select("user_id", "distance_m").collect():
        values.setdefault(r["user_id"], []).append(r["distance_m"])
    for r in T.approx_segment_distance_quantiles(spark, folder).collect():
        xs = sorted(values[r["user_id"]])
        n = len(xs)
        assert r["n_segments"] == n
        for q, got in ((0.5, r["p50_m"]), (0.95, r["p95_m"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, "estimate is not a value of the user"
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("query", [T.approx_trajectories_per_user, T.approx_daily_active_users])
def test_estimates_shuffle_no_messages(spark, query):
    plan = query(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_heavy_keys_among_many_light_ones(spark, tmp_dir):
    # More light keys than the sketch tracks; no key counts as one.
    n = 60_000
    heavy = F.when(F.col("id") % 10 == 0, "-").when(F.col("id") % 10 == 1, F.lit(None)).otherwise(F.concat(F.lit("k"), "id"))
    rows = spark.range(n).select(heavy.cast("binary").alias("key"), F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    rows.union(rows).write.parquet(f"{tmp_dir}/feed_messages.parquet")
    found = {r["key"]: r["approx_messages"] for r in T.approx_heavy_keys(spark, tmp_dir).collect()}
    assert set(found) == {"-", None} and all(abs(c - n // 10) <= n // 1000 for c in found.values())
