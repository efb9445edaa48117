"""Bucketed scans give the same answer whatever the bucket size.

Tiny buckets put nearly every row at a bucket edge, so the carried values
from earlier buckets are exercised on almost every row; a huge bucket is the
plain window over the whole group.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from trackhop.operators.readings import distinct_messages
from trackhop.operators.scan import rank_within, running_count, running_max_before
from trackhop.operators.segments import arrival_segments, segments_table
from trackhop.plans import topic as T

SIZES = [1_000, 60_000, 10**15]
BY = ["user_id", "traj_id"]


@pytest.fixture(scope="module")
def valid(spark):
    return T.valid_readings(spark, data_dir("odd"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("size", SIZES)
def test_segments(spark, valid, size):
    base = segments_table(valid)
    other = segments_table(valid, bucket_ms=size)
    assert_same_rows(_rows(other), _rows(base), base.columns)


@pytest.mark.parametrize("size", SIZES)
def test_arrival_segments(spark, valid, size):
    base = arrival_segments(valid)
    other = arrival_segments(valid, bucket_ms=size)
    assert_same_rows(_rows(other), _rows(base), base.columns)


@pytest.mark.parametrize("size", SIZES)
def test_rank_and_running_values(spark, valid, size):
    v = distinct_messages(valid).select(*BY, "ts_ms", "timestamp", "partition", "offset", (F.col("alt") > 50).alias("high"))
    order = ("timestamp", "partition", "offset")
    for fn, args in (
        (rank_within, ("rk",)),
        (running_max_before, ("ts_ms", "mx")),
        (running_count, ("high", "cnt")),
    ):
        base = fn(v, BY, order, *args)
        other = fn(v, BY, order, *args, bucket_ms=size)
        assert_same_rows(_rows(other), _rows(base), base.columns)


def test_segment_laws(spark, valid):
    seg = segments_table(valid)
    assert seg.filter(F.col("distance_m") < 0).count() == 0
    per = seg.groupBy(*BY).agg(
        F.sum("elapsed_ms").alias("e"), (F.max("ts_ms") - F.min("ts_ms")).alias("span"), F.count(F.lit(1)).alias("n")
    )
    assert per.filter(F.col("e") != F.col("span")).count() == 0
    # One segment per reading, less repeated keys within one second.
    n_readings = distinct_messages(valid).count()
    assert seg.count() <= n_readings
    assert seg.select(*BY, "ts_ms", "prev_ts_ms").distinct().count() == seg.count()
