"""History, trip and repair jobs against DuckDB statements of their results."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir
from trackhop.plans import history as H
from trackhop.plans import jobs as J
from trackhop.plans import maintenance as M
from trackhop.plans import store as S
from trackhop.sinks.versioned import read_latest


def test_erasing_twice_removes_nothing_more(spark, tmp_dir):
    M.erase_user_data(spark, data_dir("odd"), out=tmp_dir + "/once")
    again = M.erase_user_data(spark, tmp_dir + "/once", out=tmp_dir + "/twice")
    assert {r.n_removed for r in again.collect()} == {0}


def test_segment_users_by_hand(spark):
    readings = spark.createDataFrame(
        [("a|5", "t1", 1.0, 2.0), ("a|6", "t2", 1.0, 2.0), ("b|6", "t2", 3.0, 4.0), ("b|7", "t3", 0.0, 0.0), ("c|7", "t3", 0.0, 0.0)],
        "rowkey string, trajid string, lat float, lon float",
    )
    # The store keeps latitudes in lon and longitudes in lat.
    segments = spark.createDataFrame(
        [("t1|9", None, 0.0, 0.0), ("t2|6", None, 3.0, 4.0), ("t2|8", None, 3.0, 4.0), ("t3|7", None, 0.0, 0.0),
         ("t4|1", None, 0.0, 0.0), ("t1|1", "z", 0.0, 0.0)],
        "rowkey string, userid string, lon float, lat float",
    )
    once = M.with_found_users(segments, readings)
    assert {r.rowkey: (r.userid, r.status) for r in once.collect()} == {
        "t1|9": ("a", "filled"), "t2|6": ("b", "filled"), "t2|8": (None, "unknown"), "t3|7": (None, "unknown"),
        "t4|1": (None, "unknown"), "t1|1": ("z", "kept"),
    }
    assert M.with_found_users(once.drop("status"), readings).where("status = 'filled'").count() == 0


@pytest.mark.parametrize("run,query", [(J.run_readings_upsert, S.upsert_readings_store), (J.run_segments_upsert, S.upsert_segments_store)])
def test_upserts_commit_versions_once(spark, tmp_dir, run, query):
    folder = data_dir("sf0.001")
    assert run(spark, folder, tmp_dir, 3) == [3]
    want = query(spark, folder).drop("origin")
    first = read_latest(spark, tmp_dir).collect()
    assert_same_rows(first, want.collect(), want.columns)
    # A replayed batch changes nothing, also when its input has changed.
    assert run(spark, data_dir("odd"), tmp_dir, 3) == [3]
    assert_same_rows(read_latest(spark, tmp_dir).collect(), first, want.columns)
    assert run(spark, folder, tmp_dir, 4) == [3, 4]
    assert_same_rows(read_latest(spark, tmp_dir).collect(), first, want.columns)
    with pytest.raises(ValueError):
        run(spark, folder, tmp_dir, 2)


def test_history_job_writes_every_table(spark, tmp_dir):
    folder = data_dir("odd")
    paths = J.run_history_rebuild(spark, folder, tmp_dir)
    n = {name: spark.read.parquet(p).count() for name, p in paths.items()}
    assert n["readings"] == n["segments"] == H.full_history_rebuild(spark, folder).count()
