"""Fixes that only the topic holds, saved as track files: against DuckDB, and read back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, compare_with_sql, data_dir
from tests.helpers import equator_line, messages
from trackhop.plans import archive as AR
from trackhop.plans import jobs as J
from trackhop.plans.archive_sql import TOPIC_TO_ARCHIVE_SQL
from trackhop.sources.archive import archive_lines, read_archive_files
from trackhop.sources.tables import feed_messages, track_files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_saved_lines_match_sql(spark, folder):
    compare_with_sql(J.topic_to_archive(spark, data_dir(folder)), data_dir(folder), TOPIC_TO_ARCHIVE_SQL)


def test_saved_files_complete_the_archive(spark, tmp_dir):
    folder, out = data_dir("odd"), f"{tmp_dir}/saved"
    saved = J.topic_to_archive(spark, folder, out)
    cols = ["user_id", "traj_id", "line_no", "line"]
    files = read_archive_files(spark, out)
    assert saved.count() > 0 and files.count() == saved.select("user_id", "traj_id").distinct().count()
    assert_same_rows(archive_lines(files).select(cols).collect(), saved.select(cols).collect(), cols)

    both = f"{tmp_dir}/both"
    track_files(spark, folder).unionByName(files, allowMissingColumns=True).write.parquet(f"{both}/track_files.parquet")
    feed_messages(spark, folder).write.parquet(f"{both}/feed_messages.parquet")
    fix = ["user_id", "traj_id", "ts_ms"]
    assert saved.join(AR.archive_to_feed(spark, both), fix, "left_anti").count() == 0
    assert J.topic_to_archive(spark, both).count() == 0


def test_odd_ids_are_set_aside_and_files_stay(spark, tmp_dir):
    track = "20260302000000"
    lines = [equator_line("007", track, 5, 1.0), equator_line("007", track, 5, 1.0), equator_line("007", track, 1, 2.0)]
    lines += [equator_line("../x", track, 1, 1.0), equator_line("8", "../y", 1, 1.0)]
    messages(spark, lines).write.parquet(f"{tmp_dir}/feed_messages.parquet")
    track_files(spark, data_dir("odd")).limit(0).write.parquet(f"{tmp_dir}/track_files.parquet")
    for n in (1, 2):
        assert [r.line_no for r in J.topic_to_archive(spark, tmp_dir, tmp_dir).orderBy("ts_ms").collect()] == [7, 8]
        assert len(os.listdir(f"{tmp_dir}/archive/007/Trajectory")) == n
    aside = spark.read.parquet(f"{tmp_dir}/run-*/set_aside").groupBy("reason").agg(F.count("*").alias("n"))
    assert {tuple(r) for r in aside.collect()} == {("user_is_no_folder", 2), ("trajectory_is_no_file_name", 2)}


def test_only_needed_columns_are_shuffled(spark):
    fixes = J.unarchived_fixes(spark, data_dir("odd"))
    assert fixes.columns == ["user_id", "traj_id", "ts_ms", "topic", "partition", "offset", "line", "reason"]
    plan = fixes._jdf.queryExecution().executedPlan().toString()
    assert "first(line" in plan and "first(value" not in plan and "first(lat" not in plan


def test_copies_and_empty_messages_are_not_saved(spark, tmp_dir):
    lines = [equator_line("007", "20260302000000", 5, 1.0), None, ""]
    landed = messages(spark, lines)
    landed.union(landed).write.parquet(f"{tmp_dir}/feed_messages.parquet")
    track_files(spark, data_dir("odd")).limit(0).write.parquet(f"{tmp_dir}/track_files.parquet")
    assert [(r.line_no, r.line) for r in J.topic_to_archive(spark, tmp_dir, tmp_dir).collect()] == [(7, lines[0].split(",", 2)[2])]
