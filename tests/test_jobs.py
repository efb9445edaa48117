"""Jobs that write tables: feed folders, compaction, versioned upserts, feed streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, compare_with_sql, data_dir
from tests.helpers import equator_line, messages
from trackhop.plans import archive as AR
from trackhop.plans import jobs as J
from trackhop.plans import store as S
from trackhop.plans.archive_sql import BULK_LOADED_READINGS_SQL
from trackhop.plans.store_sql import DAILY_INCREMENTAL_UPSERT_SQL
from trackhop.sinks.feed import write_feed
from trackhop.sinks import versioned
from trackhop.sinks.keyed import write_keyed
from trackhop.sinks.versioned import committed_versions, read_latest, version_path, write_changes, write_version


def test_feed_folder_round_trip(spark, tmp_dir):
    folder = data_dir("odd")
    paths = J.run_archive_feed(spark, folder, tmp_dir)
    assert paths["feed"].endswith(".pltdata")
    back = J.read_feed_folder(spark, tmp_dir).select("position", "line").collect()
    want = AR.archive_to_feed(spark, folder).select("position", "line").collect()
    assert_same_rows(back, want, ["position", "line"])
    rejects = spark.read.parquet(paths["rejects"]).count()
    assert rejects == AR.archive_rejects(spark, folder).count()


def test_feed_folder_refuses_to_overwrite(spark, tmp_dir):
    feed = AR.archive_to_feed(spark, data_dir("odd"))
    write_feed(feed, f"{tmp_dir}/x.pltdata")
    with pytest.raises(Exception):
        write_feed(feed, f"{tmp_dir}/x.pltdata")


def test_small_blocks_keep_positions(spark, tmp_dir):
    folder = data_dir("odd")
    feed = AR.archive_to_feed(spark, folder)
    write_feed(feed, f"{tmp_dir}/small.pltdata", block_lines=97)
    back = J.read_feed_folder(spark, tmp_dir).select("position", "line").collect()
    assert_same_rows(back, feed.select("position", "line").collect(), ["position", "line"])


def test_user_range_reads_only_those_users(spark):
    folder = data_dir("sf0.01")
    feed = AR.archive_to_feed(spark, folder, 1, 1)
    users = {r["user_id"] for r in feed.select("user_id").distinct().collect()}
    assert users == {"001"}
    assert [r["position"] for r in feed.orderBy("position").select("position").collect()] == list(range(1, feed.count() + 1))


def test_kept_plus_rejected_is_every_data_line(spark):
    folder = data_dir("odd")
    lines = AR.parsed_lines(spark, folder)
    assert AR.kept_lines(spark, folder).count() + AR.archive_rejects(spark, folder).count() == lines.count()


def test_compaction_ranges(spark, tmp_dir):
    folder = data_dir("sf0.01")
    out = J.compact_segments_store(spark, folder, f"{tmp_dir}/compact")
    rows = out.collect()
    assert len(rows) == S.stored_segments_typed(spark, folder).count()
    ranges = {}
    for r in rows:
        ranges.setdefault(r["key_range"], []).append(r["row_key"])
    assert sorted(ranges) == [0, 1, 2, 3, 4]
    for i in range(4):
        assert max(ranges[i]) < min(ranges[i + 1])
    with pytest.raises(Exception):
        J.compact_segments_store(spark, folder, f"{tmp_dir}/compact")


def test_versions_commit_once(spark, tmp_dir):
    df = spark.range(5)
    p = write_version(df, tmp_dir, 1)
    write_version(spark.range(9), tmp_dir, 1)
    assert spark.read.parquet(p).count() == 5
    assert committed_versions(spark, tmp_dir) == [1]


def test_bulk_load_under_user_and_time(spark, tmp_dir):
    folder = data_dir("sf0.01")
    out = J.bulk_load_archive_readings(spark, folder, tmp_dir)
    compare_with_sql(out.drop("key_range"), folder, BULK_LOADED_READINGS_SQL)
    spans = out.groupBy("key_range").agg(F.min(F.struct("user_id", "ts_ms")).alias("lo"), F.max(F.struct("user_id", "ts_ms")).alias("hi"), F.count("*").alias("n"))
    spans = sorted(spans.collect())
    assert [s.key_range for s in spans] == [0, 1, 2, 3, 4]
    assert all(tuple(a.hi) < tuple(b.lo) for a, b in zip(spans, spans[1:]))
    assert max(s.n for s in spans) < 1.5 * min(s.n for s in spans)
    # A user's readings of one stretch of time lie in few of the files.
    files = spark.read.parquet(f"{tmp_dir}/readings").groupBy(F.input_file_name().alias("f")).agg(*(f(c).alias(f"{n}_{c}") for c in ("user_id", "ts_ms") for n, f in (("lo", F.min), ("hi", F.max))))
    hit = spans[2].lo
    may_hold = [f for f in files.collect() if f.lo_user_id <= hit.user_id <= f.hi_user_id and f.lo_ts_ms <= hit.ts_ms <= f.hi_ts_ms]
    assert 1 <= len(may_hold) <= 2 < files.count()
    assert spark.read.parquet(f"{tmp_dir}/rejects").count() == AR.archive_rejects(spark, folder).count()
    with pytest.raises(Exception):
        J.bulk_load_archive_readings(spark, folder, tmp_dir)


@pytest.mark.parametrize("users,rows", [(1, 5), (5, 1), (2, 3), (1, 400)])
def test_no_key_range_is_empty(spark, tmp_dir, users, rows):
    made = spark.range(users * rows).select(F.concat(F.lit("u"), F.col("id") % users).alias("user_id"), "id")
    write_keyed(made, f"{tmp_dir}/t", ("user_id", "id"), 5)
    assert spark.read.parquet(f"{tmp_dir}/t").select("key_range").distinct().count() == 5


def test_archive_by_user_opens_only_the_folders_asked_for(spark, tmp_dir):
    folder = data_dir("sf0.01")
    J.run_archive_by_user(spark, folder, tmp_dir)
    columns = ["position", "line", "user_id", "traj_id", "ts_ms"]
    for bounds in ((1, 2), (None, None)):
        got, want = (AR.archive_to_feed(spark, f, *bounds).select(columns).collect() for f in (tmp_dir, folder))
        assert_same_rows(got, want, columns)
    lines = AR.kept_lines(spark, tmp_dir, 1, 2)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(user_number" in plan
    assert all("user_number=1/" in f or "user_number=2/" in f for f in (r[0] for r in lines.select(F.input_file_name()).distinct().collect()))


def test_changes_are_written_alone_and_folded_in(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(versioned, "FOLD_AFTER", 3)
    table = {f"k{i:03d}": 0 for i in range(100)}
    rows = lambda pairs: spark.createDataFrame(sorted(pairs.items()), "row_key string, n int")
    write_version(rows(table), tmp_dir, 0)
    for version in range(1, 6):
        changed = {f"k{i:03d}": version for i in range(version * 20, version * 20 + 30)}
        write_changes(rows(changed), tmp_dir, version)
        write_changes(rows({"k000": 99}), tmp_dir, version)
        table |= changed
        assert dict(map(tuple, read_latest(spark, tmp_dir).collect())) == table
        assert spark.read.parquet(version_path(tmp_dir, version, "changes")).count() == 30
    assert committed_versions(spark, tmp_dir) == [0, 1, 2, 3, 4, 5]
    assert spark.read.parquet(version_path(tmp_dir, 3)).count() == 100


def test_daily_upsert_job_equals_one_pass(spark, tmp_dir):
    folder = data_dir("sf0.001")
    versions = J.run_daily_upsert(spark, folder, tmp_dir)
    assert versions[0] == 0 and versions == list(range(len(versions)))
    cols = list(S.READINGS_OUT)
    compare_with_sql(read_latest(spark, tmp_dir).select(*cols), folder, DAILY_INCREMENTAL_UPSERT_SQL)
    # Re-running resumes after the last committed day and changes nothing.
    assert J.run_daily_upsert(spark, folder, tmp_dir) == versions


def test_daily_upsert_loads_a_day_again_when_more_of_it_has_landed(spark, tmp_dir):
    sent = messages(spark, [equator_line("a", "t", 0, 1), equator_line("b", "t", 0, 9)]).withColumn("timestamp", F.expr("TIMESTAMP '2020-01-01'")).cache()
    for name, rows in {"early": sent.where("offset = 0"), "all": sent}.items():
        rows.write.parquet(f"{tmp_dir}/{name}/feed_messages.parquet")
        spark.read.parquet(data_dir("odd") + "/stored_readings.parquet").limit(3).write.parquet(f"{tmp_dir}/{name}/stored_readings.parquet")
    store = f"{tmp_dir}/store"
    assert J.run_daily_upsert(spark, f"{tmp_dir}/early", store) == [0, 1]
    assert J.run_daily_upsert(spark, f"{tmp_dir}/all", store) == [0, 1, 2]
    assert J.run_daily_upsert(spark, f"{tmp_dir}/all", store) == [0, 1, 2]
    got = {r.user_id: r.lon for r in read_latest(spark, store).where("traj_id = 't'").collect()}
    assert got == {"a": 1.0, "b": 9.0}


def test_daily_upsert_resumes_and_takes_late_days(spark, tmp_dir, monkeypatch):
    # One second of user a on three days, and one of user b on the second only.
    sent = messages(spark, [equator_line("a", "t", 0, lon) for lon in (1, 2, 3)] + [equator_line("b", "t", 0, 9)])
    sent = sent.withColumn("timestamp", F.expr("timestamp + make_dt_interval(CAST(if(offset = 3, 1, offset) AS INT))")).cache()
    for name, rows in {"early": sent.where("offset IN (0, 2)"), "all": sent}.items():
        rows.write.parquet(f"{tmp_dir}/{name}/feed_messages.parquet")
        spark.read.parquet(data_dir("odd") + "/stored_readings.parquet").limit(3).write.parquet(f"{tmp_dir}/{name}/stored_readings.parquet")
    store = f"{tmp_dir}/store"

    def failing(df, root, version):
        if version == 2:
            raise OSError("made up for the test")
        return write_changes(df, root, version)

    with monkeypatch.context() as m:
        m.setattr(J, "write_changes", failing)
        with pytest.raises(OSError):
            J.run_daily_upsert(spark, f"{tmp_dir}/early", store)
    assert committed_versions(spark, store) == [0, 1]
    assert J.run_daily_upsert(spark, f"{tmp_dir}/early", store) == [0, 1, 2]
    assert J.run_daily_upsert(spark, f"{tmp_dir}/all", store) == [0, 1, 2, 3]
    got = {r.user_id: r.lon for r in read_latest(spark, store).where("traj_id = 't'").collect()}
    assert got == {"a": 3.0, "b": 9.0}


def test_upsert_is_idempotent(spark):
    from trackhop.operators.upsert import upsert

    folder = data_dir("odd")
    old = S.stored_readings_typed(spark, folder).select(*S.READINGS_OUT)
    new = S.new_readings(spark, folder)
    once = upsert(old, new, "row_key", origin=None)
    twice = upsert(once, new, "row_key", origin=None)
    assert_same_rows(once.collect(), twice.collect(), once.columns)


def test_feed_stream_equals_archive_segments(spark):
    folder = data_dir("odd")
    cols = ["row_key", "user_id", "traj_id", "prev_lat", "prev_lon", "lat", "lon", "prev_ts_ms", "ts_ms", "distance_m", "elapsed_ms"]
    got = J.feed_files_stream_segments(spark, folder).select(*cols).collect()
    want = AR.archive_batch_segments(spark, folder).select(*cols).collect()
    assert_same_rows(got, want, cols)


def test_topic_batch_job_writes_tables(spark, tmp_dir):
    paths = J.run_topic_batch(spark, data_dir("odd"), tmp_dir)
    for p in paths.values():
        assert spark.read.parquet(p).count() > 0
    m = spark.read.parquet(paths["rejects"]).count()
    from trackhop.plans import topic as T

    assert m + T.distinct_valid(spark, data_dir("odd")).count() == T.distinct_messages(T.feed_messages(spark, data_dir("odd"))).count()
