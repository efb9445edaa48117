"""Plan checks: key filters reach the Parquet scan; batch jobs stay in the JVM."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from trackhop.operators.scan import global_rank
from trackhop.plans import archive, report, store, topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_range_is_pushed_to_the_scan(spark):
    p = _plan(store.store_key_range(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(rowkey), GreaterThanOrEqual(rowkey,001|), LessThan(rowkey,002|)]" in p


def test_key_union_is_one_pushed_filter(spark):
    p = _plan(store.store_key_ranges_any(spark, data_dir("sf0.01")))
    assert "PushedFilters: [Or(" in p


def test_prefix_lookup_is_pushed(spark):
    p = _plan(store.store_key_lookup(spark, data_dir("sf0.01"), "001"))
    assert "StringStartsWith(rowkey,001|)" in p


def test_scans_read_only_needed_columns(spark):
    p = _plan(report.report_top_distance(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<dist:double,trajid:string>" in p


@pytest.mark.parametrize(
    "fn",
    [topic.topic_batch_segments, topic.topic_batch_readings, topic.late_arrivals, archive.archive_batch_segments, report.report_top_users],
    ids=lambda f: f.__name__,
)
def test_batch_plans_have_no_python(spark, fn):
    p = _plan(fn(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_each_field_of_a_line_is_parsed_once(spark):
    p = _plan(topic.valid_readings(spark, data_dir("sf0.01")))
    assert p.count("gettimestamp(") == 1 and p.count("RLIKE(") <= 5


def test_pairing_parses_and_shuffles_the_input_once(spark):
    """Without broadcasts, the side table joins rows that stay where the first shuffle put them."""
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for c in limits:
        spark.conf.set(c, "-1")
    try:
        df = topic.topic_batch_segments(spark, data_dir("sf0.01"))
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
    finally:
        for c in limits:
            spark.conf.unset(c)
    assert final.count("FileScan parquet") == 1 and final.count("ReusedExchange") == 1
    scanned = final[final.index("Window") :]
    assert scanned.index("REPARTITION_BY_COL") < scanned.index("FileScan parquet")


def test_whole_table_rank_of_few_rows(spark):
    rows = spark.range(30).selectExpr("id % 3 AS t", "id")
    for n in (1, 2, 50):
        ranked = global_rank(rows, ["t", "id"], "place", n).orderBy("t", "id").collect()
        assert [r.place for r in ranked] == list(range(1, 31))
        assert global_rank(rows.limit(0), ["t"], "place", n).count() == 0
