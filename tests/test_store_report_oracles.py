"""Store and report jobs against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from tests.conftest import compare_with_sql, data_dir
from trackhop.plans import report as R
from trackhop.plans import report_sql as RQ
from trackhop.plans import jobs as J
from trackhop.plans import store as S
from trackhop.plans import store_sql as SQ

CASES = [
    (R.report_trajectory_distance, RQ.REPORT_TRAJECTORY_DISTANCE_SQL),
    (R.report_trajectory_duration, RQ.REPORT_TRAJECTORY_DURATION_SQL),
    (R.report_top_distance, RQ.REPORT_TOP_DISTANCE_SQL),
    (R.report_top_duration, RQ.REPORT_TOP_DURATION_SQL),
    (R.report_top_users, RQ.REPORT_TOP_USERS_SQL),
    (R.report_collection_period, RQ.REPORT_COLLECTION_PERIOD_SQL),
    (R.report_row_keys, RQ.REPORT_ROW_KEYS_SQL),
    (R.report_distinct_users, RQ.REPORT_DISTINCT_USERS_SQL),
    (S.stored_readings_typed, SQ.STORED_READINGS_TYPED_SQL),
    (S.stored_segments_typed, SQ.STORED_SEGMENTS_TYPED_SQL),
    (S.store_key_range, SQ.STORE_KEY_RANGE_SQL),
    (S.store_key_lookup, SQ.STORE_KEY_LOOKUP_SQL),
    (S.store_key_ranges_any, SQ.STORE_KEY_RANGES_ANY_SQL),
    (S.store_composite_key_filter, SQ.STORE_COMPOSITE_KEY_FILTER_SQL),
    (S.store_row_count, SQ.STORE_ROW_COUNT_SQL),
    (S.store_count_in_range, SQ.STORE_COUNT_IN_RANGE_SQL),
    (S.store_preview, SQ.STORE_PREVIEW_SQL),
    (S.store_newest_first, SQ.STORE_NEWEST_FIRST_SQL),
    (S.trajectory_history, SQ.TRAJECTORY_HISTORY_SQL),
    (S.store_key_audit, SQ.STORE_KEY_AUDIT_SQL),
    (S.stored_distance_check, SQ.STORED_DISTANCE_CHECK_SQL),
    (S.readings_user_trajectories, SQ.READINGS_USER_TRAJECTORIES_SQL),
    (S.upsert_readings_store, SQ.UPSERT_READINGS_STORE_SQL),
    (S.upsert_segments_store, SQ.UPSERT_SEGMENTS_STORE_SQL),
    (J.daily_loaded_readings, SQ.DAILY_INCREMENTAL_UPSERT_SQL),
    (S.store_topic_delta, SQ.STORE_TOPIC_DELTA_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_store_job_matches_sql(spark, fn, sql, scale):
    folder = data_dir(scale)
    compare_with_sql(fn(spark, folder), folder, sql)
