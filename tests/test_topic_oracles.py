"""Topic jobs against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from tests.conftest import compare_with_sql, data_dir
from trackhop.plans import topic as T
from trackhop.plans import topic_sql as Q

CASES = [
    (T.parse_feed_lines, Q.PARSE_FEED_LINES_SQL),
    (T.topic_quarantine, Q.TOPIC_QUARANTINE_SQL),
    (T.split_valid_substring_rule, Q.SPLIT_VALID_SUBSTRING_RULE_SQL),
    (T.topic_batch_readings, Q.TOPIC_BATCH_READINGS_SQL),
    (T.topic_batch_segments, Q.TOPIC_BATCH_SEGMENTS_SQL),
    (T.readings_with_previous_point, Q.READINGS_WITH_PREVIOUS_POINT_SQL),
    (T.segments_3d_distance, Q.SEGMENTS_3D_DISTANCE_SQL),
    (T.segments_reference_mode, Q.SEGMENTS_REFERENCE_MODE_SQL),
    (T.topic_top_distance, Q.TOPIC_TOP_DISTANCE_SQL),
    (T.topic_top_duration, Q.TOPIC_TOP_DURATION_SQL),
    (T.topic_top_users, Q.TOPIC_TOP_USERS_SQL),
    (T.topic_collection_period, Q.TOPIC_COLLECTION_PERIOD_SQL),
    (T.trajectory_summary, Q.TRAJECTORY_SUMMARY_SQL),
    (T.user_daily_distance, Q.USER_DAILY_DISTANCE_SQL),
    (T.shared_trajectory_ids, Q.SHARED_TRAJECTORY_IDS_SQL),
    (T.late_arrivals, Q.LATE_ARRIVALS_SQL),
    (T.same_second_fixes, Q.SAME_SECOND_FIXES_SQL),
    (T.duplicate_deliveries, Q.DUPLICATE_DELIVERIES_SQL),
    (T.message_key_skew, Q.MESSAGE_KEY_SKEW_SQL),
    (T.topic_to_feed, Q.TOPIC_TO_FEED_SQL),
    (T.rekey_topic, Q.REKEY_TOPIC_SQL),
    (T.segment_speed_outliers, Q.SEGMENT_SPEED_OUTLIERS_SQL),
    (T.trajectory_gaps, Q.TRAJECTORY_GAPS_SQL),
    (T.trajectory_stops, Q.TRAJECTORY_STOPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_topic_job_matches_sql(spark, fn, sql, scale):
    folder = data_dir(scale)
    compare_with_sql(fn(spark, folder), folder, sql)
