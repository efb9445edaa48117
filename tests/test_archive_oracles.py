"""Archive jobs against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from tests.conftest import compare_with_sql, data_dir
from trackhop.plans import archive as AR
from trackhop.plans import archive_sql as AQ

CASES = [
    (AR.archive_to_feed, AQ.ARCHIVE_TO_FEED_SQL),
    (AR.archive_rejects, AQ.ARCHIVE_REJECTS_SQL),
    (AR.archive_to_topic, AQ.ARCHIVE_TO_TOPIC_SQL),
    (AR.archive_batch_segments, AQ.ARCHIVE_BATCH_SEGMENTS_SQL),
    (AR.event_time_parse, AQ.EVENT_TIME_PARSE_SQL),
    (AR.archive_topic_reconcile, AQ.ARCHIVE_TOPIC_RECONCILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_archive_job_matches_sql(spark, fn, sql, scale):
    folder = data_dir(scale)
    compare_with_sql(fn(spark, folder), folder, sql)
