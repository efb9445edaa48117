"""Messages prepared for the topic decode back to the readings they came from."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from trackhop.operators.parse import parse_messages
from trackhop.plans import archive as AR
from trackhop.sinks.kafka import as_records


def test_archive_records_round_trip(spark):
    folder = data_dir("odd")
    records = as_records(AR.archive_to_topic(spark, folder))
    # Landed as a consumer would see them: one topic, one partition per task.
    landed = records.select(
        "key", "value", F.lit("t").alias("topic"), F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    parsed = parse_messages(landed)
    assert parsed.filter(F.col("reason").isNotNull()).count() == 0
    cols = ["user_id", "traj_id", "lat", "lon", "alt", "ts_ms"]
    got = parsed.select(*cols).collect()
    want = AR.kept_lines(spark, folder).select(*cols).collect()
    assert_same_rows(got, want, cols)
    keys = parsed.select(F.col("key").cast("string").alias("k"), F.concat_ws("|", "user_id", "traj_id").alias("t"))
    assert keys.filter(F.col("k") != F.col("t")).count() == 0
