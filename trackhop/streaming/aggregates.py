"""Streaming aggregations maintained across micro-batches and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackhop.operators.parse import parse_messages
from trackhop.operators.readings import ARRIVAL, MESSAGE_ID, latest_per_key

DELTA_SCHEMA = (
    "user_id string, traj_id string, d_segments bigint, d_distance_m double, d_duration_ms bigint, "
    "max_ts_ms bigint, batch_id int"
)


def _upsert_sink(out: str):
    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return sink


def start_trajectory_totals(
    spark: SparkSession, deltas_path: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running totals per trajectory from the ingest's per-batch deltas.

    A streaming ``groupBy().agg()`` in update mode: each micro-batch emits the
    trajectories whose totals changed, and the aggregation state lives in the
    checkpoint. Retractions in the deltas keep the totals equal to those of
    the deduplicated segments table.
    """
    # A replayed ingest batch writes its deltas again under new file names; they count once.
    deltas = spark.readStream.schema(DELTA_SCHEMA).parquet(deltas_path)
    deltas = deltas.dropDuplicates(["user_id", "traj_id", "batch_id"])
    totals = deltas.groupBy("user_id", "traj_id").agg(
        F.sum("d_segments").alias("n_segments"),
        F.sum("d_distance_m").alias("distance_m"),
        F.sum("d_duration_ms").alias("duration_ms"),
        F.max("max_ts_ms").alias("last_ts_ms"),
    )
    w = totals.writeStream.outputMode("update").foreachBatch(_upsert_sink(out))
    return w.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def start_user_collection_period(
    messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """First and last fix time and reading count per user, over distinct valid messages."""
    m = messages.dropDuplicates(list(MESSAGE_ID))
    valid = parse_messages(m).filter(F.col("reason").isNull())
    agg = valid.groupBy("user_id").agg(
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    w = agg.writeStream.outputMode("update").foreachBatch(_upsert_sink(out))
    return w.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def start_latest_positions(
    messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Every user's newest reading; each micro-batch emits the users it read.

    The state is one row per user. Copies of a message and late readings never
    win over a newer one, so no message ids are remembered.
    """
    valid = parse_messages(messages).filter(F.col("reason").isNull())
    agg = latest_per_key(
        valid, ["user_id"], ["ts_ms", *ARRIVAL], ["traj_id", "lat", "lon", "alt", "ts_ms", "partition", "offset"]
    )
    w = agg.writeStream.outputMode("update").foreachBatch(_upsert_sink(out))
    return w.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_latest(spark: SparkSession, out: str, key: list[str]) -> DataFrame:
    """Current rows of an update-mode output: per key, the row of the latest batch."""
    df = spark.read.parquet(out)
    cols = [c for c in df.columns if c not in key and c != "batch_id"]
    return latest_per_key(df, key, ["batch_id"], cols)


def start_distinct_messages(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Every message once: relanded copies are dropped using checkpointed message ids."""
    rows = messages.dropDuplicates(list(MESSAGE_ID)).select("topic", "partition", "offset", "key", "value", "timestamp")
    w = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return w.outputMode("append").trigger(**(trigger or {"availableNow": True})).start()
