"""Reading a live Kafka topic as a stream of messages.

The rows have the shape of the landed ``feed_messages`` table, so every
streaming job in ``trackhop.streaming`` takes either. Needs the
``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest", max_offsets: int | None = None) -> DataFrame:
    """Subscribe to ``topic``; a fresh checkpoint starts from ``starting`` offsets."""
    r = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets:
        r = r.option("maxOffsetsPerTrigger", max_offsets)
    return r.load().select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
