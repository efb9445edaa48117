"""Publishing lines to a Kafka topic.

The rows to publish are computed by the library (``key``, ``value``,
``key_seq``); this module only hands them to Spark's Kafka sink. Each key is
kept in one Spark task in ``key_seq`` order, and the producer is idempotent
with ``acks=all``, so Kafka's key partitioner puts every message of a key in
one partition in order. The Kafka sink needs the ``spark-sql-kafka`` package
on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_records(messages: DataFrame, tasks: int | None = None) -> DataFrame:
    """(key, value, key_seq) rows as the records the producer sends, in send order.

    Each key lands in one task, sorted by ``key_seq``; key and value are
    UTF-8 bytes.
    """
    parts = messages.repartition(tasks, "key") if tasks else messages.repartition("key")
    ordered = parts.sortWithinPartitions("key", "key_seq")
    return ordered.select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))


def publish_topic(messages: DataFrame, servers: str, topic: str, tasks: int | None = None) -> None:
    """Publish (key, value, key_seq) rows to ``topic``, acknowledged by all replicas."""
    out = as_records(messages, tasks)
    (
        out.write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .option("kafka.max.in.flight.requests.per.connection", "1")
        .save()
    )
