"""Kafka topics of citation lines and record messages.

Live topics are read with Spark's Kafka source.  A captured topic -- the same
columns stored as a table -- can stand in for a live one in batch and
streaming jobs; both give ``kafka_partition, kafka_offset, ts, key, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topics(
    spark: SparkSession,
    servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a comma-separated list of topics as a stream of messages."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return as_messages(reader.load())


def as_messages(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows -> ``kafka_partition, kafka_offset, ts, key, value`` as text."""
    return kafka_rows.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def message_text(messages: DataFrame) -> DataFrame:
    """Each message as its time and text value; key, partition and offset dropped."""
    return messages.select("ts", F.col("value").cast("string").alias("value"))


def write_topics(
    df: DataFrame,
    servers: str,
    checkpoint: str,
    topic: str | None = None,
    trigger: str | None = "2 seconds",
    output_mode: str = "append",
):
    """Publish string messages with all-replica acks.

    ``df`` holds ``value`` and optionally ``key``; without ``topic`` a
    ``topic`` column routes each row.  Spark's Kafka sink is at-least-once.
    """
    cols = [c for c in ("key", "value", "topic") if c in df.columns]
    writer = (
        df.select(*cols)
        .writeStream.format("kafka")
        .outputMode(output_mode)
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
        .option("checkpointLocation", checkpoint)
    )
    if topic is not None:
        writer = writer.option("topic", topic)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def send_to_topics(messages: DataFrame, servers: str, topic: str | None = None) -> None:
    """Publish the rows of a batch frame with all-replica acks.

    ``messages`` holds ``value`` and optionally ``key`` and ``headers``; without
    ``topic`` a ``topic`` column routes each row.  A task that is repeated sends
    its messages again.
    """
    columns = [c for c in ("key", "value", "topic", "headers") if c in messages.columns]
    writer = messages.select(*columns).write.format("kafka").option("kafka.bootstrap.servers", servers).option("kafka.acks", "all")
    if "headers" in columns:
        writer = writer.option("includeHeaders", "true")
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()
