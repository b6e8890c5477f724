"""Whether a captured topic has every message, from sets of offsets kept as bitmaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Which offsets are there, one row for each 32,768 offsets of a partition.

    A row holds one bit per offset, so a topic shrinks to a fraction of its
    size before anything is shuffled.  Bitmaps of several batches merge with
    :func:`merge_offset_bitmaps`.
    """
    return messages.groupBy("kafka_partition", F.bitmap_bucket_number("kafka_offset").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("kafka_offset")).alias("offsets"),
        F.count(F.lit(1)).alias("rows"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )


def merge_offset_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Combine the bitmaps of several batches; an offset may be in more than one."""
    return bitmaps.groupBy("kafka_partition", "bucket").agg(
        F.bitmap_or_agg("offsets").alias("offsets"),
        F.sum("rows").alias("rows"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


def topic_completeness(bitmaps: DataFrame) -> DataFrame:
    """Per partition: its span of offsets, different messages, offsets without a row, and repeated rows."""
    messages = F.sum(F.bitmap_count("offsets"))
    return bitmaps.groupBy("kafka_partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        messages.alias("messages"),
        (F.max("last_offset") - F.min("first_offset") + 1 - messages).alias("missing"),
        (F.sum("rows") - messages).alias("repeated"),
    )
