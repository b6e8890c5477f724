"""Keyed state kept up to date by streams: running counts and latest record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.operators.lines import valid_lines
from curbside.operators.records import current_records, latest_per_key
from curbside.streaming.runner import batch_schema, read_batches, run_batches


def running_code_counts(lines: DataFrame) -> DataFrame:
    """Running count of valid lines per violation code (state: one row per code)."""
    return valid_lines(lines).groupBy("violation_code").agg(F.count(F.lit(1)).alias("tickets"))


def run_running_counts(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, wait: bool = True):
    """Complete-mode counts: each trigger replaces the table by the updated one."""
    return run_batches(running_code_counts(lines), table, checkpoint, None, output_mode="complete", trigger=trigger, wait=wait)


def read_running_counts(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest full table of running counts."""
    return read_batches(spark, table, schema).drop("batch_id")


def run_latest_records(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, wait: bool = True):
    """Upsert stream: each micro-batch stores its newest message per key.

    Batches are merged as they grow in number.  Deletions stay as marks, so an
    old message that comes late cannot bring a deleted key back.
    """
    return run_batches(messages, table, checkpoint, latest_per_key, trigger=trigger, wait=wait, merge=latest_per_key)


def latest_schema(messages: DataFrame) -> StructType:
    """Schema of the table written by :func:`run_latest_records`."""
    return batch_schema(messages, latest_per_key)


def read_latest_records(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The keyed table: newest message per key over all batches, deleted keys removed, fields decoded."""
    merged = latest_per_key(read_batches(spark, table, schema).drop("batch_id"))
    return current_records(merged)
