"""Jobs over record files (``record_lines``) and the relay topic (``record_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import records as ops
from curbside.schema import RECORD_FIELDS
from curbside.sources.tables import read_table, stream_table
from curbside.streaming import relay, state
from curbside.streaming.runner import read_folder, run_to_folder
from curbside.workspace import run_dir


def read_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every non-empty record line, with file and line number."""
    return ops.parse_record_lines(read_table(spark, data_dir, "record_lines"))


def record_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record lines that break the five-field schema, with the reason."""
    return ops.record_line_problems(read_table(spark, data_dir, "record_lines"))


def record_decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay messages that do not decode cleanly, with the reason."""
    return ops.decode_quarantine(read_table(spark, data_dir, "record_messages"))


def record_files_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream record lines into keyed JSON messages (the relay topic) and return them."""
    work = run_dir(spark, "record_files_to_messages")
    messages = relay.record_messages(stream_table(spark, data_dir, "record_lines"))
    run_to_folder(messages, f"{work}/topic", f"{work}/checkpoint")
    return read_folder(spark, f"{work}/topic", messages.schema)


def record_messages_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream relay messages into typed rows with their message time and return them."""
    work = run_dir(spark, "record_messages_to_rows")
    rows = ops.decode_records(stream_table(spark, data_dir, "record_messages"))
    run_to_folder(rows, f"{work}/rows", f"{work}/checkpoint")
    return read_folder(spark, f"{work}/rows", rows.schema)


def record_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both relay queries at once: lines -> JSON topic -> typed rows; returns the rows."""
    work = run_dir(spark, "record_relay")
    lines = stream_table(spark, data_dir, "record_lines")
    relay.run_relay(lines, f"{work}/topic", f"{work}/rows", f"{work}/checkpoints")
    schema = "id INT, name STRING, year INT, rating DOUBLE, duration INT, timestamp TIMESTAMP"
    return spark.read.schema(schema).parquet(f"{work}/rows").select(*RECORD_FIELDS)


def latest_record_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stream of the relay topic into a keyed table; return the live keys."""
    work = run_dir(spark, "latest_record_per_key")
    messages = stream_table(spark, data_dir, "record_messages")
    schema = state.latest_schema(messages)
    state.run_latest_records(messages, f"{work}/changes", f"{work}/checkpoint")
    return state.read_latest_records(spark, f"{work}/changes", schema)
