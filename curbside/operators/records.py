"""Five-field records: CSV lines to typed rows, JSON messages, validation and latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.records import (
    bad_value,
    csv_field_count,
    decode_problem,
    decoded_fields,
    encode_json,
    json_document,
    raw_record,
    typed_fields,
)
from curbside.schema import RECORD_FIELDS


def parse_record_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file_name", "line_number")) -> DataFrame:
    """Typed records of the non-empty lines; invalid or missing fields are NULL."""
    raw = raw_record(line).alias("_r")
    kept = [c for c in keep if c in lines.columns]
    return (
        lines.filter(F.col(line) != F.lit(""))
        .select(*kept, raw)
        .select(*kept, *typed_fields(F.col("_r")))
    )


def record_line_problems(lines: DataFrame, line: str = "line") -> DataFrame:
    """Non-empty lines breaking the schema: ``reason`` 'field_count' or 'bad_value'."""
    reason = F.when(csv_field_count(line) != F.lit(len(RECORD_FIELDS)), F.lit("field_count")).when(
        bad_value(raw_record(line)), F.lit("bad_value")
    )
    return (
        lines.filter(F.col(line) != F.lit(""))
        .select("file_name", "line_number", line, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def encode_records(records: DataFrame, key: str = "id") -> DataFrame:
    """Typed records -> messages ``key`` (the ``key`` field as text, NULL when NULL), ``value`` (compact JSON)."""
    return records.select(F.col(key).cast("string").alias("key"), encode_json().alias("value"))


def decode_records(messages: DataFrame, time_column: str = "ts") -> DataFrame:
    """JSON messages -> the five typed fields plus ``timestamp``; bad messages give NULL fields."""
    doc = json_document("value").alias("_doc")
    return messages.select(doc, F.col(time_column).alias("timestamp")).select(
        *decoded_fields(F.col("_doc")), "timestamp"
    )


def decode_quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose non-NULL value is not a JSON object or has a mistyped field."""
    return messages.select(
        "kafka_partition", "kafka_offset", "ts", "key", "value", decode_problem("value").alias("reason")
    ).filter(F.col("reason").isNotNull())


def latest_per_key(messages: DataFrame) -> DataFrame:
    """Newest message per non-NULL key: greatest ts, then offset, then partition.

    Returns ``key, ts, deleted`` and the message ``value``; a NULL value marks
    a deletion.  ``max_by`` is combined map-side, so a hot key stays cheap, and
    results of disjoint inputs merge by applying it again.
    """
    order = F.struct("ts", "kafka_offset", "kafka_partition")
    latest = F.max_by(F.struct("ts", "kafka_offset", "kafka_partition", "value"), order)
    return (
        messages.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(latest.alias("_m"))
        .select(
            "key",
            F.col("_m.ts").alias("ts"),
            F.col("_m.kafka_offset").alias("kafka_offset"),
            F.col("_m.kafka_partition").alias("kafka_partition"),
            F.col("_m.value").alias("value"),
        )
    )


def current_records(latest: DataFrame) -> DataFrame:
    """Live keys of a latest-per-key table with their decoded fields (deleted keys removed)."""
    doc = json_document("value").alias("_doc")
    return (
        latest.filter(F.col("value").isNotNull())
        .select("key", "ts", doc)
        .select("key", "ts", *decoded_fields(F.col("_doc")))
    )
