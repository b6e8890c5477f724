"""Watched folders: headerless record CSV files and plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.schema import RECORD_SCHEMA


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType = RECORD_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream typed rows from headerless CSV files added to ``folder``.

    Fields not valid for their type read as NULL; a doubled quote inside a
    quoted field is one quote.  Files already present are read first.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files added to ``folder``, old files included.

    Returns ``ts`` (time the line was read), ``file_name`` and ``value``.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(folder)
    return lines.select(
        F.current_timestamp().alias("ts"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value"),
    )


def write_stream(
    df: DataFrame,
    fmt: str = "console",
    checkpoint: str | None = None,
    trigger: str | None = "1 second",
    output_mode: str = "append",
    path: str | None = None,
    **options: str,
):
    """Start a stream into a sink; the console sink prints rows untruncated."""
    writer = df.writeStream.format(fmt).outputMode(output_mode)
    if fmt == "console":
        writer = writer.option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    for k, v in options.items():
        writer = writer.option(k, v)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start(path) if path else writer.start()
