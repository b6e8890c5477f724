"""Jobs over lines of text files (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import text as ops
from curbside.sources.tables import read_table, stream_table
from curbside.streaming import text as stream_jobs
from curbside.streaming.runner import batch_schema, read_batches, read_folder, run_to_folder
from curbside.workspace import run_dir


def explode_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token with its file, line and position."""
    return ops.explode_line_tokens(read_table(spark, data_dir, "text_lines"))


def word_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over all lines."""
    return ops.word_counts(read_table(spark, data_dir, "text_lines"))


def directory_line_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every line unchanged with its file and line number; return what was emitted."""
    work = run_dir(spark, "directory_line_tail")
    lines = stream_table(spark, data_dir, "text_lines").select("file_name", "line_number", "line")
    run_to_folder(lines, f"{work}/lines", f"{work}/checkpoint")
    return read_folder(spark, f"{work}/lines", lines.schema)


def word_count_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per tumbling 2 s window of arrival time, from a stream."""
    work = run_dir(spark, "word_count_feed")
    lines = stream_table(spark, data_dir, "text_lines")
    schema = batch_schema(lines, stream_jobs.tumbling_word_partials)
    stream_jobs.run_word_count_feed(lines, f"{work}/partials", f"{work}/checkpoint")
    return stream_jobs.merge_word_counts(read_batches(spark, f"{work}/partials", schema).drop("batch_id"))
