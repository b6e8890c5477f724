"""Text folders: tail every line, count words per two-second batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.windows import tumbling_token_counts
from curbside.sources.files import read_text_stream, write_stream
from curbside.streaming.runner import run_batches


def start_directory_tail(spark: SparkSession, folder: str, checkpoint: str | None = None):
    """Print every line of files in ``folder`` (present at start or added later), polling each second."""
    return write_stream(read_text_stream(spark, folder), "console", checkpoint, trigger="1 second")


def tumbling_word_partials(lines: DataFrame, size: str = "2 seconds") -> DataFrame:
    """Word counts of one input per tumbling window of arrival time."""
    return tumbling_token_counts(lines, size=size)


def run_word_count_feed(lines: DataFrame, table: str, checkpoint: str, size: str = "2 seconds", trigger: dict | None = None, wait: bool = True):
    """Per-batch word counts of tumbling ``size`` windows on ``arrived_at``, merged on read."""
    return run_batches(lines, table, checkpoint, lambda b: tumbling_word_partials(b, size), trigger=trigger, wait=wait, merge=merge_word_counts)


def merge_word_counts(partials: DataFrame) -> DataFrame:
    """Sum word counts of the same window and token from several batches."""
    return partials.groupBy("window_end", "token").agg(F.sum("occurrences").alias("occurrences"))
