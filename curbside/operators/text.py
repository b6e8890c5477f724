"""Text lines: tokens with their origin, and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.tokens import split_tokens


def explode_line_tokens(lines: DataFrame, sep: str = " ", line: str = "line") -> DataFrame:
    """One row per token: ``file_name, line_number, position, token``."""
    return lines.select(
        "file_name", "line_number", F.posexplode(split_tokens(line, sep)).alias("position", "token")
    ).select("file_name", "line_number", F.col("position").cast("int").alias("position"), "token")


def word_counts(lines: DataFrame, sep: str = " ", line: str = "line") -> DataFrame:
    """Occurrences of every token over all lines (combined map-side, so common words are cheap)."""
    tokens = lines.select(F.explode(split_tokens(line, sep)).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
