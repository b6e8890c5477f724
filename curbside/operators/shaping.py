"""Frame-level shaping helpers: millions columns, text messages and token rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.fines import millions, whole_millions
from curbside.functions.tokens import split_tokens


def with_millions(df: DataFrame, column: str, out: str, scale: int = 3, truncate: bool = False) -> DataFrame:
    """Add ``out`` = ``column`` in millions: rounded half up to ``scale`` places, or truncated."""
    return df.withColumn(out, whole_millions(column) if truncate else millions(column, scale))


def to_messages(df: DataFrame, topic: str, value: str, key: str | None = None) -> DataFrame:
    """Rows -> ``window_end, topic, value`` text messages.

    With ``key`` the value is ``(key,value)`` without spaces, otherwise the bare
    value as text.
    """
    if key is None:
        text = F.col(value).cast("string")
    else:
        text = F.concat(F.lit("("), F.col(key), F.lit(","), F.col(value).cast("string"), F.lit(")"))
    return df.select("window_end", F.lit(topic).alias("topic"), text.alias("value"))


def explode_tokens(lines: DataFrame, sep: str = " ", value: str = "value", ts: str = "ts") -> DataFrame:
    """One ``ts, token`` row per ``sep``-separated token of each line (JVM split rule)."""
    return lines.select(F.col(ts).alias("ts"), F.explode(split_tokens(value, sep)).alias("token"))
