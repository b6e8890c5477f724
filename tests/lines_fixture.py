"""Hand-written citation lines (made up for the tests) as topic rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from curbside.schema import TOPIC_SCHEMA

VALID = [
    (1, "T1,d,,,,X,,,,,,,,,A,,50"),
    (3, "T2,d,,,,X,,,,,,,,,A,,25"),
    (3, "T2,d,,,,Y,,,,,,,,,B,,50"),
    (10, "T3,d,,,,Y,,,,,,,,,B,,73,extra,fields"),
]

INVALID = [
    "T4,d",
    "T5,d,,,,X,,,,,,,,,A,,",
    "T6,d,,,,X,,,,,,,,,A,,50.0",
    "T7,d,,,,X,,,,,,,,,A,, 50",
    "T8,d,,,,X,,,,,,,,,A,,2147483648",
    'T9,d,,,,X,,,,,,,,,A,"STANDING, ALLEY",50',
]


def topic_rows(spark, rows, partition=0, first_offset=0, key=None):
    """(epoch_seconds, value) pairs -> topic rows with consecutive offsets."""
    data = [(partition, first_offset + i, float(sec), key, value) for i, (sec, value) in enumerate(rows)]
    df = spark.createDataFrame(data, "kafka_partition int, kafka_offset long, sec double, key string, value string")
    return df.select(
        "kafka_partition", "kafka_offset", F.timestamp_seconds("sec").alias("ts"), "key", "value"
    ).select([F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMA.fields])


def by_end(rows, value):
    """{window end in epoch seconds: sorted values}."""
    out = {}
    for r in rows:
        out.setdefault(int(r.window_end.timestamp()), []).append(value(r))
    return {k: sorted(v) for k, v in out.items()}
