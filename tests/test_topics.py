"""Kafka-shaped rows become the library's message columns (no broker needed)."""

from __future__ import annotations

import datetime as dt

from curbside.sources.topics import as_messages, message_text


def test_kafka_rows_to_messages(spark):
    # Rows shaped like Spark's Kafka source output; the contents are made up for the test.
    when = dt.datetime(2019, 6, 3, 14, 0, 7, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame(
        [(b"k1", "T1,d,CA".encode(), "testingNew", 3, 42, when, 0), (None, "Ünïcode,x".encode(), "testingNew", 0, 7, when, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    msgs = as_messages(rows)
    assert msgs.columns == ["kafka_partition", "kafka_offset", "ts", "key", "value"]
    got = [tuple(r) for r in msgs.collect()]
    assert got[0][:2] == (3, 42) and got[0][3:] == ("k1", "T1,d,CA")
    assert got[1][3:] == (None, "Ünïcode,x")
    text = message_text(msgs)
    assert text.columns == ["ts", "value"] and text.count() == 2
