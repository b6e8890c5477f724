"""The live metrics job: late lines, retries, stops and withdrawn messages.  All lines are made up."""

from __future__ import annotations

from pathlib import Path

import pytest

from curbside.operators import windows
from curbside.streaming import metrics, runner
from curbside.streaming.deliveries import first_deliveries
from tests.lines_fixture import topic_rows
from tests.test_outputs import forget_last_batch
from tests.test_streaming import add_file, message_set, stream_of


def line(ticket: int, code: str, fine: int, state: str = "X") -> str:
    return f"T{ticket},d,,,,{state},,,,,,,,,{code},,{fine}"


#: Twelve files whose times go back and forth; the ninth takes back most of a fine.
FILES = [
    [((7 * n) % 12 + i / 2, line(10 * n + i, "AB"[i % 2], 20 + n if n != 8 else -60, "XYZ"[n % 3])) for i in range(4)]
    for n in range(12)
]


def feed(spark, folder, files, first=0):
    for n, rows in enumerate(files, first):
        add_file(topic_rows(spark, rows, first_offset=100 * n), folder, n)


def run(spark, scratch, send=None, **options):
    send = send or metrics.to_captured_topic(f"{scratch}/topics")
    metrics.run_live_metrics(stream_of(spark, f"{scratch}/src"), f"{scratch}/tables", f"{scratch}/checkpoint", send, **options)
    return message_set(metrics.read_captured_topic(spark, f"{scratch}/topics"))


def test_last_message_of_each_window_is_the_batch_result(spark, scratch, monkeypatch):
    monkeypatch.setattr(runner, "MERGE_WIDTH", 3)
    feed(spark, f"{scratch}/src", FILES[:7])
    run(spark, scratch)
    forget_last_batch(Path(scratch) / "checkpoint")
    feed(spark, f"{scratch}/src", FILES[7:], first=7)
    got = run(spark, scratch)
    assert got == message_set(windows.live_metric_messages(topic_rows(spark, [row for rows in FILES for row in rows])))
    sent = runner.read_batches(spark, f"{scratch}/topics", metrics.MESSAGES).collect()
    assert any(r.value is None for r in sent), "a sum that fell to the threshold is withdrawn"


def test_messages_wait_while_the_sink_is_down(spark, scratch):
    feed(spark, f"{scratch}/src", FILES[:2])

    def down(*_):
        raise RuntimeError("no broker")

    with pytest.raises(Exception):
        run(spark, scratch, down)
    got = run(spark, scratch)
    assert got == message_set(windows.live_metric_messages(topic_rows(spark, FILES[0] + FILES[1])))


def test_unchanged_messages_are_not_sent_again(spark, scratch):
    sent = []
    feed(spark, f"{scratch}/src", [[(1, line(1, "A", 70))], [(1, line(2, "B", 10))]])
    run(spark, scratch, lambda messages, batch: sent.append(sorted({(r.topic, r.value) for r in messages.collect()})))
    assert sent[0] == [("real1", "1"), ("real2", "(A,70)"), ("real3", "(A,1)"), ("real4", "(X,70)")]
    assert sent[1] == [("real1", "2"), ("real3", "(B,1)")]


def test_repeated_deliveries_count_once_however_late(spark, scratch):
    first, second = FILES[0], FILES[1]
    feed(spark, f"{scratch}/src", [first, second + second[:1], first[:3]])
    got = run(spark, scratch, dedup=True, topics={"count": "n", "code_count": "c"})
    expected = windows.live_metric_messages(topic_rows(spark, first + second), topics={"count": "n", "code_count": "c"})
    assert got == message_set(expected)


def test_first_deliveries_tell_null_from_empty_and_repeat_after_a_stop(spark, scratch):
    rows = [(0, i, float(s), key, value) for i, (s, key, value) in enumerate(
        [(1, None, "a"), (1, "", "a"), (1, "a", ""), (1, "a", None), (1, None, None), (1, None, "a"), (2, None, "a")]
    )]
    batch = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, s double, key string, value string")
    batch = batch.selectExpr("kafka_partition", "kafka_offset", "timestamp_seconds(s) AS ts", "key", "value")
    index = f"{scratch}/index"
    for _ in range(2):
        assert first_deliveries(batch, index, 0, "query").count() == 6
    assert first_deliveries(batch, index, 1, "query").count() == 0
