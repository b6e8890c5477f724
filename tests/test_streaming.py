"""Streaming jobs over folders of Parquet files: several micro-batches, late rows and restarts."""

from __future__ import annotations

import os

from curbside.operators import lines as ops
from curbside.operators import windows
from curbside.schema import TOPIC_SCHEMA
from curbside.streaming import archive, metrics, runner, state
from curbside.streaming import windows as stream_windows
from curbside.streaming.runner import batch_schema, read_batches, read_folder
from tests.lines_fixture import VALID, topic_rows


def stream_of(spark, folder):
    return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def add_file(df, folder, name):
    """Drop one more Parquet file into the watched folder (``name`` is only a label)."""
    df.coalesce(1).write.mode("append").parquet(folder)


def message_set(df):
    return sorted((int(r.window_end.timestamp()), r.topic, r.value) for r in df.collect())


def test_archive_keeps_each_message_once(spark, scratch):
    src, table, ck = f"{scratch}/src", f"{scratch}/archive", f"{scratch}/ck"
    rows = topic_rows(spark, VALID)
    add_file(rows, src, "f1")
    add_file(rows.limit(2), src, "f2")
    archive.run_archive(stream_of(spark, src), table, ck)
    archive.run_archive(stream_of(spark, src), table, ck)
    got = read_folder(spark, table, ops.archive_rows(rows).schema)
    assert got.count() == 4
    assert {r.event_date.isoformat() for r in spark.read.parquet(table).select("event_date").distinct().collect()} == {"1970-01-01"}


def test_running_counts_complete_mode(spark, scratch):
    src, table, ck = f"{scratch}/src", f"{scratch}/counts", f"{scratch}/ck"
    add_file(topic_rows(spark, VALID[:2]), src, "f1")
    schema = batch_schema(state.running_code_counts(stream_of(spark, src)))
    state.run_running_counts(stream_of(spark, src), table, ck)
    first = {r.violation_code: r.tickets for r in state.read_running_counts(spark, table, schema).collect()}
    assert first == {"A": 2}
    # Stop, add input, resume from the same checkpoint: the state carries on.
    add_file(topic_rows(spark, VALID[2:], first_offset=2), src, "f2")
    state.run_running_counts(stream_of(spark, src), table, ck)
    got = {r.violation_code: r.tickets for r in state.read_running_counts(spark, table, schema).collect()}
    assert got == {"A": 2, "B": 2}


def test_latest_record_per_key_applies_updates_and_deletes(spark, scratch):
    # Lines and messages made up for the test.
    src, table, ck = f"{scratch}/src", f"{scratch}/changes", f"{scratch}/ck"
    one = spark.createDataFrame(
        [(0, 0, 1.0, "1", '{"id":1,"name":"a"}'), (0, 1, 1.0, "2", '{"id":2,"name":"b"}'), (0, 2, 2.0, "3", '{"id":3}')],
        "kafka_partition int, kafka_offset long, sec double, key string, value string",
    )
    two = spark.createDataFrame(
        [(0, 3, 3.0, "1", '{"id":1,"name":"a2"}'), (0, 4, 3.0, "2", None), (0, 5, 0.5, "3", '{"id":30}')],
        "kafka_partition int, kafka_offset long, sec double, key string, value string",
    )
    for name, df in (("f1", one), ("f2", two)):
        add_file(df.selectExpr("kafka_partition", "kafka_offset", "timestamp_seconds(sec) as ts", "key", "value"), src, name)
    stream = stream_of(spark, src)
    schema = state.latest_schema(stream)
    state.run_latest_records(stream, table, ck)
    got = sorted((r.key, r.id, r.name) for r in state.read_latest_records(spark, table, schema).collect())
    assert got == [("1", 1, "a2"), ("3", 3, None)]
    # Resume after a stop: a newer message brings key 2 back.
    back = spark.createDataFrame([(0, 6, 9.0, "2", '{"id":2,"name":"b2"}')], "kafka_partition int, kafka_offset long, sec double, key string, value string")
    add_file(back.selectExpr("kafka_partition", "kafka_offset", "timestamp_seconds(sec) as ts", "key", "value"), src, "f3")
    state.run_latest_records(stream_of(spark, src), table, ck)
    got = sorted((r.key, r.id, r.name) for r in state.read_latest_records(spark, table, schema).collect())
    assert got == [("1", 1, "a2"), ("2", 2, "b2"), ("3", 3, None)]


def test_late_old_message_does_not_bring_a_deleted_key_back(spark, scratch, monkeypatch):
    """Also not after the deletion was merged with other batches.  Messages made up for the test."""
    monkeypatch.setattr(runner, "MERGE_WIDTH", 2)
    src, table, ck = f"{scratch}/src", f"{scratch}/changes", f"{scratch}/ck"
    sent = [(5.0, '{"id":1}'), (9.0, None), (7.0, '{"id":1,"name":"old"}'), (1.0, "{}")]
    for offset, (sec, value) in enumerate(sent):
        row = spark.createDataFrame([(0, offset, sec, "1", value)], "kafka_partition int, kafka_offset long, sec double, key string, value string")
        add_file(row.selectExpr("kafka_partition", "kafka_offset", "timestamp_seconds(sec) as ts", "key", "value"), src, offset)
    stream = stream_of(spark, src)
    state.run_latest_records(stream, table, ck)
    assert state.read_latest_records(spark, table, state.latest_schema(stream)).count() == 0
    assert read_batches(spark, table, state.latest_schema(stream)).count() == 1


def test_watermarked_append_emits_closed_windows_once(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    rows = topic_rows(spark, VALID)
    # A valid row far in the future moves the watermark past every window above.
    flush = topic_rows(spark, [(1000, "T0,d,,,,Z,,,,,,,,,Q,,1")], first_offset=10)
    add_file(rows, src, "f1")
    add_file(flush, src, "f2")
    from curbside.streaming.runner import run_to_folder

    messages = windows.live_metric_messages(stream_of(spark, src), watermark="2 seconds")
    run_to_folder(messages, out, ck)
    got = message_set(read_folder(spark, out, messages.schema))
    assert got == message_set(windows.live_metric_messages(rows))


def test_early_updates_converge_to_final_values(spark, scratch):
    src, table, ck = f"{scratch}/src", f"{scratch}/revisions", f"{scratch}/ck"
    for i, part in enumerate((VALID[:2], VALID[2:3], VALID[3:])):
        add_file(topic_rows(spark, part, first_offset=10 * i), src, f"f{i}")
    stream = stream_of(spark, src)
    schema = batch_schema(windows.live_metric_messages(stream))
    metrics.run_early_updates(stream, table, ck)
    revisions = read_batches(spark, table, schema).collect()
    assert len({r.batch_id for r in revisions}) == 3

    def ident(r):
        key = r.value.split(",")[0] if r.value.startswith("(") else None
        return (int(r.window_end.timestamp()), r.topic, key)

    newest = {}
    for r in sorted(revisions, key=lambda r: r.batch_id):
        newest[ident(r)] = r.value
    final = {ident(r): r.value for r in windows.live_metric_messages(topic_rows(spark, VALID)).collect()}
    assert newest == final
    shown = metrics.newest_revisions(read_batches(spark, table, schema))
    assert sorted(ident(r) + (r.value,) for r in shown.collect()) == sorted(k + (v,) for k, v in final.items())


def test_early_updates_add_up_over_merged_batches_without_a_state_store(spark, scratch, monkeypatch):
    """Each file has one line of the same code and second, so a batch emits the count so far."""
    monkeypatch.setattr(runner, "MERGE_WIDTH", 2)
    for i in range(5):
        add_file(topic_rows(spark, [(2 + 100 * (i == 3), "T8,d,,,,X,,,,,,,,,A,,40")], first_offset=i), f"{scratch}/src", f"f{i}")
    stream = stream_of(spark, f"{scratch}/src")
    metrics.run_early_updates(stream, f"{scratch}/revisions", f"{scratch}/ck")
    revisions = read_batches(spark, f"{scratch}/revisions", batch_schema(windows.live_metric_messages(stream)))
    counts = revisions.where("topic = 'real1'").select("batch_id", "value").distinct().collect()
    assert sorted((r.batch_id, r.value) for r in counts) == [(0, "1"), (1, "2"), (2, "3"), (3, "1"), (4, "4")]
    assert not os.path.exists(f"{scratch}/ck/state")


def test_tasks_for_many_tokens_grow_with_the_lines(spark, scratch, monkeypatch):
    monkeypatch.setattr(windows, "LINES_PER_TASK", 3)
    monkeypatch.setattr(stream_windows, "ROWS_PER_TASK", 7)
    rows = topic_rows(spark, [(i // 4, f"T{i},,x,x") for i in range(40)])
    for count in windows.window_token_counts, windows.window_count_by_ticket:
        dealt, plain = count(rows, tasks=windows.tasks_for(rows)), count(rows)
        assert dealt.rdd.getNumPartitions() == 14
        assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, plain.collect()))
    twice = plain.union(plain)
    merged = stream_windows.merge_window_partials(twice, {"occurrences": "sum"}, ["ticket_number"])
    assert merged.rdd.getNumPartitions() == -(-twice.count() // 7)
    assert sorted((*r[:2], r[2] / 2) for r in merged.collect()) == sorted(map(tuple, plain.collect()))


def test_window_partials_merge_to_batch_results(spark, scratch):
    from curbside.streaming import windows as stream_windows

    src = f"{scratch}/src"
    late = topic_rows(spark, [(2, "T8,d,,,,X,,,,,,,,,A,,40")], first_offset=20)
    for i, part in enumerate((VALID[:2], VALID[2:])):
        add_file(topic_rows(spark, part, first_offset=10 * i), src, f"f{i}")
    add_file(late, src, "late")
    everything = topic_rows(spark, VALID).union(late)
    cases = [
        (windows.window_stats_by_code, ["violation_code"],
         {"tickets": "sum", "total_fine": "sum", "min_fine": "min", "max_fine": "max"}, windows.window_stats_by_code(everything)),
        (lambda b: windows.window_fines_over_threshold(b, None), ["violation_code"], {"total_fine": "sum"},
         windows.window_fines_over_threshold(everything, 50)),
    ]
    for n, (partial, keys, merges, want) in enumerate(cases):
        table, ck = f"{scratch}/t{n}", f"{scratch}/ck{n}"
        stream = stream_of(spark, src)
        stream_windows.run_window_metric(stream, table, ck, partial, merges, keys)
        got = stream_windows.read_window_metric(spark, table, partial(stream).schema, merges, keys)
        if n == 1:
            got = got.filter("total_fine > 50")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_window_sketch_partials_merge(spark, scratch):
    from pyspark.sql import functions as F

    from curbside.streaming import windows as stream_windows

    src, table, ck = f"{scratch}/src", f"{scratch}/t", f"{scratch}/ck"
    add_file(topic_rows(spark, VALID[:2]), src, "f1")
    add_file(topic_rows(spark, VALID[2:], first_offset=2), src, "f2")
    stream = stream_of(spark, src)
    partial = windows.window_ticket_sketches
    stream_windows.run_window_metric(stream, table, ck, partial, {"sketch": "hll"})
    merged = stream_windows.read_window_metric(spark, table, partial(stream).schema, {"sketch": "hll"})
    got = merged.select("window_end", F.hll_sketch_estimate("sketch").alias("n"))
    want = windows.approx_window_distinct_tickets(topic_rows(spark, VALID)).withColumnRenamed("distinct_tickets", "n")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
