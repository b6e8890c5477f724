"""Citation lines: typing by position, quarantine, redeliveries, lateness and window metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.operators import lines as ops
from curbside.operators import windows
from tests.lines_fixture import INVALID, VALID, by_end, topic_rows


@pytest.fixture(scope="module")
def valid(spark):
    return topic_rows(spark, VALID)


def test_parse_valid_lines(valid):
    rows = ops.parse_citation_lines(valid).collect()
    assert [(r.ticket_number, r.plate_state, r.violation_code, r.fine, r.is_valid) for r in rows] == [
        ("T1", "X", "A", 50, True),
        ("T2", "X", "A", 25, True),
        ("T2", "Y", "B", 50, True),
        ("T3", "Y", "B", 73, True),
    ]


def test_invalid_lines_and_reasons(spark):
    bad = topic_rows(spark, [(5, v) for v in INVALID + [""]])
    parsed = ops.parse_citation_lines(bad).collect()
    assert not any(r.is_valid for r in parsed)
    reasons = [r.reason for r in ops.quarantine_lines(bad).collect()]
    assert reasons == ["too_short"] + ["bad_fine"] * 5 + ["too_short"]
    assert ops.parse_citation_lines(bad, on_error="drop").count() == 0
    with pytest.raises(Exception):
        ops.parse_citation_lines(bad, on_error="fail").collect()


def test_clean_plus_quarantine_is_everything(spark):
    mixed = topic_rows(spark, VALID + [(5, v) for v in INVALID])
    clean, quarantine = ops.split_valid_invalid(mixed)
    assert clean.count() == 4 and quarantine.count() == 6


def test_signed_and_boundary_fines(spark):
    # Lines and messages made up for the test.
    rows = topic_rows(spark, [(1, "a,,,,,S,,,,,,,,,C,,-2147483648"), (1, "a,,,,,S,,,,,,,,,C,,+7"), (1, "a,,,,,S,,,,,,,,,C,,٣")])
    fines = [r.fine for r in ops.parse_citation_lines(rows).collect()]
    assert fines == [-2147483648, 7, None]


def test_redelivery_dedup(spark):
    # Made-up messages: one delivered three times at later offsets, once more on another partition.
    a = topic_rows(spark, [(1, "x,1"), (1, "x,1"), (2, "y,2")], partition=1, first_offset=10)
    b = topic_rows(spark, [(1, "x,1")], partition=0, first_offset=11)
    got = sorted(tuple(r) for r in ops.dedup_redeliveries(a.union(b)).select("kafka_partition", "kafka_offset", "value", "copies").collect())
    assert got == [(1, 10, "x,1", 3), (1, 12, "y,2", 1)]


def test_late_lines_blocks_agree(spark):
    rows = [(10, "a"), (11, "b"), (5, "late by 6"), (12, "c"), (10.5, "late by 1.5"), (20, "d"), (17.9, "late by 2.1")]
    df = topic_rows(spark, rows, partition=2)
    df = df.union(df.limit(1))
    for block in (1, 2, 1_000_000):
        got = [(r.kafka_offset, round(r.delay_seconds, 6)) for r in ops.late_lines(df, 2.0, block=block).orderBy("kafka_offset").collect()]
        assert got == [(2, 6.0), (6, 2.1)]


def test_window_metrics(valid):
    counts = by_end(windows.window_line_count(valid).collect(), lambda r: r.tickets)
    assert counts == {2: [1], 4: [3], 6: [3], 8: [3], 10: [3], 12: [3], 14: [1], 16: [1], 18: [1], 20: [1]}
    assert sum(v[0] for v in counts.values()) == 5 * 4
    sums = by_end(windows.window_fines_over_threshold(valid, 50).collect(), lambda r: (r.violation_code, r.total_fine))
    assert sums == {4: [("A", 75)], 6: [("A", 75)], 8: [("A", 75)], 10: [("A", 75)], 12: [("B", 123)],
                    14: [("B", 73)], 16: [("B", 73)], 18: [("B", 73)], 20: [("B", 73)]}
    codes = by_end(windows.window_count_by_code(valid).collect(), lambda r: (r.violation_code, r.tickets))
    assert codes[2] == [("A", 1)] and codes[8] == [("A", 2), ("B", 1)] and codes[12] == [("A", 1), ("B", 2)]
    states = by_end(windows.window_max_fine_by_state(valid).collect(), lambda r: (r.plate_state, r.max_fine))
    assert states[2] == [("X", 50)] and states[6] == [("X", 50), ("Y", 50)] and states[12] == [("X", 25), ("Y", 73)]
    tickets = by_end(windows.window_count_by_ticket(valid).collect(), lambda r: (r.ticket_number, r.occurrences))
    assert tickets[4] == [("T1", 1), ("T2", 2)] and tickets[14] == [("T3", 1)]
    stats = by_end(windows.window_stats_by_code(valid).collect(), lambda r: (r.violation_code, r.tickets, r.total_fine, r.min_fine, r.max_fine))
    assert stats[12] == [("A", 1, 25, 25, 25), ("B", 2, 123, 50, 73)]


def test_live_messages_batch(valid):
    msgs = windows.live_metric_messages(valid).collect()
    assert len(msgs) == 49
    at = {}
    for r in msgs:
        at.setdefault((int(r.window_end.timestamp()), r.topic), []).append(r.value)
    assert at[(2, "real1")] == ["1"] and (2, "real2") not in at
    assert sorted(at[(12, "real3")]) == ["(A,1)", "(B,2)"]
    assert at[(12, "real2")] == ["(B,123)"]
    assert sorted(at[(12, "real4")]) == ["(X,25)", "(Y,73)"]


def test_fine_sum_of_exactly_threshold_is_not_sent(spark):
    # Lines and messages made up for the test.
    rows = topic_rows(spark, [(1, "a,,,,,S,,,,,,,,,C,,30"), (1, "a,,,,,S,,,,,,,,,C,,20")])
    assert windows.window_fines_over_threshold(rows, 50).count() == 0
    only = windows.live_metric_messages(rows, topics={"fine_sum": "averageFine"})
    assert only.count() == 0


def test_token_windows(spark):
    # Lines and messages made up for the test.
    rows = topic_rows(spark, [(1, "a,b,a"), (1, "a,,b,,"), (1, ",a"), (1, ",,"), (1, "")])
    got = by_end(windows.window_token_counts(rows).filter(F.col("window_end") == F.timestamp_seconds(F.lit(2))).collect(),
                 lambda r: (r.token, r.occurrences))
    assert got == {2: [("", 3), ("a", 4), ("b", 2)]}


def test_shaping_helpers(spark, valid):
    from curbside.operators.shaping import explode_tokens, to_messages, with_millions

    counts = windows.window_count_by_code(valid)
    msgs = sorted(r.value for r in to_messages(counts, "real3", "tickets", key="violation_code").filter("window_end = timestamp_seconds(12)").collect())
    assert msgs == ["(A,1)", "(B,2)"]
    bare = {r.value for r in to_messages(windows.window_line_count(valid), "real1", "tickets").collect()}
    assert bare == {"1", "3"}
    df = spark.createDataFrame([(1234500,)], "n long")
    assert with_millions(df, "n", "m").first().m == 1.235
    assert with_millions(df, "n", "m", truncate=True).first().m == 1.0
    assert explode_tokens(valid, ",").count() == 17 + 17 + 17 + 19


def test_triage_matches_split(spark):
    mixed = topic_rows(spark, VALID + [(5, v) for v in INVALID])
    triaged = ops.triaged_lines(mixed)
    assert triaged.filter("outcome = 'clean'").count() == 4
    quarantine = triaged.filter("outcome = 'quarantine'").select("kafka_partition", "kafka_offset", "ts", "value", "reason")
    assert sorted(map(tuple, quarantine.collect())) == sorted(map(tuple, ops.quarantine_lines(mixed).collect()))
    clean = triaged.filter("outcome = 'clean'").select("kafka_partition", "kafka_offset", "ts", "ticket_number", "plate_state", "violation_code", "fine")
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, ops.valid_lines(mixed).collect()))
