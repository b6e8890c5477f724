"""Records: CSV lines and JSON messages checked against brute-force Python over the given tables."""

from __future__ import annotations

import csv
import json
import re

import pytest

from curbside.operators import records as ops
from curbside.sources.tables import read_table

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_int(text):
    if text is None or not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def py_double(text):
    return float(text) if text is not None and DEC.fullmatch(text) else None


def py_fields(line):
    return next(csv.reader([line]))


def py_record(line):
    f = [x if x != "" else None for x in py_fields(line)] + [None] * 5
    return (py_int(f[0]), f[1], py_int(f[2]), py_double(f[3]), py_int(f[4]))


def py_problem(line):
    f = py_fields(line)
    if len(f) != 5:
        return "field_count"
    for i, kind in ((0, "i"), (2, "i"), (3, "d"), (4, "i")):
        if f[i] != "" and (py_int(f[i]) if kind == "i" else py_double(f[i])) is None:
            return "bad_value"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_lines_match_brute_force(spark, data_root, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "record_lines")
    raw = [(r.file_name, r.line_number, r.line) for r in lines.collect()]
    want = sorted((f, n, *py_record(line)) for f, n, line in raw if line != "")
    got = sorted(tuple(r) for r in ops.parse_record_lines(lines).collect())
    assert got == want
    want_bad = sorted((f, n, line, py_problem(line)) for f, n, line in raw if line != "" and py_problem(line))
    got_bad = sorted(tuple(r) for r in ops.record_line_problems(lines).collect())
    assert got_bad == want_bad


def py_decoded(value):
    try:
        doc = json.loads(value) if value is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return (None,) * 5, value is not None
    out, bad = [], False
    for field in ("id", "name", "year", "rating", "duration"):
        v = doc.get(field)
        if field == "name":
            ok = isinstance(v, str)
        elif field == "rating":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            v = float(v) if ok else None
        else:
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        bad = bad or (v is not None and field in doc and not ok)
        out.append(v if ok else None)
    return tuple(out), bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_messages_match_brute_force(spark, data_root, folder):
    msgs = read_table(spark, f"{data_root}/{folder}", "record_messages")
    rows = msgs.collect()
    want = sorted(((*py_decoded(r.value)[0], r.ts) for r in rows), key=repr)
    got = sorted((tuple(r) for r in ops.decode_records(msgs).collect()), key=repr)
    assert got == want
    want_bad = sorted(r.kafka_offset * 10 + r.kafka_partition for r in rows if r.value is not None and py_decoded(r.value)[1])
    got_bad = sorted(r.kafka_offset * 10 + r.kafka_partition for r in ops.decode_quarantine(msgs).collect())
    assert got_bad == want_bad


def test_encode_leaves_out_null_fields(spark):
    # Records made up for the test.
    rows = spark.createDataFrame(
        [(1, "Alpha", 1994, 3.9, 4568), (2, "Beta, Two", 2001, None, 90), (None, "Gamma", 1987, 2.5, 60)],
        "id int, name string, year int, rating double, duration int",
    )
    got = [(r.key, json.loads(r.value)) for r in ops.encode_records(rows).collect()]
    assert got == [
        ("1", {"id": 1, "name": "Alpha", "year": 1994, "rating": 3.9, "duration": 4568}),
        ("2", {"id": 2, "name": "Beta, Two", "year": 2001, "duration": 90}),
        (None, {"name": "Gamma", "year": 1987, "rating": 2.5, "duration": 60}),
    ]


def test_json_round_trip_and_junk(spark):
    # Lines and messages made up for the test.
    lines = spark.createDataFrame(
        [("1,Alpha,1994,3.9,4568",), ('2,"Beta, Two",2001,,90',), (',Gamma,1987,2.5,60',), ('7," x ""q"" ",1e3,-0.5,2147483648',)],
        "line string",
    )
    records = ops.parse_record_lines(lines, keep=())
    messages = ops.encode_records(records).selectExpr("key", "value", "current_timestamp() as ts")
    back = ops.decode_records(messages).drop("timestamp")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, records.collect()), key=repr)
    junk = spark.createDataFrame([("junk",)], "value string").selectExpr("value", "current_timestamp() as ts")
    assert tuple(ops.decode_records(junk).first())[:5] == (None,) * 5


def test_latest_per_key_batch(spark):
    # Lines and messages made up for the test.
    msgs = spark.createDataFrame(
        [(0, 1, 5.0, "k", '{"id":1}'), (1, 1, 5.0, "k", '{"id":2}'), (0, 2, 4.0, "k", None), (0, 3, 1.0, None, '{"id":9}')],
        "kafka_partition int, kafka_offset long, sec double, key string, value string",
    ).selectExpr("kafka_partition", "kafka_offset", "timestamp_seconds(sec) as ts", "key", "value")
    got = [(r.key, r.id) for r in ops.current_records(ops.latest_per_key(msgs)).collect()]
    assert got == [("k", 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_files_to_messages_plan(spark, data_root, folder):
    from curbside.plans.records import record_files_to_messages

    data_dir = f"{data_root}/{folder}"
    raw = [r.line for r in read_table(spark, data_dir, "record_lines").collect() if r.line != ""]
    fields = ("id", "name", "year", "rating", "duration")
    want = []
    for line in raw:
        record = dict(zip(fields, py_record(line)))
        key = None if record["id"] is None else str(record["id"])
        want.append((key, json.dumps({k: v for k, v in record.items() if v is not None}, sort_keys=True)))
    got = [(r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in record_files_to_messages(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
