"""Property tests: column functions agree with small Python models on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbside.functions.fines import numeric_fine
from curbside.functions.lines import parsed_columns, strict_int
from curbside.functions.tokens import split_tokens

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.sampled_from([" ", ",", "a", "B", "\t", "é", "0", "7", "+", "-", ".", "e", "\n"]), max_size=12)


def jvm_split(line: str, sep: str) -> list[str]:
    """The JVM String.split rule: trailing empty tokens dropped; '' gives ['']."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def py_fine(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t) else None


def frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40), st.sampled_from([" ", ","]))
def test_split_tokens_model(spark, values, sep):
    rows = frame(spark, values).select("i", split_tokens("v", sep).alias("t")).orderBy("i").collect()
    assert [r.t for r in rows] == [jvm_split(v, sep) for v in values]


@SETTINGS
@given(st.lists(st.one_of(TEXT, st.integers(-(2**33), 2**33).map(str), st.none()), min_size=1, max_size=40))
def test_strict_int_and_fine_models(spark, values):
    rows = frame(spark, values).select("i", strict_int(F.col("v")).alias("n"), numeric_fine("v").alias("f")).orderBy("i").collect()
    assert [r.n for r in rows] == [py_int(v) for v in values]
    assert [r.f for r in rows] == [py_fine(v) for v in values]


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["", "x", "CA", "50", "-3", " 5", "2147483648", "A"]), min_size=0, max_size=19), min_size=1, max_size=30))
def test_line_positions_model(spark, lines):
    values = [",".join(fields) for fields in lines]
    df = frame(spark, values).withColumnRenamed("v", "value")
    rows = df.select("i", *parsed_columns("value")).orderBy("i").collect()
    for value, row in zip(values, rows):
        parts = value.split(",")

        def at(k, parts=parts):
            return parts[k] if k < len(parts) else None

        assert (row.ticket_number, row.plate_state, row.violation_code) == (at(0), at(5), at(14))
        assert row.fine == py_int(at(16))
        assert row.is_valid == (py_int(at(16)) is not None)


def py_issue_day(text):
    import datetime as dt

    if text is None:
        return None
    for pattern, fmt, part in (
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?", "%Y-%m-%d", text[:10]),
        (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y", text),
    ):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(part, fmt).date()
            except ValueError:
                return None
    return None


DATE_TEXT = st.one_of(
    st.tuples(st.integers(1990, 2030), st.integers(1, 13), st.integers(1, 31), st.sampled_from(["iso", "isoT", "us"])).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}" if t[3] == "iso"
        else f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}T00:00:00" if t[3] == "isoT"
        else f"{t[1]:02d}/{t[2]:02d}/{t[0]:04d}"
    ),
    TEXT,
    st.none(),
)


@SETTINGS
@given(st.lists(DATE_TEXT, min_size=1, max_size=40))
def test_issue_day_model(spark, values):
    from curbside.functions.dates import issue_day

    rows = frame(spark, values).select("i", issue_day("v").alias("d")).orderBy("i").collect()
    assert [r.d for r in rows] == [py_issue_day(v) for v in values]


ROWS = st.lists(
    st.tuples(st.floats(-60, 60, allow_nan=False).map(lambda x: round(x, 3)), st.sampled_from(["a", "b", None]), st.integers(-100, 100)),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(ROWS, st.sampled_from([("10 seconds", "2 seconds"), ("6 seconds", "3 seconds"), ("4 seconds", "4 seconds")]))
def test_pane_windows_equal_direct_windows(spark, rows, sizes):
    from curbside.operators.windows import windowed

    size, slide = sizes
    df = spark.createDataFrame(rows, "sec double, k string, v int").selectExpr("timestamp_seconds(sec) as ts", "k", "v")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")]
    merges = {"n": "sum", "s": "sum", "lo": "min", "hi": "max"}
    pane = windowed(df, ["k"], aggs, size=size, slide=slide, merges=merges)
    direct = windowed(df, ["k"], aggs, size=size, slide=slide)
    assert sorted(map(tuple, pane.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


FIELD = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from([" ", ",", '"', "0", "6", "A", "é", "駐", "/", "."]), min_size=0, max_size=8),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(*[FIELD] * 3), min_size=1, max_size=20))
def test_citation_csv_round_trip(spark, rows):
    import tempfile

    from curbside.schema import CITATION_COLUMNS
    from curbside.sources.citations import read_citations, write_citations_csv

    full = [(a, None, None, None, None, None, None, None, None, None, None, b, c) + (None,) * 6 for a, b, c in rows]
    df = spark.createDataFrame(full, ", ".join(f"{c} string" for c in CITATION_COLUMNS))
    path = tempfile.mkdtemp(prefix="csv-round-") + "/citations"
    write_citations_csv(df, path)
    back = read_citations(spark, path)
    assert back.columns == CITATION_COLUMNS
    got = sorted(((r.ticket_number, r.location, r.route) for r in back.collect()), key=repr)
    want = sorted(((a or None, b or None, c or None) for a, b, c in rows), key=repr)
    assert got == want
