"""Token splitting with the JVM rule, token positions and word counts."""

from __future__ import annotations

import pytest

from curbside.functions.tokens import split_tokens
from curbside.operators import text as ops
from curbside.sources.tables import read_table


@pytest.mark.parametrize(
    "line, sep, tokens",
    [
        ("a,b,a", ",", ["a", "b", "a"]),
        ("a,,b,,", ",", ["a", "", "b"]),
        (",a", ",", ["", "a"]),
        (",,", ",", []),
        ("", ",", [""]),
        ("  the  permit ", " ", ["", "", "the", "", "permit"]),
        ("   ", " ", []),
        ("tab\tsep,comma", " ", ["tab\tsep,comma"]),
        ("a \n", " ", ["a", "\n"]),
    ],
)
def test_split_tokens(spark, line, sep, tokens):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_tokens("line", sep).alias("t")).first().t == tokens


def py_tokens(line):
    return line.rstrip(" ").split(" ") if line.strip(" ") or line == "" else []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokens_match_brute_force(spark, data_root, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "text_lines")
    raw = [(r.file_name, r.line_number, r.line) for r in lines.collect()]
    want = sorted((f, n, i, t) for f, n, line in raw for i, t in enumerate(py_tokens(line) if line != "" else [""]))
    got = sorted(tuple(r) for r in ops.explode_line_tokens(lines).collect())
    assert got == want
    counts = {r.token: r.occurrences for r in ops.word_counts(lines).collect()}
    assert sum(counts.values()) == len(want)
