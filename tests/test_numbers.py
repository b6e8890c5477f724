"""Numbers beyond the range of DOUBLE, and long runs of separators."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from curbside.functions.fines import numeric_fine
from curbside.functions.records import strict_double
from curbside.functions.tokens import split_tokens


def test_infinite_numbers_are_null(spark):
    df = spark.createDataFrame([("1e999",), ("-1e999",), ("3.5",), ("x",)], "t string")
    rows = df.select(numeric_fine("t").alias("a"), strict_double(F.col("t")).alias("b")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (None, None), (3.5, 3.5), (None, None)]


def test_long_inner_runs_split_quickly(spark):
    df = spark.createDataFrame([("a" + " " * 80_000 + "b  ",)], "line string")
    began = time.monotonic()
    assert df.select(F.size(split_tokens("line"))).first()[0] == 80_001
    assert time.monotonic() - began < 10
