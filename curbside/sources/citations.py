"""Citation CSV files: read the published file, write chart-ready report folders."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from curbside.schema import CITATION_COLUMNS, CITATION_CSV_HEADER
from curbside.sources.commits import commit, new_part, newest_commit, part_paths


def snake_case(name: str) -> str:
    """'Violation Description' -> 'violation_description'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_citations(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Read a citation CSV file with a header; every column stays text.

    No type inference: routes such as ``00600`` keep their leading zeros and
    fines keep their raw text.  Empty fields read as NULL.  Fields are quoted
    when they hold a separator, and a doubled quote inside quotes is a quote.
    Columns are renamed to snake_case; a file with the published header gets
    exactly the nineteen citation columns.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.toDF(*[snake_case(c) for c in raw.columns])


def _csv(frame: DataFrame, path: str) -> None:
    """Write ``frame`` as header CSV files into the new folder ``path``."""
    (
        frame.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_citations_csv(df: DataFrame, path: str) -> None:
    """Write citations as a header CSV folder with the published header names; ``path`` must be new."""
    _csv(df.select([df[c].alias(h) for c, h in zip(CITATION_COLUMNS, CITATION_CSV_HEADER)]), path)


def write_report(
    df: DataFrame, path: str, order_by: Sequence[str | Column] | None = None, single_file: bool = True
) -> None:
    """Make ``df``, as one header CSV file, the report of the folder ``path``.

    The file goes into a subfolder of its own and then replaces the report of
    the last run in one step, so readers see the one or the other and never
    both (``report_folder`` names the present one).  Other files in ``path``
    stay as they are.

    ``single_file=False`` keeps the frame's partitions (one file each, each
    sorted by ``order_by``) for outputs too large for one task.

    Reports are small (top-k lists, heat-map cells, headline figures), so a
    single file is what chart tools expect.  When ``order_by`` is given the rows
    are sorted inside that single partition, so the file keeps the order.
    Columns whose name starts with an underscore only order the rows and are
    not written.
    """
    single = df.repartition(1) if single_file else df
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    before = newest_commit(df.sparkSession, path)
    part, folder = new_part(path)
    _csv(single.select([c for c in df.columns if not c.startswith("_")]), folder)
    commit(df.sparkSession, path, before, [part])


def report_folder(spark: SparkSession, path: str) -> str:
    """The subfolder of ``path`` that holds its present report."""
    (folder,) = part_paths(path, newest_commit(spark, path))
    return folder


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the present report of a folder back, every column as text."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(report_folder(spark, path))
    )
