"""The figures behind all citation reports, in a form that adds up over files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.fines import numeric_fine

KEYS = ["report", "rowid", "columnid"]


def report_figures(citations: DataFrame) -> DataFrame:
    """Rows, tickets and numeric fines per group of each report, from one read.

    ``report`` is ``heatmap`` (by route and violation description), ``make_color``
    or ``year`` (the first four characters of the issue date when they are
    digits).  Groups combine before the shuffle, so a hot route costs one row a task.
    """
    start = F.substring("issue_date", 1, 4)
    year = F.when(start.rlike(r"^[0-9]{4}\z"), start)

    def group(report: str, row, column):
        return F.struct(F.lit(report).alias("report"), row.alias("rowid"), column.alias("columnid"))

    groups = F.array(
        group("heatmap", F.col("route"), F.col("violation_description")),
        group("make_color", F.col("make"), F.col("color")),
        group("year", year, F.lit(None).cast("string")),
    )
    rows = citations.select("ticket_number", numeric_fine("fine_amount").alias("fine"), F.inline(groups))
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count("ticket_number").alias("tickets"), F.sum("fine").alias("total_fine")
    )


def merge_figures(figures: DataFrame) -> DataFrame:
    """Add up the figures of several files."""
    return figures.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ("rows", "tickets", "total_fine")])
