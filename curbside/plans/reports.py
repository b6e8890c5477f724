"""Batch report jobs: read a citation CSV file, publish chart-ready CSV report folders.

Each report is a single header CSV file whose rows are in report order, so
chart tools read one file.  A rerun replaces the reports of the last run in one
step and never appends (see ``sources.citations.write_report``).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.fines import millions, numeric_fine
from curbside.operators import counts, heatmap, topk
from curbside.schema import HEATMAP_DESCRIPTIONS, HEATMAP_ROUTES, REPORT_YEARS
from curbside.sources.citations import read_citations, read_report, write_report
from curbside.workspace import shared_dir


def series_order():
    """File order of a chart series: value descending, then label (NULLs last)."""
    return [F.desc("value"), F.asc_nulls_last("label")]


def _series_back(spark: SparkSession, path: str) -> DataFrame:
    return read_report(spark, path).select("label", F.col("value").cast("long").alias("value"))


def _cells_back(spark: SparkSession, path: str) -> DataFrame:
    return read_report(spark, path).select("rowid", "columnid", F.col("value").cast("long").alias("value"))


def route_ticket_report(spark: SparkSession, csv_path: str, out_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` routes by tickets -> ``out_dir`` (label, value in rank order); returns the file's rows."""
    report = topk.top_routes(read_citations(spark, csv_path), k)
    write_report(report, out_dir, series_order())
    return _series_back(spark, out_dir)


def make_color_report(spark: SparkSession, csv_path: str, out_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` make/colour pairs labelled MAKE_COLOR -> ``out_dir``; returns the file's rows.

    The ranking can put several NULL labels next to each other, so the file
    is written in the rank order computed before labelling.
    """
    ranked = topk.top_groups(read_citations(spark, csv_path), ["make", "color"], k)
    write_report(_labelled_pairs(ranked), out_dir, ["_rank"])
    return _series_back(spark, out_dir)


def _labelled_pairs(top_pairs: DataFrame) -> DataFrame:
    """Label a top list of (make, color, tickets) and keep its rank for the file order."""
    # The input is a k-row top list, so a window without partition key is tiny here.
    ranked = top_pairs.withColumn("_rank", F.row_number().over(Window.orderBy(*topk.rank_order(["make", "color"]))))
    return ranked.select(
        F.concat(F.col("make"), F.lit("_"), F.col("color")).alias("label"), F.col("tickets").alias("value"), "_rank"
    )


def violation_heatmap_report(
    spark: SparkSession,
    csv_path: str,
    out_dirs: Sequence[str],
    routes: Sequence[str] = HEATMAP_ROUTES,
    descriptions: Sequence[str] = HEATMAP_DESCRIPTIONS,
) -> DataFrame:
    """Heat-map cells of the chosen routes and descriptions -> every folder in ``out_dirs``."""
    cells = heatmap.violation_heatmap(read_citations(spark, csv_path), routes, descriptions)
    shared_dir(spark)
    cells = cells.checkpoint(eager=True)
    with ThreadPoolExecutor(max_workers=max(1, len(out_dirs))) as pool:
        for job in [pool.submit(write_report, cells, path, ["rowid", "columnid"]) for path in out_dirs]:
            job.result()
    return _cells_back(spark, out_dirs[0])


def citation_summary_report(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Headline figures -> four folders under ``out_dir``: totals, 2015, 2017, fines."""
    shared_dir(spark)
    summary = counts.citation_summary(read_citations(spark, csv_path)).checkpoint(eager=True)
    folders = {
        "totals": ["tickets", "tickets_millions"],
        "2015": ["tickets_2015", "millions_2015"],
        "2017": ["tickets_2017", "millions_2017"],
        "fines": ["total_fine", "fine_millions"],
    }
    with ThreadPoolExecutor(max_workers=len(folders)) as pool:
        jobs = [pool.submit(write_report, summary.select(*cols), f"{out_dir}/{name}") for name, cols in folders.items()]
        for job in jobs:
            job.result()
    return summary


# --- every report from one read ---------------------------------------------------

def report_cube(citations: DataFrame) -> DataFrame:
    """All report figures from one scan: a grouping-sets aggregate.

    Grouping sets ``(route, violation_description)``, ``(make, color)`` and
    ``(year4)`` count tickets, rows and numeric fines; the grand totals are
    the sum of the ``year4`` groups, which cover every row.  ``level`` tells
    the sets apart (a NULL key of the data is not a rolled-up NULL).  The
    result has one row per distinct key combination, not per citation.
    """
    prepared = citations.select(
        "route",
        "violation_description",
        "make",
        "color",
        F.substring("issue_date", 1, 4).alias("year4"),
        "ticket_number",
        numeric_fine("fine_amount").alias("fine"),
    )
    keys = ["route", "violation_description", "make", "color", "year4"]
    return prepared.groupingSets(
        [["route", "violation_description"], ["make", "color"], ["year4"]],
        *keys,
    ).agg(
        F.grouping_id(*keys).alias("level"),
        F.count("ticket_number").alias("tickets"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("fine").alias("total_fine"),
    )


def _level(*present: str) -> int:
    keys = ["route", "violation_description", "make", "color", "year4"]
    bits = 0
    for i, key in enumerate(keys):
        if key not in present:
            bits |= 1 << (len(keys) - 1 - i)
    return bits


def reports_from_cube(cube: DataFrame, years: Sequence[int] = REPORT_YEARS) -> dict[str, tuple[DataFrame, list]]:
    """The six reports (frame, file order) derived from :func:`report_cube`."""
    cells = cube.filter(F.col("level") == _level("route", "violation_description"))
    pairs = cube.filter(F.col("level") == _level("make", "color"))
    by_year = cube.filter(F.col("level") == _level("year4"))
    grand = by_year.agg(
        F.coalesce(F.sum("tickets"), F.lit(0)).cast("long").alias("tickets"), F.sum("total_fine").alias("total_fine")
    )

    per_route = cells.groupBy("route").agg(F.sum("tickets").alias("tickets"))
    top_routes = topk.to_series(per_route.orderBy(*topk.rank_order(["route"])).limit(10), ["route"])
    heat = (
        cells.filter(F.col("route").isin(HEATMAP_ROUTES) & F.col("violation_description").isin(HEATMAP_DESCRIPTIONS))
        .select(F.col("route").alias("rowid"), F.col("violation_description").alias("columnid"), F.col("tickets").alias("value"))
    )
    make_colors = _labelled_pairs(pairs.orderBy(*topk.rank_order(["make", "color"])).limit(5))
    totals = grand.select("tickets", millions("tickets", 3).alias("millions"))
    year_counts = by_year.agg(
        *[F.coalesce(F.sum(F.when(F.col("year4") == str(y), F.col("rows"))), F.lit(0)).alias(f"y{y}") for y in years]
    )
    pairs_expr = ", ".join(f"{int(y)}, y{y}" for y in years)
    yearly = year_counts.selectExpr(f"stack({len(years)}, {pairs_expr}) as (year, tickets)").select(
        F.col("year").cast("int").alias("year"),
        F.col("tickets").cast("long").alias("tickets"),
        millions("tickets", 3).alias("millions"),
    )
    fines = grand.select("total_fine", millions("total_fine", 1).alias("millions"))
    return {
        "top_routes": (top_routes, series_order()),
        "violation_heatmap": (heat, ["rowid", "columnid"]),
        "top_make_colors": (make_colors, ["_rank"]),
        "total_tickets": (totals, []),
        "tickets_by_year": (yearly, ["year"]),
        "total_fines": (fines, []),
    }


def publish_reports(citations: DataFrame, out_dir: str) -> DataFrame:
    """Compute and write the six citation reports from a single read of ``citations``.

    The grouping-sets aggregate is checkpointed to the shared folder, so the
    citation file is scanned exactly once; each report is then a small query
    over it.  Returns ``report, rows`` (data rows written per folder).
    """
    spark = citations.sparkSession
    shared_dir(spark)
    cube = report_cube(citations).checkpoint(eager=True)

    def publish(name: str, frame: DataFrame, order: list) -> tuple[str, int]:
        path = f"{out_dir}/{name}"
        write_report(frame, path, order)
        return name, read_report(spark, path).count()

    # The six reports are small, independent jobs over the checkpointed
    # aggregate; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=6) as pool:
        jobs = [pool.submit(publish, name, frame, order) for name, (frame, order) in reports_from_cube(cube).items()]
        written = [job.result() for job in jobs]
    return spark.createDataFrame(written, "report STRING, rows BIGINT")
