"""Physical plans: no Python evaluation, top-k without a full sort, pushdown, pruning, one scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from curbside.operators import approx, filters, heatmap, topk, windows
from curbside.operators import lines as line_ops
from curbside.plans import citations, lines, records, text
from curbside.plans.reports import report_cube
from curbside.sources.tables import read_table

BATCH_PLANS = [
    (citations, [
        "tickets_by_route", "route_violation_counts", "violation_heatmap", "total_tickets", "tickets_by_year",
        "total_fines", "distinct_makes", "top_routes", "top_make_colors", "top_makes_per_route",
        "select_heatmap_cells", "computed_violation_heatmap", "duplicate_ticket_audit", "citation_null_profile",
        "approx_fine_quantiles_by_code", "approx_route_heavy_hitters", "fines_by_route",
    ]),
    (lines, ["parse_citation_lines", "redelivered_line_dedup", "late_line_audit", "window_stats_by_code", "window_token_counts"]),
    (records, ["read_record_files", "record_csv_quarantine", "record_decode_quarantine"]),
    (text, ["explode_line_tokens", "word_count_totals"]),
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("module, name", [(m, n) for m, names in BATCH_PLANS for n in names])
def test_no_python_evaluation(spark, data_dir, module, name):
    plan = plan_text(getattr(module, name)(spark, data_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_take_ordered(spark, data_dir):
    cites = read_table(spark, data_dir, "citations")
    for df in (topk.top_routes(cites), topk.top_make_colors(cites), topk.top_violations(cites)):
        assert "TakeOrderedAndProject" in plan_text(df)


def test_pruned_scan(spark, data_dir):
    plan = plan_text(topk.top_routes(read_table(spark, data_dir, "citations")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "route" in schema and "ticket_number" in schema and "fine_amount" not in schema


def test_filters_reach_the_scan(spark, data_dir):
    cites = read_table(spark, data_dir, "citations")
    assert "StringStartsWith(issue_date,2015)" in plan_text(filters.issued_in_year(cites, 2015))
    heat = plan_text(heatmap.violation_heatmap(cites))
    pushed = [line for line in heat.splitlines() if "PushedFilters" in line][0]
    assert "In(route" in pushed and "In(violation_description" in pushed


def scans(plan: str) -> int:
    """Number of Parquet scan nodes in a formatted plan (reused exchanges not counted)."""
    return sum(1 for line in plan.splitlines() if line.startswith("(") and ") Scan parquet" in line)


def test_report_cube_scans_once(spark, data_dir):
    plan = plan_text(report_cube(read_table(spark, data_dir, "citations")))
    assert scans(plan) == 1
    assert "Expand" in plan


def test_heavy_hitters_reuse_the_count(spark, data_dir):
    df = approx.route_heavy_hitters(read_table(spark, data_dir, "citations"))
    df.collect()
    plan = plan_text(df)
    assert "ReusedExchange" in plan or scans(plan) == 1


def scans_of(plan: str, table: str) -> int:
    """Parquet scan nodes reading ``table`` in a formatted plan."""
    details = plan.split("\n\n")
    return sum(1 for block in details if ") Scan parquet" in block and f"{table}.parquet" in block)


@pytest.mark.parametrize(
    "build, table",
    [
        (lambda s, d: citations.citation_summary(s, d), "citations"),
        (lambda s, d: citations.tickets_by_year(s, d), "citations"),
        (lambda s, d: citations.citation_null_profile(s, d), "citations"),
        (lambda s, d: citations.select_heatmap_cells(s, d), "citations"),
        (lambda s, d: windows.window_stats_by_code(read_table(s, d, "citation_lines")), "citation_lines"),
        (lambda s, d: windows.window_token_counts(read_table(s, d, "citation_lines")), "citation_lines"),
        (lambda s, d: windows.live_metric_messages(read_table(s, d, "citation_lines")), "citation_lines"),
        (lambda s, d: line_ops.triaged_lines(read_table(s, d, "citation_lines")), "citation_lines"),
    ],
)
def test_single_scan(spark, data_dir, build, table):
    assert scans_of(plan_text(build(spark, data_dir)), table) == 1


@pytest.mark.parametrize(
    "module, name",
    [(lines, "parse_citation_lines"), (lines, "window_stats_by_code"), (records, "read_record_files"), (citations, "total_fines")],
)
def test_row_work_is_code_generated(spark, data_dir, module, name):
    df = getattr(module, name)(spark, data_dir)
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    # "*(n)" marks operators compiled into whole-stage generated code.
    assert "*(" in out.getvalue()
