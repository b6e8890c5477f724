"""Cross-checks between operators on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.operators import counts, heatmap, lines, topk, windows
from curbside.plans.reports import publish_reports
from curbside.schema import HEATMAP_DESCRIPTIONS, HEATMAP_ROUTES
from curbside.sources.citations import read_citations, read_report, write_citations_csv
from curbside.sources.tables import read_table


@pytest.fixture(scope="module")
def cites(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "citations")


@pytest.fixture(scope="module")
def topic(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "citation_lines")


def test_route_counts_sum_to_total(cites):
    total = counts.total_tickets(cites).first().tickets
    assert counts.tickets_by_route(cites).agg(F.sum("tickets")).first()[0] == total
    assert counts.route_violation_counts(cites).agg(F.sum("value")).first()[0] == total


def test_default_pairs_select_the_default_heatmap(spark, cites):
    pairs = spark.createDataFrame(
        [(r, d) for r in HEATMAP_ROUTES for d in HEATMAP_DESCRIPTIONS], "route string, violation_description string"
    )
    got = sorted(map(tuple, heatmap.select_heatmap_cells(cites, pairs).collect()))
    assert got == sorted(map(tuple, heatmap.violation_heatmap(cites).collect()))


def test_issue_years_agree(cites):
    fixed = {r.year: r.tickets for r in counts.tickets_by_year(cites).collect()}
    every = {r.year: r.tickets for r in counts.tickets_by_issue_year(cites).collect()}
    assert all(every.get(y, 0) == n for y, n in fixed.items())


def test_window_sums(topic):
    rows = topic.count()
    valid = lines.valid_lines(topic).count()
    assert windows.window_line_count(topic).agg(F.sum("tickets")).first()[0] == 5 * rows
    by_code = windows.window_count_by_code(topic)
    assert by_code.agg(F.sum("tickets")).first()[0] == 5 * valid
    stats = windows.window_stats_by_code(topic)
    assert sorted(map(tuple, stats.select("window_end", "violation_code", "tickets").collect())) == sorted(
        map(tuple, by_code.collect())
    )
    over = windows.window_fines_over_threshold(topic, 50)
    expected = stats.filter("total_fine > 50").select("window_end", "violation_code", "total_fine")
    assert sorted(map(tuple, over.collect())) == sorted(map(tuple, expected.collect()))


def test_report_set_equals_single_queries(spark, cites, tmp_path):
    csv_path = str(tmp_path / "citations_csv")
    write_citations_csv(cites, csv_path)
    from_csv = read_citations(spark, csv_path)
    out = str(tmp_path / "reports")
    written = {r.report: r.rows for r in publish_reports(from_csv, out).collect()}
    singles = {
        "top_routes": topk.top_routes(from_csv, 10),
        "violation_heatmap": heatmap.violation_heatmap(from_csv),
        "top_make_colors": topk.top_make_colors(from_csv, 5),
        "total_tickets": counts.total_tickets(from_csv),
        "tickets_by_year": counts.tickets_by_year(from_csv),
        "total_fines": counts.total_fines(from_csv),
    }
    for name, frame in singles.items():
        back = read_report(spark, f"{out}/{name}")
        want = [tuple(None if v is None else str(v) for v in r) for r in frame.collect()]
        got = [tuple(r) for r in back.collect()]
        assert back.columns == frame.columns, name
        assert got == want, name
        assert written[name] == len(want)


def test_report_set_on_empty_input(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text("Ticket number,Issue Date,Make,Color,Route,Violation code,Violation Description,Fine amount\n")
    out = str(tmp_path / "reports")
    written = {r.report: r.rows for r in publish_reports(read_citations(spark, str(path)), out).collect()}
    assert written == {
        "top_routes": 0, "violation_heatmap": 0, "top_make_colors": 0,
        "total_tickets": 1, "tickets_by_year": 4, "total_fines": 1,
    }
    totals = read_report(spark, f"{out}/total_tickets").first()
    assert (totals.tickets, totals.millions) == ("0", "0.0")
    assert read_report(spark, f"{out}/total_fines").first().total_fine is None
