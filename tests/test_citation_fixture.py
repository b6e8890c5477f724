"""Golden results of the citation operators on ten hand-written rows read from CSV.

The rows are made up for the test.  They cover a repeated ticket, a NULL
ticket, NULL keys, '600' beside '00600', a date not starting with its year,
missing, junk and fractional fines, a quoted comma and ties.
"""

from __future__ import annotations

import pytest

from curbside.functions.fines import millions, whole_millions
from curbside.operators import approx, counts, filters, heatmap, quality, topk
from curbside.sources.citations import read_citations, read_report, write_report

FIXTURE_CSV = """Ticket number,Issue Date,Make,Color,Route,Violation code,Violation Description,Fine amount
1001,2015-12-21T00:00:00,TOYT,BK,00600,V1,NO PARK/STREET CLEAN,73
1002,2015-12-22,TOYT,BK,00600,V1,NO PARK/STREET CLEAN,73
1002,2016-01-05,TOYT,BK,00600,88.13B+,METER EXP.,63
1004,2016-03-09,HOND,WT,00500,V2,RED ZONE,93
1005,2017-07-04,HOND,WT,00402,V3,PREFERENTIAL PARKING,68
1006,2017-08-15,FORD,,00401,V4,DISPLAY OF TABS,25
1007,12/21/2015,FORD,,600,V2,RED ZONE,
1008,,NISS,GY,,88.13B+,METER EXP.,n/a
1009,2019-01-02,,GY,,V5,"STANDING, ALLEY",62.5
,2015-06-01,TOYT,WT,00500,88.13B+,METER EXP.,63
"""


@pytest.fixture(scope="module")
def cites(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("cites") / "citations.csv"
    path.write_text(FIXTURE_CSV)
    return read_citations(spark, str(path))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_read_keeps_text_and_snake_case(cites):
    assert cites.columns == [
        "ticket_number", "issue_date", "make", "color", "route",
        "violation_code", "violation_description", "fine_amount",
    ]
    assert cites.count() == 10
    rows = cites.collect()
    assert rows[0].route == "00600"
    assert rows[8].violation_description == "STANDING, ALLEY"
    assert rows[6].fine_amount is None


def test_fine_filters(cites):
    kept = filters.drop_missing_fines(cites)
    assert kept.count() == 9
    assert [r.ticket_number for r in filters.missing_fines(cites).collect()] == ["1007"]
    assert filters.missing_fines(kept).count() == 0
    assert filters.issued_in_year(cites, 2015).count() == 3
    assert filters.filter_values(cites, violation_code=["88.13B+"]).count() == 3


def test_route_counts_and_top(cites):
    got = as_dict(counts.tickets_by_route(cites), "route", "tickets")
    assert got == {"00600": 3, None: 2, "00401": 1, "00402": 1, "00500": 1, "600": 1}
    top = [(r.label, r.value) for r in topk.top_routes(cites, 10).collect()]
    assert top == [("00600", 3), (None, 2), ("00401", 1), ("00402", 1), ("00500", 1), ("600", 1)]


def test_violation_counts(cites):
    got = as_dict(counts.tickets_by_violation(cites), "violation_description", "tickets")
    assert got == {
        "METER EXP.": 2, "NO PARK/STREET CLEAN": 2, "RED ZONE": 2,
        "DISPLAY OF TABS": 1, "PREFERENTIAL PARKING": 1, "STANDING, ALLEY": 1,
    }
    top = [r.violation_description for r in topk.top_violations(cites, 3).collect()]
    assert top == ["METER EXP.", "NO PARK/STREET CLEAN", "RED ZONE"]


def test_heatmap_cells(cites):
    assert counts.route_violation_counts(cites).count() == 9
    cells = [tuple(r) for r in heatmap.violation_heatmap(cites).collect()]
    assert cells == [
        ("00401", "DISPLAY OF TABS", 1),
        ("00402", "PREFERENTIAL PARKING", 1),
        ("00500", "METER EXP.", 0),
        ("00500", "RED ZONE", 1),
        ("00600", "METER EXP.", 1),
        ("00600", "NO PARK/STREET CLEAN", 2),
    ]


def test_select_cells_repeats_listed_pairs(spark, cites):
    pairs = spark.createDataFrame(
        [("00600", "METER EXP."), ("00600", "METER EXP."), ("600", "RED ZONE"), ("00999", "RED ZONE")],
        "route string, violation_description string",
    )
    got = sorted(tuple(r) for r in heatmap.select_heatmap_cells(cites, pairs).collect())
    assert got == [("00600", "METER EXP.", 1), ("00600", "METER EXP.", 1), ("600", "RED ZONE", 1)]


def test_totals(cites):
    assert tuple(counts.total_tickets(cites).first()) == (9, 0.0)
    years = {r.year: r.tickets for r in counts.tickets_by_year(cites).collect()}
    assert years == {2015: 3, 2016: 2, 2017: 2, 2018: 0}
    assert tuple(counts.total_fines(cites).first()) == (520.5, 0.0)


def test_makes_and_pairs(cites):
    makes = {r.make for r in counts.distinct_makes(cites).collect()}
    assert makes == {"FORD", "HOND", "NISS", "TOYT", None}
    top = [(r.label, r.value) for r in topk.top_makes(cites, 10).collect()]
    assert top == [("TOYT", 3), ("FORD", 2), ("HOND", 2), ("NISS", 1), (None, 1)]
    pairs = [(r.label, r.value) for r in topk.top_make_colors(cites, 5).collect()]
    assert pairs == [("TOYT_BK", 3), (None, 2), ("HOND_WT", 2), ("NISS_GY", 1), (None, 1)]


def test_rankings(cites):
    ranks = {r.route: (r.tickets, r.rank) for r in topk.routes_by_volume(cites).collect()}
    assert ranks["00600"] == (3, 1) and ranks[None] == (2, 2) and ranks["600"] == (1, 6)
    per_route = [tuple(r) for r in topk.top_makes_per_route(cites, 1).orderBy("route").collect()]
    assert (None, 1, "NISS", 1) in per_route and ("00500", 1, "HOND", 1) in per_route


def test_quality(cites):
    assert tuple(quality.distinct_ticket_count(cites).first()) == (10, 9, 8)
    audit = [tuple(r) for r in quality.duplicate_ticket_audit(cites).collect()]
    assert audit == [("1002", 2, 2)]
    assert quality.distinct_citation_rows(cites.union(cites)).count() == 10
    profile = {r.column_name: (r.null_values, r.blank_values, r.distinct_values) for r in quality.null_profile(cites).collect()}
    assert profile["ticket_number"] == (1, 0, 8)
    assert profile["fine_amount"] == (1, 0, 7)
    assert profile["color"] == (2, 0, 3)


def test_heavy_hitters_and_quantiles(cites):
    hitters = as_dict(approx.route_heavy_hitters(cites, 0.2), "route", "tickets")
    assert hitters == {"00600": 3}
    q = {r.violation_code: (r.fines, r.p50, r.p90) for r in approx.approx_fine_quantiles_by_code(cites).collect()}
    assert q["V1"] == (2, 73.0, 73.0)
    assert q["88.13B+"] == (2, 63.0, 63.0)
    assert "V2" in q and q["V2"][0] == 1


@pytest.mark.parametrize(
    "value, three, one, whole",
    [
        (499, 0.0, 0.0, 0.0),
        (500, 0.001, 0.0, 0.0),
        (250000, 0.25, 0.3, 0.0),
        (1234500, 1.235, 1.2, 1.0),
        (-1999999, -2.0, -2.0, -1.0),
        (None, None, None, None),
    ],
)
def test_millions(spark, value, three, one, whole):
    df = spark.createDataFrame([(value,)], "v long")
    row = df.select(millions("v", 3), millions("v", 1), whole_millions("v")).first()
    assert tuple(row) == (three, one, whole)


def test_report_round_trip(spark, cites, tmp_path):
    out = str(tmp_path / "top_routes")
    top = topk.top_routes(cites, 10)
    write_report(top, out, ["value"])
    write_report(top, out, [topk.F.desc("value"), topk.F.asc_nulls_last("label")])
    back = read_report(spark, out).collect()
    assert [(r.label, int(r.value)) for r in back] == [(r.label, r.value) for r in top.collect()]
    assert back[0].label == "00600"


def test_weekdays_from_three_layouts(cites):
    got = {r.weekday: r.tickets for r in counts.tickets_by_weekday(cites).collect()}
    assert got == {1: 3, 2: 4, 3: 2}
