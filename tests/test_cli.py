"""The command line runs the report job end to end."""

from __future__ import annotations

from curbside.__main__ import main
from curbside.sources.citations import read_report

# Rows made up for the test.
CSV = """Ticket number,Issue Date,Make,Color,Route,Violation code,Violation Description,Fine amount
1,2015-01-01,TOYT,BK,00600,V1,RED ZONE,50
2,2017-02-01,HOND,WT,00500,V2,METER EXP.,25
"""


def test_reports_command(spark, tmp_path):
    path = tmp_path / "citations.csv"
    path.write_text(CSV)
    main(["reports", str(path), str(tmp_path / "out")])
    years = {r.year: r.tickets for r in read_report(spark, str(tmp_path / "out" / "tickets_by_year")).collect()}
    assert years == {"2015": "1", "2016": "0", "2017": "1", "2018": "0"}
    assert read_report(spark, str(tmp_path / "out" / "top_routes")).first().label == "00500"
