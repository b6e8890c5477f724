"""Vehicles ticketed on several days; all plates are made up for the test."""

from __future__ import annotations

from datetime import date

from curbside.operators.vehicles import repeat_plates
from curbside.plans.citations import out_of_state_repeat_plates


def test_repeat_plates(spark, data_root):
    rows = [
        ("1", "NV", "2017-03-14T00:00:00"), ("1", "NV", "2017-03-14T00:00:00"), ("2", " nv", "03/15/2017"),
        ("2 ", "NV", "2017-03-16"), ("3", "AZ", "2017-03-14"), ("4", "AZ", "2017-03-14Tx"), ("5", "CA", "2017-03-14"),
        ("6", "CA", "2017-03-15"), ("7", None, "2017-03-15"), ("8", "NV", None), (None, "NV", "2017-03-20"),
    ]
    cites = spark.createDataFrame(rows, "ticket_number string, rp_state_plate string, issue_date string")
    plates = [("1", "abc1"), ("2", "ABC1 "), ("2 ", None), ("3", "ABC1"), ("4", "ABC1"), ("5", "X"), ("6", "X"), ("7", "X"), ("8", "ABC1")]
    found = repeat_plates(cites, spark.createDataFrame(plates, "ticket_number string, plate_number string"))
    assert [tuple(r) for r in found.collect()] == [("NV", "ABC1", 2, 2, date(2017, 3, 14), date(2017, 3, 15))]
    assert out_of_state_repeat_plates(spark, f"{data_root}/sf0.01").count() > 0
