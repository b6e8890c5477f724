"""Fine history, hot zones, forecasts and surge alerts.  Rows written out here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from curbside.operators.forecast import daily_tickets, forecast_tickets, backtest
from curbside.operators.schedule import fine_schedule
from curbside.operators.vehicles import impossible_sightings, repeat_cohorts
from curbside.operators.zones import hot_zones
from curbside.streaming import alerts, metrics, runner
from tests.lines_fixture import topic_rows
from tests.test_streaming import add_file, stream_of


def citations(spark, rows, names):
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names.split()))


def test_fine_schedule_spans(spark):
    months = [("01", ["70", "70.0", "80"]), ("02", ["70", "80"]), ("05", ["7e1"]), ("06", ["90"]), ("07", ["70", "n/a", None])]
    rows = [("A", f"2017-{m}-0{i + 1}", fine) for m, fines in months for i, fine in enumerate(fines)]
    rows += [(None, "2017-01-01", "5"), ("B", "junk", "5"), ("B", "12/31/2016", "5")]
    got = fine_schedule(citations(spark, rows, "violation_code issue_date fine_amount")).collect()
    day = lambda m, y=2017: dt.date(y, m, 1)
    assert sorted(map(tuple, got)) == [
        ("A", day(1), day(5), 70.0, 6), ("A", day(6), day(6), 90.0, 1), ("A", day(7), day(7), 70.0, 1), ("B", day(12, 2016), day(12, 2016), 5.0, 1)
    ]


VEHICLE_ROWS = "ticket_number rp_state_plate issue_date issue_time latitude longitude"


def test_cohorts(spark):
    rows = [("1", "ca", "2017-01-05"), ("1", "ca", "2017-01-05"), ("2", "CA ", "2017-03-01"), ("3", "CA", "2017-03-09"), ("4", "", "2017-03-09"), ("5", None, "2017-03-09"), ("6", "CA", "x")]
    plates = citations(spark, [("1", "A"), ("2", " a"), ("3", "B"), ("4", "C"), ("5", "C"), ("6", "B"), ("7", "B")], "ticket_number plate_number")
    got = repeat_cohorts(citations(spark, [(*r, None, None, None) for r in rows], VEHICLE_ROWS), plates).collect()
    assert sorted(map(tuple, got)) == [(dt.date(2017, 1, 1), 0, 1), (dt.date(2017, 1, 1), 2, 1), (dt.date(2017, 3, 1), 0, 1)]


def test_impossible_sightings_equal_all_pairs(spark):
    rng = random.Random(4)
    rows = [(str(i % 55), "CA", f"2017-01-0{rng.randint(1, 2)}", str(rng.choice([0, 5, 30, 2359, 2330])), str(rng.randrange(0, 200_000, 7)), "1") for i in range(60)]
    rows += [rows[0], ("90", "CA", "2017-01-01", "5", "99999", "1"), ("91", "CA", "2017-01-01", "2460", "5", "1")]
    plates = citations(spark, [(r[0], "AB"[int(r[0]) % 2]) for r in {r[0]: r for r in rows}.values()], "ticket_number plate_number")
    got = impossible_sightings(citations(spark, rows, VEHICLE_ROWS), plates).collect()
    minute = lambda r: int(r[2][-2:]) * 1440 + int(r[3]) // 100 * 60 + int(r[3]) % 100
    seen = sorted({(minute(r), r[0], float(r[4])) for r in rows[:60]})
    expected = Counter(
        (a[1], b[1], abs(a[2] - b[2])) for i, a in enumerate(seen) for b in seen[i + 1 :]
        if a[1] != b[1] and int(a[1]) % 2 == int(b[1]) % 2 and abs(a[2] - b[2]) > 5280 * (b[0] - a[0] + 1)
    )
    assert len(expected) > 50 and Counter((r.first_ticket, r.second_ticket, r.distance) for r in got) == expected


def test_hot_zones_equal_a_plain_search(spark):
    rng = random.Random(9)
    places = [(rng.randrange(30), rng.randrange(30)) for _ in range(1500)] + [(-1 - i, i) for i in range(12) for _ in range(9)]
    rows = [("t", f" {1000 * a + 999.5}", str(1000 * b)) for a, b in places] + [("t", "99999.0", "0"), (None, "0", "0"), ("t", "", "0")] * 30
    got = hot_zones(citations(spark, rows, "ticket_number latitude longitude")).collect()
    counts = Counter(places)
    least = sorted(counts.values(), reverse=True)[math.ceil(len(counts) / 10) - 1]
    hot, zones = {s for s, n in counts.items() if n >= least}, []
    while hot:
        zone, edge = set(), [hot.pop()]
        while edge:
            a, b = edge.pop()
            zone.add((a, b))
            near = {(a + i, b + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & hot
            hot -= near
            edge += near
        zones.append((-sum(counts[s] for s in zone), min(zone), zone))
    expected = {(*s, counts[s], n, -total) for n, (total, _, zone) in enumerate(sorted(zones), 1) for s in zone}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_forecast_beats_last_months_tickets_and_sees_no_test_day(spark, data_root):
    daily = daily_tickets(spark.read.parquet(f"{data_root}/sf0.01/citations.parquet"))
    last = daily.agg(F.max("day")).first()[0]
    rows = backtest(daily, last).collect()
    past = {(r.route, r.day): r.tickets for r in daily.collect()}
    actual, forecast = sum(r.actual for r in rows), sum(r.forecast for r in rows)
    assert abs(forecast - actual) <= 0.3 * actual
    repeated = sum((past.get((r.route, r.day - dt.timedelta(28)), 0) - r.actual) ** 2 for r in rows)
    assert sum((r.forecast - r.actual) ** 2 for r in rows) <= 0.8 * repeated
    assert len(rows) == 28 * len({route for route, day in past if day <= last - dt.timedelta(28)})
    start = last - dt.timedelta(27)
    changed = daily.withColumn("tickets", F.when(F.col("day") >= F.lit(start), F.col("tickets") * 50).otherwise(F.col("tickets")))
    key = lambda r: (r.route, r.day, round(r.forecast, 9))
    assert sorted(map(key, backtest(changed, last).collect())) == sorted(map(key, rows))


def test_forecast_of_few_or_no_days(spark):
    table = lambda rows: spark.createDataFrame(rows, "route string, day date, tickets long")
    day = dt.date(2017, 3, 1)
    assert forecast_tickets(table([]), day).count() == 0
    rows = forecast_tickets(table([("R", day - dt.timedelta(1), 3)]), day).collect()
    assert len(rows) == 28 and all(r.forecast > 0 for r in rows)


def test_surges_with_late_lines_equal_a_plain_count(spark, scratch, monkeypatch):
    """Minutes arrive in mixed order, the first of all last but one, and a burst is judged again after late lines."""
    monkeypatch.setattr(runner, "MERGE_WIDTH", 3)
    line = lambda code: f"T,d,,,,X,,,,,,,,,{code},,5"
    rng = random.Random(2)
    tickets = [(60 * m + rng.randrange(60), rng.choice("AB")) for m in range(20, 60) for _ in range(rng.choice([0, 1, 9]))]
    rng.shuffle(tickets)
    files = [tickets[i::4] for i in range(4)] + [[(60 * 8, "A")], [(60 * 25 + 1, "B")] * 20]
    for n, rows in enumerate(files):
        add_file(topic_rows(spark, [(s, line(c)) for s, c in rows], first_offset=1000 * n), f"{scratch}/src", n)
    send = metrics.to_captured_topic(f"{scratch}/topic")
    alerts.run_surge_alerts(stream_of(spark, f"{scratch}/src"), f"{scratch}/tables", f"{scratch}/checkpoint", send)
    counts = defaultdict(int)
    for seconds, code in (row for rows in files for row in rows):
        counts[code, seconds // 60] += 1
    expected = set()
    for (code, minute), n in counts.items():
        usual = sum(counts.get((code, minute - k), 0) for k in range(1, 11)) / 10
        if n >= 5 and n > 2 * usual and minute >= 18:
            expected.add((60 * (minute + 1), code, n, usual))
    got = {(int(r.window_end.timestamp()), r.violation_code, r.tickets, r.usual) for r in alerts.read_alerts(spark, f"{scratch}/topic").collect()}
    assert got == expected and len(got) > 5
