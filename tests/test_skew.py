"""Hot keys: one route, ticket, message and topic partition hold a third of the rows.

Rows are made up for the test.  Results must equal brute-force answers.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from curbside.operators import lines, quality, topk
from curbside.schema import CITATION_COLUMNS
from tests.lines_fixture import topic_rows

N = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(N):
        hot = i % 3 == 0
        rec = {c: None for c in CITATION_COLUMNS}
        rec["ticket_number"] = "HOT" if hot else f"T{rnd.randrange(N // 2)}"
        rec["route"] = "00600" if hot else f"{rnd.randrange(40):05d}"
        rec["make"] = rnd.choice(["TOYT", "HOND", None, "FORD"]) if not hot else "TOYT"
        rec["fine_amount"] = str(rnd.choice([25, 63, 73])) if not hot else "73"
        rows.append(tuple(rec[c] for c in CITATION_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CITATION_COLUMNS)), rows


def test_duplicate_audit_with_hot_ticket(skewed):
    df, rows = skewed
    by_ticket = defaultdict(list)
    for r in rows:
        by_ticket[r[0]].append(r)
    want = {t: (len(rs), len(set(rs))) for t, rs in by_ticket.items() if t is not None and len(rs) >= 2}
    got = {r.ticket_number: (r.rows, r.distinct_rows) for r in quality.duplicate_ticket_audit(df).collect()}
    assert got == want
    assert got["HOT"][0] == N // 3


def test_top_makes_per_route_with_hot_route(skewed):
    df, rows = skewed
    counts = Counter((r[12], r[8]) for r in rows if r[0] is not None)
    got = {(r.route, r.rank): (r.make, r.tickets) for r in topk.top_makes_per_route(df, 2).collect()}
    assert got[("00600", 1)] == ("TOYT", counts[("00600", "TOYT")])
    ranks = {r.route: r.rank for r in topk.routes_by_volume(df).collect()}
    assert ranks["00600"] == 1 and sorted(ranks.values()) == list(range(1, len(ranks) + 1))


def test_redeliveries_and_lateness_with_hot_partition(spark):
    rnd = random.Random(3)
    rows, t = [], 0.0
    for i in range(N):
        t += rnd.random()
        ts = t - (5 if i % 97 == 0 else 0)
        value = "retry" if i % 3 == 0 else f"v{i}"
        rows.append((ts if value != "retry" else 1.0, value))
    df = topic_rows(spark, rows, partition=0)
    dedup = lines.dedup_redeliveries(df).collect()
    assert sum(r.copies for r in dedup) == N
    assert [r.copies for r in dedup if r.value == "retry"] == [N // 3]
    times = [r.ts for r in df.orderBy("kafka_offset").collect()]
    want, newest = set(), None
    for off, ts in enumerate(times):
        if newest is not None and (newest - ts).total_seconds() > 2:
            want.add(off)
        newest = ts if newest is None else max(newest, ts)
    for block in (50, 1_000_000):
        got = {r.kafka_offset for r in lines.late_lines(df, 2.0, block=block).collect()}
        assert got == want
