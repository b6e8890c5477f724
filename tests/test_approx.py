"""Sketch results stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from curbside.functions.fines import DECIMAL_PATTERN
from curbside.operators import approx, windows
from curbside.sources.tables import read_table

FOLDERS = ["sf0.01", "sf0.1", "odd"]


def numeric(text):
    import re

    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.fullmatch(DECIMAL_PATTERN.rstrip("\\z").lstrip("^"), t) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_tickets_within_two_percent(spark, data_root, folder):
    cites = read_table(spark, f"{data_root}/{folder}", "citations")
    exact = cites.select("ticket_number").distinct().dropna().count()
    est = approx.approx_distinct_tickets(cites).first().distinct_tickets
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fine_quantiles_rank_error(spark, data_root, folder):
    cites = read_table(spark, f"{data_root}/{folder}", "citations")
    groups = defaultdict(list)
    for r in cites.select("violation_code", "fine_amount").collect():
        v = numeric(r.fine_amount)
        if v is not None:
            groups[r.violation_code].append(v)
    got = {r.violation_code: r for r in approx.approx_fine_quantiles_by_code(cites).collect()}
    assert set(got) == set(groups)
    for code, values in groups.items():
        values.sort()
        n = len(values)
        row = got[code]
        assert row.fines == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (code, est)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, data_root, folder):
    cites = read_table(spark, f"{data_root}/{folder}", "citations")
    rows = cites.filter("ticket_number is not null").select("route").collect()
    n = len(rows)
    exact = Counter(r.route for r in rows)
    got = {r.route: r.tickets for r in approx.route_heavy_hitters(cites, 0.01).collect()}
    for route, c in exact.items():
        if route is not None and c >= 0.01 * n:
            assert route in got
    for route, est in got.items():
        assert exact[route] >= 0.009 * n
        assert abs(est - exact[route]) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_window_distinct_within_five_percent(spark, data_root, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "citation_lines")
    exact = defaultdict(set)
    for r in lines.select("ts", "value").collect():
        ticket = None if r.value is None else r.value.split(",", 1)[0]
        base = int(r.ts.timestamp() * 1_000_000) // 2_000_000
        for i in range(5):
            exact[(base + 1 + i) * 2].add(ticket)
    got = {int(r.window_end.timestamp()): r.distinct_tickets for r in windows.approx_window_distinct_tickets(lines).collect()}
    assert set(got) == set(exact)
    for end, tickets in exact.items():
        true = len({t for t in tickets if t is not None})
        assert abs(got[end] - true) <= 0.05 * true


def test_window_sketches_merge_across_batches(spark, data_root):
    from pyspark.sql import functions as F

    lines = read_table(spark, f"{data_root}/sf0.01", "citation_lines")
    first = lines.filter(F.col("kafka_partition") < 4)
    second = lines.filter(F.col("kafka_partition") >= 4)
    merged = windows.merge_ticket_sketches(
        windows.window_ticket_sketches(first).unionByName(windows.window_ticket_sketches(second))
    ).select("window_end", F.hll_sketch_estimate("sketch").alias("n"))
    whole = windows.approx_window_distinct_tickets(lines).withColumnRenamed("distinct_tickets", "n")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
