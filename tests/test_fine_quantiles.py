"""Window fine quantiles from merged sketches against sorted fines."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

from curbside.operators import windows
from curbside.plans.lines import citation_lines, window_fine_quantiles_by_code


def test_ranks_are_within_one_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    fines = defaultdict(list)
    for r in windows.parsed(citation_lines(spark, data_dir)).filter("is_valid").select("ts", "violation_code", "fine").collect():
        step = timedelta(seconds=r.ts.second % 2, microseconds=r.ts.microsecond)
        for i in range(1, 6):
            fines[r.ts - step + timedelta(seconds=2 * i), r.violation_code].append(r.fine)
    got = {(r.window_end, r.violation_code): r for r in window_fine_quantiles_by_code(spark, data_dir).collect()}
    assert got.keys() == fines.keys() and got
    for key, values in fines.items():
        row, n = got[key], len(values)
        assert row.fines == n
        for value, share in ((row.p50, 0.5), (row.p90, 0.9)):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            want = math.ceil(share * n)
            assert value in values and below + 1 - 0.01 * n <= want <= upto + 0.01 * n
