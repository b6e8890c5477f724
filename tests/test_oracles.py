"""Every plan that has DuckDB SQL beside it returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from curbside.plans import citations, lines, records, tables, text
from tests.frames import duck, duck_rows, norm_rows, spark_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "curbside" / "plans" / "sql"
MODULES = [citations, lines, records, tables, text]


def plan(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if plan(p.stem) is not None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = plan(name)(spark, data_dir)
    cols, expected = duck_rows(duck(data_dir), (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == cols
    got = norm_rows(spark_rows(df))
    want = norm_rows(expected)
    assert len(got) == len(want)
    assert got == want
