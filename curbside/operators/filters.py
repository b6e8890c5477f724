"""Row filters over the citation table; every column passes through unchanged."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_missing_fines(df: DataFrame, column: str = "fine_amount") -> DataFrame:
    """Keep rows whose fine is not NULL; '', spaces and 'n/a' count as present."""
    return df.filter(F.col(column).isNotNull())


def missing_fines(df: DataFrame, column: str = "fine_amount") -> DataFrame:
    """Rows whose fine is NULL or exactly the empty string."""
    c = F.col(column)
    return df.filter(c.isNull() | (c == F.lit("")))


def fine_presence_audit(df: DataFrame, column: str = "fine_amount") -> DataFrame:
    """Drop rows with no fine, then list the kept rows whose fine is still blank ('')."""
    return missing_fines(drop_missing_fines(df, column), column)


def issued_in_year(df: DataFrame, year: int | str, column: str = "issue_date") -> DataFrame:
    """Rows whose date text starts with the year ('12/21/2015' is in no year).

    ``startswith`` is pushed into the Parquet scan as a string-prefix filter.
    """
    return df.filter(F.col(column).startswith(str(year)))


def filter_values(df: DataFrame, **allowed: Iterable[str]) -> DataFrame:
    """Exact match: any listed value within a column, every listed column at once."""
    out = df
    for column, values in allowed.items():
        out = out.filter(F.col(column).isin(list(values)))
    return out
