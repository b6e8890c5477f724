"""Fine amounts: numeric parsing of fine text and scaling to millions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent ('73', '-73', '62.5', '1e2', '.5').
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def numeric_fine(text: Column | str) -> Column:
    """Fine text -> DOUBLE, or NULL when the text, trimmed of spaces, is not a decimal number.

    ``' 73'`` is 73 and ``'1e2'`` is 100; ``''``, ``'n/a'`` and NULL are NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(c)
    return finite(F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double")))


def finite(number: Column) -> Column:
    """``number``, or NULL where it is beyond the range of DOUBLE, as ``1e999`` is."""
    return F.when(F.abs(number) < float("inf"), number)


def millions(value: Column | str, scale: int = 3) -> Column:
    """``value / 1,000,000`` rounded half up to ``scale`` places (NULL stays NULL)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.round(c.cast("double") / F.lit(1_000_000.0), scale)


def whole_millions(value: Column | str) -> Column:
    """``value`` in whole millions, truncated toward zero, as DOUBLE."""
    c = F.col(value) if isinstance(value, str) else value
    return (c.cast("long") / F.lit(1_000_000)).cast("long").cast("double")
