"""Headerless citation lines, read by position.

A line is split on every comma -- quotes are not special -- and fields are
taken by 0-based position.  A line is valid when position 16 exists and is an
optional sign followed by ASCII digits that fit a 32-bit signed integer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.schema import LINE_POSITIONS

# A field of a comma-separated record: in quotes, with inner quotes doubled, or without a quote at its start.
RECORD_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def fields(value: Column | str) -> Column:
    """All comma-separated fields of a line, trailing empty ones included."""
    c = F.col(value) if isinstance(value, str) else value
    return F.split(c, ",", -1)


def field_at(parts: Column, position: int) -> Column:
    """Field at ``position`` or NULL when the line is shorter."""
    return F.get(parts, position)


def strict_int(text: Column) -> Column:
    """Text -> INT when it is an optional sign plus ASCII digits within 32 bits, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def first_field(value: Column | str) -> Column:
    """Text before the first comma (the whole value when it has none)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.substring_index(c, ",", 1)


def parsed_columns(value: Column | str = "value", positions: dict[str, int] | None = None) -> list[Column]:
    """Columns ticket_number, plate_state, violation_code, violation_description, fine, is_valid."""
    pos = dict(LINE_POSITIONS)
    if positions:
        pos.update(positions)
    parts = fields(value)
    fine = strict_int(field_at(parts, pos["fine"]))
    return [
        field_at(parts, pos["ticket_number"]).alias("ticket_number"),
        field_at(parts, pos["plate_state"]).alias("plate_state"),
        field_at(parts, pos["violation_code"]).alias("violation_code"),
        field_at(parts, pos["violation_description"]).alias("violation_description"),
        fine.alias("fine"),
        fine.isNotNull().alias("is_valid"),
    ]


def invalid_reason(value: Column | str = "value", fine_position: int = LINE_POSITIONS["fine"]) -> Column:
    """'too_short' when the fine position is missing, 'bad_fine' when it is not an INT, else NULL."""
    parts = fields(value)
    raw = field_at(parts, fine_position)
    return (
        F.when(raw.isNull(), F.lit("too_short"))
        .when(strict_int(raw).isNull(), F.lit("bad_fine"))
    )


def record_fields(value: Column | str = "value") -> Column:
    """Fields of a comma-separated record, in which a field may be quoted to hold commas.

    A field is quoted only when it begins with a double quote; a doubled quote
    inside is one quote.  NULL when the value is NULL, a quote is never closed, or
    text follows a closing quote.
    """
    c = F.col(value) if isinstance(value, str) else value
    led = F.concat(F.lit(","), c)
    raw = F.regexp_extract_all(led, F.lit(f",({RECORD_FIELD})"), F.lit(1))
    plain = lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, 2, F.char_length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.when(led.rlike(rf"^(?:,(?:{RECORD_FIELD}))++\z"), F.transform(raw, plain))


def record_text(columns: Sequence[str]) -> Column:
    """Columns as one comma-separated record, quoting only fields that hold a comma, a quote or a line break."""
    quoted = lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    field = lambda c: F.when(c.rlike(r'[",\r\n]'), quoted(c)).otherwise(F.coalesce(c, F.lit("")))
    return F.concat_ws(",", *[field(F.col(c)) for c in columns])
