"""The five-field record: CSV line parsing, JSON encoding and strict JSON decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.fines import DECIMAL_PATTERN, finite
from curbside.functions.lines import strict_int
from curbside.schema import RECORD_FIELDS

_RAW_DDL = ", ".join(f"{f} STRING" for f in RECORD_FIELDS)
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# A quoted CSV field at the start of the line or after a comma, doubled quotes inside.
_QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"'


def raw_record(line: Column | str) -> Column:
    """STRUCT of the first five CSV fields of ``line`` as text (empty fields NULL)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, _RAW_DDL, _CSV_OPTIONS)


def strict_double(text: Column) -> Column:
    """Text -> DOUBLE when it is a decimal number, else NULL."""
    return finite(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def typed_fields(raw: Column) -> list[Column]:
    """id, name, year, rating, duration from a raw record; bad values become NULL."""
    return [
        strict_int(raw["id"]).alias("id"),
        raw["name"].alias("name"),
        strict_int(raw["year"]).alias("year"),
        strict_double(raw["rating"]).alias("rating"),
        strict_int(raw["duration"]).alias("duration"),
    ]


def csv_field_count(line: Column | str) -> Column:
    """Number of CSV fields on ``line``; commas inside quoted fields do not count."""
    c = F.col(line) if isinstance(line, str) else line
    collapsed = F.regexp_replace(c, _QUOTED_FIELD, "$1q")
    return F.size(F.split(collapsed, ",", -1))


def bad_value(raw: Column) -> Column:
    """TRUE when a non-empty field is not valid for its type."""
    checks = []
    for name in ("id", "year", "duration"):
        checks.append(raw[name].isNotNull() & strict_int(raw[name]).isNull())
    checks.append(raw["rating"].isNotNull() & strict_double(raw["rating"]).isNull())
    out = checks[0]
    for chk in checks[1:]:
        out = out | chk
    return out


def encode_json(df_columns: list[str] | None = None) -> Column:
    """Compact JSON object of the non-NULL record fields, in field order."""
    cols = df_columns or RECORD_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def json_document(value: Column | str) -> Column:
    """The message value parsed as JSON (VARIANT), NULL when it is not valid JSON."""
    c = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(c)


def _json_type(doc: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, f"$.{field}", "variant"))


def _decoded(doc: Column) -> dict[str, Column]:
    out = {}
    for field in RECORD_FIELDS:
        kind = _json_type(doc, field)
        if field == "name":
            expr = F.when(kind == "STRING", F.variant_get(doc, "$.name", "string"))
        elif field == "rating":
            is_number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
            expr = F.when(is_number, F.try_variant_get(doc, "$.rating", "double"))
        else:
            expr = F.when(kind == "BIGINT", F.try_variant_get(doc, f"$.{field}", "int"))
        out[field] = expr
    return out


def decoded_fields(doc: Column) -> list[Column]:
    """id, name, year, rating, duration taken from a JSON object by exact name.

    A field that is absent, null or of another JSON type is NULL: integers must
    be integer literals within 32 bits, the rating any number, the name a string.
    """
    return [expr.alias(field) for field, expr in _decoded(doc).items()]


def decode_problem(value: Column | str) -> Column:
    """'malformed', 'bad_field' or NULL for a message value (a NULL value is fine)."""
    c = F.col(value) if isinstance(value, str) else value
    doc = json_document(c)
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    wrong = None
    for field, typed in _decoded(doc).items():
        kind = _json_type(doc, field)
        present = kind.isNotNull() & (kind != "VOID")
        check = present & typed.isNull()
        wrong = check if wrong is None else (wrong | check)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(doc.isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit("malformed"))
        .when(wrong, F.lit("bad_field"))
    )
