"""From citations as raw text to typed rows that every report can read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.dates import issue_day, issue_minute
from curbside.functions.fines import numeric_fine
from curbside.schema import CITATION_COLUMNS

#: Coordinate that stands for an unknown place.
UNKNOWN_PLACE = 99999
_TYPED = {"issue_date": T.DateType(), "issue_time": T.IntegerType(), "fine_amount": T.DoubleType(), "latitude": T.DoubleType(), "longitude": T.DoubleType()}
CLEAN_SCHEMA = T.StructType(
    [T.StructField("issue_minute" if c == "issue_time" else c, _TYPED.get(c, T.StringType())) for c in CITATION_COLUMNS]
)


def coordinate(text: Column | str) -> Column:
    """A coordinate as DOUBLE, or NULL when it is no decimal number or stands for an unknown place."""
    number = numeric_fine(text)
    return F.when(number != UNKNOWN_PLACE, number)


def clean_citations(citations: DataFrame) -> DataFrame:
    """Distinct citations that have a usable fine, typed and tidied.

    Text is trimmed of outer spaces and upper-cased, and empty text is NULL.
    Dates and times in their usual layouts become DATE and minutes after
    midnight, and numbers DOUBLE; what cannot be read is NULL.  Rows that become
    equal only by cleaning all stay.
    """
    typed = {
        "issue_date": issue_day(F.trim("issue_date")),
        "issue_time": issue_minute(F.trim("issue_time")).alias("issue_minute"),
        "fine_amount": numeric_fine("fine_amount"),
        "latitude": coordinate("latitude"),
        "longitude": coordinate("longitude"),
    }
    text = lambda c: F.nullif(F.upper(F.trim(c)), F.lit(""))
    columns = [typed[c] if c == "issue_time" else typed.get(c, text(c)).alias(c) for c in CITATION_COLUMNS]
    usable = citations.where(numeric_fine("fine_amount").isNotNull())
    return usable.select(*CITATION_COLUMNS).distinct().select(*columns)


def citations_without_fine(citations: DataFrame) -> DataFrame:
    """Distinct citations that :func:`clean_citations` leaves out, with their raw text."""
    return citations.where(numeric_fine("fine_amount").isNull()).select(*CITATION_COLUMNS).distinct()
