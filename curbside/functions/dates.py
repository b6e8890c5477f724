"""Issue dates, which come as text in three layouts, and issue times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def issue_day(text: Column | str) -> Column:
    """DATE of an issue-date text: '2017-03-14', with or without a time from 'T' on, or '03/14/2017'; else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    iso = F.when(c.rlike(r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?\z"), F.substring(c, 1, 10))
    us = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), c)
    return F.coalesce(
        F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"),
        F.try_to_timestamp(us, F.lit("MM/dd/yyyy")).cast("date"),
    )


def issue_minute(text: Column | str) -> Column:
    """Minutes after midnight of a time of day as one to four digits HHMM ('839' is 519); else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    padded = F.when(c.rlike(r"^[0-9]{1,4}\z"), F.lpad(c, 4, "0"))
    hour, minute = F.substring(padded, 1, 2).cast("int"), F.substring(padded, 3, 2).cast("int")
    return F.when((hour < 24) & (minute < 60), hour * 60 + minute)
