"""Ticket counts and fine totals over the citation table.

A ticket counts when ``ticket_number`` is not NULL; repeated rows and
repeated ticket numbers all count.  Group keys are compared exactly and NULL is
a key of its own, so a group whose rows all lack a ticket has 0.  Every count
is a hash aggregate with a map-side partial step, so a hot key (a route with a
third of all rows) is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.dates import issue_day
from curbside.functions.fines import millions, numeric_fine
from curbside.schema import REPORT_YEARS


def tickets(column: str = "ticket_number"):
    """Aggregate: number of rows with a ticket number."""
    return F.count(F.col(column)).alias("tickets")


def count_tickets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., tickets`` for every distinct key combination."""
    return df.groupBy(*keys).agg(tickets())


def tickets_by_route(df: DataFrame) -> DataFrame:
    """``route, tickets`` for every route value, NULL included."""
    return count_tickets(df, ["route"])


def tickets_by_violation(df: DataFrame) -> DataFrame:
    """``violation_description, tickets`` for every description, NULL included."""
    return count_tickets(df, ["violation_description"])


def route_violation_counts(df: DataFrame) -> DataFrame:
    """Long-form heat-map cells ``rowid`` (route), ``columnid`` (description), ``value``."""
    return df.groupBy(
        F.col("route").alias("rowid"), F.col("violation_description").alias("columnid")
    ).agg(F.count("ticket_number").alias("value"))


def total_tickets(df: DataFrame) -> DataFrame:
    """One row: ``tickets`` and ``millions`` (3 places, half up)."""
    return df.agg(tickets()).select("tickets", millions("tickets", 3).alias("millions"))


def tickets_by_year(df: DataFrame, years: Sequence[int] = REPORT_YEARS, column: str = "issue_date") -> DataFrame:
    """One row per year: rows whose date text starts with it (0 if none), with millions.

    All years come from a single aggregate, i.e. one scan of the table.
    """
    date = F.col(column)
    counts = df.agg(*[F.count_if(date.startswith(str(y))).alias(f"y{y}") for y in years])
    pairs = ", ".join(f"{int(y)}, y{y}" for y in years)
    long = counts.selectExpr(f"stack({len(years)}, {pairs}) as (year, tickets)")
    return long.select(
        F.col("year").cast("int").alias("year"),
        F.col("tickets").cast("long").alias("tickets"),
        millions("tickets", 3).alias("millions"),
    )


def tickets_by_issue_year(df: DataFrame, column: str = "issue_date") -> DataFrame:
    """Rows per year for every year present, when the date text starts with four digits."""
    date = F.col(column)
    return (
        df.filter(date.rlike(r"^[0-9]{4}"))
        .groupBy(F.substring(date, 1, 4).cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def total_fines(df: DataFrame, column: str = "fine_amount") -> DataFrame:
    """One row: sum of numeric fines (NULL when none is numeric) and millions (1 place)."""
    return df.agg(F.sum(numeric_fine(column)).alias("total_fine")).select(
        "total_fine", millions("total_fine", 1).alias("millions")
    )


def fines_by(df: DataFrame, key: str, column: str = "fine_amount") -> DataFrame:
    """``key, tickets, total_fine`` per distinct key value."""
    return df.groupBy(key).agg(tickets(), F.sum(numeric_fine(column)).alias("total_fine"))


def fines_by_route(df: DataFrame) -> DataFrame:
    """``route, tickets, total_fine`` per route."""
    return fines_by(df, "route")


def fines_by_violation(df: DataFrame) -> DataFrame:
    """``violation_description, tickets, total_fine`` per description."""
    return fines_by(df, "violation_description")


def distinct_makes(df: DataFrame) -> DataFrame:
    """Every distinct make value, NULL included, exactly as stored."""
    return df.select("make").distinct()


def citation_summary(df: DataFrame, column: str = "fine_amount") -> DataFrame:
    """Headline figures in one row from one scan: tickets, 2015 and 2017 rows, fines."""
    date = F.col("issue_date")
    figures = df.agg(
        tickets(),
        F.count_if(date.startswith("2015")).alias("tickets_2015"),
        F.count_if(date.startswith("2017")).alias("tickets_2017"),
        F.sum(numeric_fine(column)).alias("total_fine"),
    )
    return figures.select(
        "tickets",
        millions("tickets", 3).alias("tickets_millions"),
        "tickets_2015",
        millions("tickets_2015", 3).alias("millions_2015"),
        "tickets_2017",
        millions("tickets_2017", 3).alias("millions_2017"),
        "total_fine",
        millions("total_fine", 1).alias("fine_millions"),
    )


def tickets_by_issue_hour(df: DataFrame, column: str = "issue_time") -> DataFrame:
    """Rows per hour of day from the ``HHMM`` issue time text ('839' is 08:39).

    Times that are not 1 to 4 ASCII digits, or whose hour or minute is out of
    range, have no hour and are left out.
    """
    t = F.col(column)
    value = F.when(t.rlike(r"^[0-9]{1,4}\z"), t.cast("int"))
    hour, minute = (value / 100).cast("int"), value % 100
    return (
        df.select(F.when((hour < 24) & (minute < 60), hour).alias("hour"))
        .filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def fines_by_make(df: DataFrame) -> DataFrame:
    """``make, tickets, total_fine`` per vehicle make."""
    return fines_by(df, "make")


def agency_summary(df: DataFrame, column: str = "fine_amount") -> DataFrame:
    """Per issuing agency: tickets, numeric fine total and distinct routes (exact).

    The distinct route count is planned as a two-level aggregate, first on
    (agency, route) and then on agency, both combined map-side.
    """
    return df.groupBy("agency").agg(
        tickets(),
        F.sum(numeric_fine(column)).alias("total_fine"),
        F.count_distinct("route").alias("routes"),
    )


def tickets_by_weekday(df: DataFrame, column: str = "issue_date") -> DataFrame:
    """Rows per ISO day of the week (1 = Monday) of the issue date; unreadable dates left out."""
    day = issue_day(column)
    weekday = ((F.dayofweek(day) + F.lit(5)) % 7 + 1).alias("weekday")
    return df.select(weekday).filter(F.col("weekday").isNotNull()).groupBy("weekday").agg(F.count(F.lit(1)).alias("tickets"))


def meter_share_by_route(df: DataFrame) -> DataFrame:
    """Per route: rows, rows with a meter id (not NULL, not blank) and their share."""
    meter = F.col("meter_id")
    metered = meter.isNotNull() & ~meter.rlike(r"^ *\z")
    return (
        df.groupBy("route")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(metered).alias("metered"))
        .withColumn("share", F.col("metered") / F.col("rows"))
    )


def fines_by_month(df: DataFrame, column: str = "fine_amount") -> DataFrame:
    """Per issue month ('yyyy-MM' of the issue date in any of its layouts): rows and numeric fine total."""
    month = F.date_format(issue_day("issue_date"), "yyyy-MM").alias("month")
    return (
        df.select(month, numeric_fine(column).alias("fine"))
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("fine").alias("total_fine"))
    )


def route_month_trend(df: DataFrame) -> DataFrame:
    """Per route and issue month: tickets, the previous calendar month's tickets (0 if none) and the change.

    Months come from the issue date in any of its layouts; rows without a
    readable date are left out.  The window runs over one row per route and
    month, never over raw rows.
    """
    day = issue_day("issue_date")
    monthly = (
        df.select("route", F.trunc(day, "month").alias("_m"), "ticket_number")
        .filter(F.col("_m").isNotNull())
        .groupBy("route", "_m")
        .agg(tickets())
    )
    w = Window.partitionBy("route").orderBy("_m")
    prev_month, prev_tickets = F.lag("_m").over(w), F.lag("tickets").over(w)
    previous = F.when(prev_month == F.add_months(F.col("_m"), -1), prev_tickets).otherwise(F.lit(0)).cast("long")
    return monthly.select(
        "route",
        F.date_format("_m", "yyyy-MM").alias("month"),
        "tickets",
        previous.alias("previous"),
        (F.col("tickets") - previous).alias("change"),
    )
