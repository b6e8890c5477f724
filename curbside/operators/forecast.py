"""Expected tickets per route and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.dates import issue_day

#: Days after which a past day counts half as much as a recent one.
HALF_LIFE = 120.0


def daily_tickets(citations: DataFrame) -> DataFrame:
    """Tickets per ``route`` and issue ``day``."""
    rows = citations.where("ticket_number IS NOT NULL").select("route", issue_day("issue_date").alias("day")).dropna()
    return rows.groupBy("route", "day").agg(F.count(F.lit(1)).alias("tickets"))


def forecast_tickets(daily: DataFrame, first: dt.date, days: int = 28) -> DataFrame:
    """Forecast ``route, day, forecast`` for ``days`` days from ``first``, learned from earlier days only.

    A route's mean per day, in which recent days weigh more, times the share
    that its weekday has over all routes.  Every route with an earlier ticket
    gets a row per day.
    """
    past = daily.where(F.col("day") < F.lit(first))
    weight = lambda day: F.pow(F.lit(0.5), F.date_diff(F.lit(first), day) / HALF_LIFE)
    routes = past.groupBy("route").agg(F.sum(F.col("tickets") * weight(F.col("day"))).alias("tickets"))
    # The calendar from the first ticket on, without gaps: as many rows as there are days.
    span = past.agg(F.min("day").alias("start")).where("start IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("start", F.date_sub(F.lit(first), 1))).alias("day"))
    by_day = calendar.join(past.groupBy("day").agg(F.sum("tickets").alias("tickets")), "day", "left")
    by_weekday = by_day.groupBy(F.weekday("day").alias("weekday")).agg(
        F.sum(F.coalesce("tickets", F.lit(0)) * weight(F.col("day"))).alias("tickets"), F.sum(weight(F.col("day"))).alias("days")
    )
    every = {r["weekday"]: r for r in by_weekday.collect()}  # seven rows
    total_days, total = sum(r["days"] for r in every.values()), sum(r["tickets"] for r in every.values())
    ahead = [first + dt.timedelta(n) for n in range(days)]

    def rate(day: dt.date) -> float:
        """Expected tickets on ``day`` for each weighted ticket of a route."""
        own = every.get(day.weekday())
        return own["tickets"] / own["days"] / total if own else 1 / total_days

    coming = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(rate(d)).alias("rate")) for d in ahead]) if every else F.array()
    if not every:
        return past.select("route", "day", F.lit(0.0).alias("forecast"))
    return routes.select("route", "tickets", F.inline(coming)).select("route", "day", (F.col("tickets") * F.col("rate")).alias("forecast"))


def backtest(daily: DataFrame, last_day: dt.date, days: int = 28) -> DataFrame:
    """The forecast of the ``days`` days that end with ``last_day``, beside what came: ``route, day, actual, forecast``."""
    forecast = forecast_tickets(daily, last_day - dt.timedelta(days - 1), days)
    return forecast.join(daily, ["route", "day"], "left").select(
        "route", "day", F.coalesce("tickets", F.lit(0)).cast("long").alias("actual"), "forecast"
    )
