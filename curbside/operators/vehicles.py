"""Vehicles, told apart by plate state and plate number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.dates import issue_day, issue_minute
from curbside.operators.cleaning import coordinate

VEHICLE = ["plate_state", "plate_number"]


def repeat_plates(citations: DataFrame, plates: DataFrame, home: str = "CA", min_days: int = 2) -> DataFrame:
    """Vehicles from outside ``home`` that were ticketed on at least ``min_days`` days.

    States and plates are compared without case and outer spaces; citations
    without a plate, state or readable issue date are left out.  Repeated
    citations shrink to one row before tickets meet their plates.
    """
    state = F.upper(F.trim("rp_state_plate"))
    day = issue_day("issue_date")
    tickets = citations.select("ticket_number", state.alias("plate_state"), day.alias("day"))
    tickets = tickets.where((F.col("plate_state") != "") & (F.col("plate_state") != home) & F.col("day").isNotNull()).distinct()
    known = plates.select("ticket_number", F.upper(F.trim("plate_number")).alias("plate_number")).where("plate_number != ''")
    vehicles = tickets.join(known, "ticket_number").groupBy("plate_state", "plate_number").agg(
        F.count_distinct("day").alias("days"),
        F.count_distinct("ticket_number").alias("tickets"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return vehicles.where(F.col("days") >= min_days)


def vehicle_tickets(citations: DataFrame, plates: DataFrame, **columns: Column) -> DataFrame:
    """Distinct ``plate_state, plate_number, ticket_number`` and ``columns`` of citations that have them all.

    Repeated citations shrink to one row before tickets meet their plates.
    """
    state = F.upper(F.trim("rp_state_plate")).alias("plate_state")
    tickets = citations.select("ticket_number", state, *[c.alias(n) for n, c in columns.items()])
    known = plates.select("ticket_number", F.upper(F.trim("plate_number")).alias("plate_number")).where("plate_number != ''")
    return tickets.where("plate_state != ''").dropna().distinct().join(known, "ticket_number").select(*VEHICLE, "ticket_number", *columns)


def repeat_cohorts(citations: DataFrame, plates: DataFrame) -> DataFrame:
    """By month of their first ticket: vehicles with a ticket in that and in each later month.

    Returns ``cohort_month``, ``months_later`` (0 for the month itself) and ``vehicles``.
    """
    month = F.trunc(issue_day("issue_date"), "month")
    months = vehicle_tickets(citations, plates, month=month).select(*VEHICLE, "month").distinct()
    # A vehicle has one row a month here, so its window is small however many tickets it has.
    first = F.min("month").over(Window.partitionBy(*VEHICLE))
    later = F.months_between("month", first).cast("int")
    rows = months.select(first.alias("cohort_month"), later.alias("months_later"))
    return rows.groupBy("cohort_month", "months_later").agg(F.count(F.lit(1)).alias("vehicles"))


def impossible_sightings(citations: DataFrame, plates: DataFrame, max_speed: float = 5280.0) -> DataFrame:
    """Pairs of tickets of one vehicle at places farther apart than ``max_speed`` (units a minute) allows.

    One minute is added to the time between, as times have whole minutes.  No
    two places are farther apart than the map is wide, so only tickets within
    the minutes that this distance takes are compared, by blocks of that length.
    """
    day, minute = issue_day("issue_date"), issue_minute(F.trim("issue_time"))
    seen = vehicle_tickets(
        citations,
        plates,
        minute=(F.unix_date(day) * 1440 + minute).cast("long"),
        latitude=coordinate("latitude"),
        longitude=coordinate("longitude"),
    )
    extent = lambda c: F.max(coordinate(c)) - F.min(coordinate(c))
    height, width = citations.agg(extent("latitude"), extent("longitude")).first()
    block = int(((height or 0) ** 2 + (width or 0) ** 2) ** 0.5 / max_speed) + 1
    first = seen.select(*VEHICLE, *[F.col(c).alias(f"first_{c}") for c in seen.columns[2:]])
    first = first.withColumn("block", F.explode(F.array(F.floor(F.col("first_minute") / block), F.floor(F.col("first_minute") / block) + 1)))
    second = seen.select(*VEHICLE, *[F.col(c).alias(f"second_{c}") for c in seen.columns[2:]], F.floor(F.col("minute") / block).alias("block"))
    between = F.col("second_minute") - F.col("first_minute")
    distance = F.sqrt(sum(F.pow(F.col(f"first_{c}") - F.col(f"second_{c}"), 2) for c in ("latitude", "longitude")))
    pairs = first.join(second, [*VEHICLE, "block"]).withColumn("distance", distance)
    in_order = (between > 0) | ((between == 0) & (F.col("first_ticket_number") < F.col("second_ticket_number")))
    other = F.col("first_ticket_number") != F.col("second_ticket_number")
    return pairs.where(other & in_order & (F.col("distance") > max_speed * (between + 1))).select(
        *VEHICLE,
        F.col("first_ticket_number").alias("first_ticket"),
        F.timestamp_seconds(F.col("first_minute") * 60).alias("first_time"),
        F.col("second_ticket_number").alias("second_ticket"),
        F.timestamp_seconds(F.col("second_minute") * 60).alias("second_time"),
        "distance",
    )
