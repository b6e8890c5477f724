"""Citation-table jobs: filters, counts, top-k lists, heat maps, quality checks and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import approx, counts, filters, forecast, heatmap, quality, schedule, topk, vehicles, zones
from curbside.sources.commits import replace_table
from curbside.sources.tables import read_table
from curbside.workspace import run_dir, shared_dir


def citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The citation table of ``data_dir``."""
    return read_table(spark, data_dir, "citations")


def drop_missing_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations that have a fine amount (any text, even blank)."""
    return filters.drop_missing_fines(citations(spark, data_dir))


def missing_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations whose fine is missing or empty, for review."""
    return filters.missing_fines(citations(spark, data_dir))


def citations_in_year(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Citations whose issue date text starts with ``year``."""
    return filters.issued_in_year(citations(spark, data_dir), year)


def filter_citations(spark: SparkSession, data_dir: str, allowed: dict[str, list[str]] | None = None) -> DataFrame:
    """Citations matching exact values per column (default: code 88.13B+)."""
    return filters.filter_values(citations(spark, data_dir), **(allowed or {"violation_code": ["88.13B+"]}))


def tickets_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per route."""
    return counts.tickets_by_route(citations(spark, data_dir))


def tickets_by_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per violation description."""
    return counts.tickets_by_violation(citations(spark, data_dir))


def route_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form heat-map cells for every route and description pair."""
    return counts.route_violation_counts(citations(spark, data_dir))


def violation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map cells of the default routes and descriptions, in order."""
    return heatmap.violation_heatmap(citations(spark, data_dir))


def total_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tickets, also in millions."""
    return counts.total_tickets(citations(spark, data_dir))


def tickets_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated 2015 to 2018 by the date text, with millions."""
    return counts.tickets_by_year(citations(spark, data_dir))


def total_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of numeric fines, also in millions."""
    return counts.total_fines(citations(spark, data_dir))


def distinct_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct make, NULL included."""
    return counts.distinct_makes(citations(spark, data_dir))


def tickets_by_issue_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year present, from the first four digits of the date text."""
    return counts.tickets_by_issue_year(citations(spark, data_dir))


def fines_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and numeric fine total per route."""
    return counts.fines_by_route(citations(spark, data_dir))


def fines_by_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and numeric fine total per description."""
    return counts.fines_by_violation(citations(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest routes as a chart series."""
    return topk.top_routes(citations(spark, data_dir), 10)


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most ticketed makes as a chart series."""
    return topk.top_makes(citations(spark, data_dir), 10)


def top_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty commonest descriptions."""
    return topk.top_violations(citations(spark, data_dir), 20)


def top_make_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most ticketed make/colour pairs, labelled MAKE_COLOR."""
    return topk.top_make_colors(citations(spark, data_dir), 5)


def routes_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route with its tickets and a distinct rank."""
    return topk.routes_by_volume(citations(spark, data_dir))


def top_makes_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most ticketed makes of every route."""
    return topk.top_makes_per_route(citations(spark, data_dir), 3)


def select_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heat-map cells named in ``heatmap_pairs``, repeats kept."""
    return heatmap.select_heatmap_cells(citations(spark, data_dir), read_table(spark, data_dir, "heatmap_pairs"))


def computed_violation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat map of the 4 busiest routes against the 5 commonest descriptions."""
    return heatmap.computed_violation_heatmap(citations(spark, data_dir), 4, 5)


def distinct_citation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct citation row."""
    return quality.distinct_citation_rows(citations(spark, data_dir))


def duplicate_ticket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets on several rows: exact repeats versus re-issues."""
    return quality.duplicate_ticket_audit(citations(spark, data_dir))


def distinct_ticket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, tickets and distinct ticket numbers (exact)."""
    return quality.distinct_ticket_count(citations(spark, data_dir))


def citation_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: NULL, blank and distinct values."""
    return quality.null_profile(citations(spark, data_dir))


def fine_presence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept citations (fine not NULL) whose fine is still blank."""
    return filters.fine_presence_audit(citations(spark, data_dir))


def approx_distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct ticket numbers."""
    return approx.approx_distinct_tickets(citations(spark, data_dir))


def approx_fine_quantiles_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: exact count of numeric fines, approximate median and p90."""
    return approx.approx_fine_quantiles_by_code(citations(spark, data_dir))


def approx_route_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with at least 1% of all tickets."""
    return approx.route_heavy_hitters(citations(spark, data_dir), 0.01)


def citation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures in one row: tickets, 2015 and 2017 rows, fines, in millions."""
    return counts.citation_summary(citations(spark, data_dir))


def tickets_by_issue_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hour of day of the HHMM issue time."""
    return counts.tickets_by_issue_hour(citations(spark, data_dir))


def fine_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose fine differs from the usual fine of their code."""
    return quality.fine_mismatch_audit(citations(spark, data_dir))


def route_heatmap_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default heat map as one row per route and one column per description."""
    return heatmap.heatmap_pivot(citations(spark, data_dir))


def fines_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and numeric fine total per make."""
    return counts.fines_by_make(citations(spark, data_dir))


def agency_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, numeric fine total and distinct routes per agency."""
    return counts.agency_summary(citations(spark, data_dir))


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 streets with the most tickets."""
    return topk.location_hotspots(citations(spark, data_dir), 20)


def plate_expiry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plate state: rows, missing and malformed plate expiry texts."""
    return quality.plate_expiry_audit(citations(spark, data_dir))


def tickets_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ISO weekday of the issue date."""
    return counts.tickets_by_weekday(citations(spark, data_dir))


def meter_ticket_share_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: rows, metered rows and their share."""
    return counts.meter_share_by_route(citations(spark, data_dir))


def fine_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue month: rows and numeric fine total."""
    return counts.fines_by_month(citations(spark, data_dir))


def route_ticket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and issue month: tickets and the change from the month before."""
    return counts.route_month_trend(citations(spark, data_dir))


def out_of_state_repeat_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with out-of-state plates that were ticketed on several days."""
    return vehicles.repeat_plates(citations(spark, data_dir), read_table(spark, data_dir, "citation_plates"))


def repeat_vehicle_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles by month of their first ticket, and how many come back in each later month."""
    return vehicles.repeat_cohorts(citations(spark, data_dir), read_table(spark, data_dir, "citation_plates"))


def impossible_plate_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tickets of one vehicle too far apart for the time between them."""
    return vehicles.impossible_sightings(citations(spark, data_dir), read_table(spark, data_dir, "citation_plates"))


def violation_fine_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of months in which each violation code had one usual fine."""
    return schedule.fine_schedule(citations(spark, data_dir))


def enforcement_hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest squares of the map, joined into zones."""
    return zones.hot_zones(citations(spark, data_dir))


def route_ticket_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast of the next four weeks; return that of the last four beside their actual tickets."""
    work = run_dir(spark, "route-forecast")
    shared_dir(spark)
    daily = forecast.daily_tickets(citations(spark, data_dir)).checkpoint(eager=True)
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return daily.select("route", "day", F.lit(0).cast("long").alias("actual"), F.lit(0.0).alias("forecast"))
    replace_table(forecast.forecast_tickets(daily, last_day + dt.timedelta(1)), f"{work}/next-weeks")
    return forecast.backtest(daily, last_day)
