"""Sketch-based estimates that stay cheap and bounded in memory at any scale."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.fines import numeric_fine


def approx_distinct_tickets(df: DataFrame, rsd: float = 0.005, ticket: str = "ticket_number") -> DataFrame:
    """HyperLogLog++ estimate of distinct ticket texts (relative std. error ``rsd``)."""
    return df.agg(F.approx_count_distinct(ticket, rsd).alias("distinct_tickets"))


def approx_fine_quantiles_by_code(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per violation code: exact count of numeric fines, approximate median and p90.

    ``percentile_approx`` keeps a mergeable quantile summary per code, so a code
    holding a third of all rows costs memory bounded by ``accuracy``.  Its rank
    error is at most ``1/accuracy`` of the group size.
    """
    fines = df.select("violation_code", numeric_fine("fine_amount").alias("fine")).filter(
        F.col("fine").isNotNull()
    )
    q = F.percentile_approx("fine", [0.5, 0.9], accuracy)
    return (
        fines.groupBy("violation_code")
        .agg(F.count(F.lit(1)).alias("fines"), q.alias("_q"))
        .select(
            "violation_code",
            "fines",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
        )
    )


def route_heavy_hitters(df: DataFrame, share: float = 0.01, max_items: int = 10_000) -> DataFrame:
    """Routes holding at least ``share`` of all tickets, with estimated ticket counts.

    One pass with bounded memory: a single aggregate counts the tickets (N) and
    builds a mergeable frequent-items sketch of their routes
    (``approx_top_k``, tracking up to ``max_items`` routes per sketch; exact
    while fewer distinct routes exist).  Its count error stays within a few
    ten-thousandths of N at the default size, so reporting every route whose
    estimate reaches 95% of the share keeps all routes at the share and none
    below 90% of it.  The NULL route counts toward N but is not reported.
    """
    keep = 0.95 * share
    k = min(max_items, math.ceil(1 / keep) + 1)
    summary = df.filter(F.col("ticket_number").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(route, {k}, {int(max_items)})").alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("route"), F.col("t.count").cast("long").alias("tickets"), "n"
    )
    return items.filter(
        F.col("route").isNotNull() & (F.col("tickets") >= F.lit(keep) * F.col("n"))
    ).select("route", "tickets")
