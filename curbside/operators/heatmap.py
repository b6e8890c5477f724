"""Route x violation heat maps as long-form cells ``rowid, columnid, value``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.counts import route_violation_counts
from curbside.operators.filters import filter_values
from curbside.operators.topk import rank_order
from curbside.schema import HEATMAP_DESCRIPTIONS, HEATMAP_ROUTES
from curbside.workspace import shared_dir


def violation_heatmap(
    df: DataFrame,
    routes: Sequence[str] = HEATMAP_ROUTES,
    descriptions: Sequence[str] = HEATMAP_DESCRIPTIONS,
) -> DataFrame:
    """Cells for the chosen routes and descriptions, by rowid then columnid.

    The value lists are pushed into the scan as ``IN`` filters before counting.
    Absent pairs are not filled in.
    """
    chosen = filter_values(df, route=routes, violation_description=descriptions)
    return route_violation_counts(chosen).orderBy("rowid", "columnid")


def select_heatmap_cells(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """One cell per listed ``(route, violation_description)`` pair, repeats kept.

    Equal to a UNION ALL of one filter per pair, from a single scan: all cells
    are counted first, with a map-side step, and the counts then joined to the
    list.  Each pair has one count, so no pair is hot in the join, and a pair
    listed twice yields its cell twice.
    """
    listed = pairs.select(
        F.col("route").alias("rowid"), F.col("violation_description").alias("columnid")
    )
    return route_violation_counts(df).join(listed, ["rowid", "columnid"]).select("rowid", "columnid", "value")


def computed_violation_heatmap(df: DataFrame, routes: int = 4, descriptions: int = 5) -> DataFrame:
    """Heat map of the busiest non-NULL routes against the commonest non-NULL descriptions.

    One aggregation gives all cells (one row per distinct pair), checkpointed
    to the shared folder so the citations are scanned once; the top lists are
    derived from the cells and are at most ``routes`` and ``descriptions``
    rows, so broadcasting them is bounded.
    """
    shared_dir(df.sparkSession)
    cells = route_violation_counts(df).checkpoint(eager=True)
    top_rows = (
        cells.filter(F.col("rowid").isNotNull())
        .groupBy("rowid")
        .agg(F.sum("value").alias("tickets"))
        .orderBy(*rank_order(["rowid"]))
        .limit(routes)
        .select("rowid")
    )
    top_cols = (
        cells.filter(F.col("columnid").isNotNull())
        .groupBy("columnid")
        .agg(F.sum("value").alias("tickets"))
        .orderBy(*rank_order(["columnid"]))
        .limit(descriptions)
        .select("columnid")
    )
    return (
        cells.join(F.broadcast(top_rows), "rowid")
        .join(F.broadcast(top_cols), "columnid")
        .select("rowid", "columnid", "value")
    )


def heatmap_pivot(
    df: DataFrame,
    routes: Sequence[str] = HEATMAP_ROUTES,
    descriptions: Sequence[str] = HEATMAP_DESCRIPTIONS,
) -> DataFrame:
    """The heat map as a wide table: one row per chosen route, one column per description.

    Column names are the descriptions in snake_case; a pair that never occurs
    is NULL, a pair whose rows all lack a ticket is 0.
    """
    from curbside.sources.citations import snake_case

    chosen = filter_values(df, route=routes, violation_description=descriptions)
    wide = chosen.groupBy("route").pivot("violation_description", list(descriptions)).agg(F.count("ticket_number"))
    return wide.select("route", *[F.col(f"`{d}`").alias(snake_case(d)) for d in descriptions])
