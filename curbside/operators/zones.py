"""Areas of the map where most tickets are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.ranking import global_row_number
from curbside.operators.cleaning import coordinate
from curbside.workspace import shared_dir

SQUARE = ["lat_square", "lon_square"]


def ticket_squares(citations: DataFrame, side: int = 1000) -> DataFrame:
    """Tickets per square of the map; those without a number or a known place are left out."""
    squares = [F.floor(coordinate(c) / side).alias(n) for c, n in zip(("latitude", "longitude"), SQUARE)]
    placed = citations.where("ticket_number IS NOT NULL").select(*squares).dropna()
    return placed.groupBy(*SQUARE).agg(F.count(F.lit(1)).alias("tickets"))


def hot_squares(squares: DataFrame, one_in: int = 10) -> DataFrame:
    """The busiest of every ``one_in`` squares, and all that equal the last of them."""
    shared_dir(squares.sparkSession)
    squares = squares.checkpoint(eager=True)
    last = -(-squares.count() // one_in)
    # Squares with equal counts are ranked as one, so this ranks a short list.
    sizes = squares.groupBy("tickets").agg(F.count(F.lit(1)).alias("n"))
    busier = F.sum("n").over(Window.orderBy(F.desc("tickets")).rowsBetween(Window.unboundedPreceding, -1))
    least = sizes.withColumn("busier", F.coalesce(busier, F.lit(0))).where(F.col("busier") < last).agg(F.min("tickets")).scalar()
    return squares.where(F.col("tickets") >= least)


def connected_squares(squares: DataFrame) -> DataFrame:
    """Add ``root``, the smallest square that a chain of squares touching at a side or corner leads to.

    In each round a square takes over the smallest root around it, and then the
    root of that root, so roots travel twice as far every time.
    """
    shared_dir(squares.sparkSession)
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    rooted = squares.select(*SQUARE, F.struct(*SQUARE).alias("root"))
    changed = 1
    while changed:
        near = rooted.select(*SQUARE, "root", F.inline(steps)).select(
            (F.col("lat_square") + F.col("a")).alias("lat_square"), (F.col("lon_square") + F.col("b")).alias("lon_square"), "root"
        )
        least = near.groupBy(*SQUARE).agg(F.min("root").alias("near_root"))
        of_root = rooted.select(F.struct(*SQUARE).alias("near_root"), F.col("root").alias("far_root"))
        found = rooted.join(least, SQUARE).join(of_root, "near_root")
        now = found.select(*SQUARE, F.col("far_root").alias("new"), (F.col("far_root") != F.col("root")).alias("moved")).checkpoint(eager=True)
        changed = now.where("moved").count()
        rooted = now.select(*SQUARE, F.col("new").alias("root"))
    return squares.join(rooted, SQUARE)


def hot_zones(citations: DataFrame) -> DataFrame:
    """Hot squares with their zone, numbered from the zone with most tickets, and that zone's tickets."""
    rooted = connected_squares(hot_squares(ticket_squares(citations)))
    zones = rooted.groupBy("root").agg(F.sum("tickets").alias("zone_tickets"))
    order = [F.desc("zone_tickets"), F.col("root.lat_square"), F.col("root.lon_square")]
    return rooted.join(global_row_number(zones, order, "zone"), "root").select(*SQUARE, "tickets", "zone", "zone_tickets")
