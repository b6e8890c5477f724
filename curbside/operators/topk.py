"""Top-k lists and rankings of ticket counts.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
its own k best rows, so no full sort or single-task gather of the input.  Ties
are broken by the group keys ascending with NULLs last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.ranking import global_row_number
from curbside.operators.counts import count_tickets


def rank_order(keys: Sequence[str], count: str = "tickets"):
    """Sort order of a ranking: tickets descending, then the keys ascending with NULLs last."""
    return [F.desc(count)] + [F.asc_nulls_last(k) for k in keys]


def top_groups(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` key groups with the most tickets, in rank order."""
    return count_tickets(df, keys).orderBy(*rank_order(keys)).limit(k)


def to_series(df: DataFrame, keys: Sequence[str], value: str = "tickets", sep: str = "_") -> DataFrame:
    """Chart series ``label, value``; the label joins the keys and is NULL if any is NULL."""
    if len(keys) == 1:
        label = F.col(keys[0])
    else:
        parts = []
        for i, key in enumerate(keys):
            if i:
                parts.append(F.lit(sep))
            parts.append(F.col(key))
        label = F.concat(*parts)
    return df.select(label.alias("label"), F.col(value).alias("value"))


def top_routes(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest routes as a ``label, value`` chart series."""
    return to_series(top_groups(df, ["route"], k), ["route"])


def top_makes(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most ticketed makes as a ``label, value`` chart series."""
    return to_series(top_groups(df, ["make"], k), ["make"])


def top_make_colors(df: DataFrame, k: int = 5) -> DataFrame:
    """Top make/colour pairs labelled ``MAKE_COLOR``; the label is built after ranking."""
    return to_series(top_groups(df, ["make", "color"], k), ["make", "color"])


def top_violations(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` commonest descriptions with their tickets."""
    return top_groups(df, ["violation_description"], k)


def routes_by_volume(df: DataFrame) -> DataFrame:
    """Every route with its tickets and a distinct rank, busiest first."""
    counted = count_tickets(df, ["route"])
    return global_row_number(counted, rank_order(["route"]), "rank").select("route", "tickets", "rank")


def top_per_group(df: DataFrame, group: str, key: str, k: int) -> DataFrame:
    """For each ``group`` value the ``k`` ``key`` values with the most tickets.

    Counting first means a window partition holds one row per distinct key of
    its group, never the raw rows of a hot group; the rank filter is pushed
    below the shuffle as a per-task group limit.
    """
    counted = count_tickets(df, [group, key])
    w = Window.partitionBy(group).orderBy(*rank_order([key]))
    ranked = counted.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(group, "rank", key, "tickets")


def top_makes_per_route(df: DataFrame, k: int = 3) -> DataFrame:
    """For each route, its ``k`` most ticketed makes with their rank."""
    return top_per_group(df, "route", "make", k)


def street_of(location: str = "location"):
    """Street part of an address: leading house number removed, trimmed, upper case."""
    return F.upper(F.trim(F.regexp_replace(F.col(location), r"^\s*[0-9]+[A-Za-z]?\s+", "")))


def location_hotspots(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` streets with the most tickets (NULL or blank locations left out)."""
    streets = df.select(street_of().alias("street"), "ticket_number").filter(
        F.col("street").isNotNull() & (F.col("street") != F.lit(""))
    )
    return top_groups(streets, ["street"], k).select("street", "tickets")
