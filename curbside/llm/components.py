"""Connected components of a table of links, without gathering any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type.  Returns
    ``node`` and ``root`` for every node except the roots themselves.

    Alternates two steps until nothing changes: every node hands its larger,
    then its smaller neighbours over to its smallest one.  Both keep the
    components, and the links end as one star around each smallest node, after
    about log(nodes) rounds.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before, now = None, _signature(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").where("b != root").select("b", "root")
        links = stored(smaller.union(least).toDF("a", "b").distinct())
        before, now = now, _signature(links)
    return links.toDF("node", "root")
