"""Distributed global ranking without pulling all rows into one task.

``row_number()`` over a window with no partition key sends every row to a
single task.  Here rows are range-partitioned by the sort key, numbered inside
each partition, and shifted by the row count of all earlier partitions (one
small row per partition, broadcast back).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.workspace import shared_dir


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be a total order).

    The range-partitioned rows are checkpointed to the shared folder right away
    (one job at call time), which fixes partition numbers for the offsets.
    """
    shared_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (local + F.col("_offset")).cast("int"))
        .drop("_part", "_offset")
    )
