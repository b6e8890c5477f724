"""Any mergeable window metric over a stream, counting every row however late.

Each micro-batch's window aggregates are stored per batch (see
``streaming.runner.run_batches``) and merged when read with the same merge
rules the operators use for panes: counts and sums add, maxima and minima
combine, distinct-count sketches union.  No state store grows with the stream.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.sources.commits import newest_commit
from curbside.streaming.runner import read_batches, run_batches, with_batch_id

#: Stored rows that one task merges.
ROWS_PER_TASK = 1_000_000

# How partial values of two batches combine: counts and sums add, extremes
# combine, HLL sketches union, quantile sketches merge.
_MERGE = {"sum": F.sum, "max": F.max, "min": F.min, "hll": F.hll_union_agg, "kll": lambda name: F.kll_merge_agg_bigint(name, 1000)}


def run_window_metric(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    partial: Callable[[DataFrame], DataFrame],
    merges: dict[str, str],
    keys: Sequence[str] = (),
    trigger: dict | None = None,
    wait: bool = True,
):
    """Store ``partial(micro_batch)``, a window operator without final filters, per batch.

    ``merges`` says how the values of two batches combine for equal ``window_end``
    and ``keys``: ``sum``, ``max``, ``min``, ``hll`` or ``kll``.  Batches are merged as
    they grow in number.
    """
    merge = lambda rows: merge_window_partials(rows, merges, keys)
    return run_batches(stream, table, checkpoint, partial, trigger=trigger, wait=wait, merge=merge)


def merge_window_partials(partials: DataFrame, merges: dict[str, str], keys: Sequence[str] = ()) -> DataFrame:
    """Combine rows of the same ``window_end`` and ``keys`` from several batches."""
    rest = [c for c in partials.columns if c != "batch_id"]
    rows = partials.count()
    if rows > ROWS_PER_TASK:
        # A batch has each key once, so combining rows ahead of the shuffle would gain little and hold all keys.
        partials = partials.repartition(math.ceil(rows / ROWS_PER_TASK), "window_end", *keys)
    merged = partials.groupBy("window_end", *keys).agg(*[_MERGE[kind](name).alias(name) for name, kind in merges.items()])
    return merged.select(*rest)


def read_window_metric(
    spark: SparkSession, table: str, schema: StructType, merges: dict[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """The merged window metric of a table by :func:`run_window_metric`; ``schema`` is that of the partial rows."""
    partials = read_batches(spark, table, with_batch_id(schema))
    if len(newest_commit(spark, table).parts) == 1 and set(merges.values()) <= {"sum", "max", "min"}:
        return partials.select(*schema.fieldNames())  # one part has each key once
    return merge_window_partials(partials, merges, keys)
