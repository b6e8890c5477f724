"""Start streaming queries and bring them to completion.

Two sink styles are used by the jobs:

* ``run_to_folder`` -- Spark's exactly-once Parquet file sink (append only).
* ``run_batches`` -- every micro-batch's result becomes a part of a table with
  commits (``sources.commits``).  A commit names the query and the batch that
  wrote it.  A batch that is replayed after a stop is stored once, and a query
  with another checkpoint cannot write to the table.
  Jobs that must count rows however late store per-batch partial aggregates
  this way and merge them when the table is read: no state store grows with
  the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from curbside.sources.commits import Commit, CommitConflict, Part, commit, new_part, newest_commit, part_paths, read_table_parts

Trigger = dict
#: Parts of one level that are merged into one of the next, so n batches leave about log(n) parts.
MERGE_WIDTH = 8


def _trigger(writer, trigger: Trigger | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_to_folder(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    trigger: Trigger | None = None,
    wait: bool = True,
):
    """Append ``stream`` to a Parquet folder; by default process what is available and stop."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = _trigger(writer, trigger).start(path)
    if wait:
        query.awaitTermination()
    return query


def running_query(spark: SparkSession) -> str:
    """The id of the streaming query whose micro-batch is being handled; its checkpoint keeps it across restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def own_state(spark: SparkSession, table: str, owner: str) -> Commit:
    """The present state of ``table``, which must be new or belong to ``owner``."""
    state = newest_commit(spark, table)
    if state.owner not in (None, owner):
        raise CommitConflict(
            f"{table} belongs to streaming query {state.owner}; continue from that query's checkpoint or write to a new table"
        )
    return state


def store_batch(
    rows: DataFrame,
    table: str,
    batch_id: int,
    owner: str,
    merge: Callable[[DataFrame], DataFrame] | None = None,
    replace: bool = False,
) -> bool:
    """Add a batch's rows, with their ``batch_id``, to ``table``; False if they are there from an earlier attempt.

    ``replace`` makes them the whole table.  Parts are merged as they grow in
    number: ``merge`` combines rows of several batches and may drop their
    ``batch_id``; without it they are only moved together.
    """
    spark = rows.sparkSession
    state = own_state(spark, table, owner)
    if batch_id <= state.batch:
        return False
    part, path = new_part(table)
    # Few files, as every later batch may read them.
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance").write.parquet(path)
    parts = [part] if replace else _merged(spark, table, [*state.parts, part], merge)
    commit(spark, table, state, parts, owner, batch_id)
    return True


def _merged(spark: SparkSession, table: str, parts: Sequence[Part], merge: Callable[[DataFrame], DataFrame] | None) -> list[Part]:
    parts = list(parts)
    while len(full := [p for p in parts if p.level == parts[-1].level]) >= MERGE_WIDTH:
        rows = spark.read.parquet(*part_paths(table, Commit(parts=tuple(full))))
        rows = merge(rows) if merge else rows
        if "batch_id" not in rows.columns:
            rows = rows.withColumn("batch_id", F.lit(None).cast("long"))
        part, path = new_part(table, full[0].level + 1)
        rows.write.parquet(path)
        parts = [p for p in parts if p not in full] + [part]
    return parts


def run_batches(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    per_batch: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "append",
    trigger: Trigger | None = None,
    wait: bool = True,
    merge: Callable[[DataFrame], DataFrame] | None = None,
):
    """Store ``per_batch(micro_batch)`` of every micro-batch in ``table`` (see :func:`store_batch`)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = per_batch(batch) if per_batch else batch
        store_batch(rows, table, batch_id, running_query(batch.sparkSession), merge, replace=output_mode == "complete")

    return run_each(stream, write, checkpoint, output_mode, trigger, wait)


def run_each(
    stream: DataFrame,
    work: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: Trigger | None = None,
    wait: bool = True,
):
    """Call ``work(micro_batch, batch_id)`` for every micro-batch; after a stop the last one may come again."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(work)
    query = _trigger(writer, trigger).start()
    if wait:
        query.awaitTermination()
    return query


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch read of a sink folder; an empty frame of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def with_batch_id(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", LongType(), True)])


def batch_schema(stream: DataFrame, per_batch: Callable[[DataFrame], DataFrame] | None = None) -> StructType:
    """Schema of a ``run_batches`` table: the per-batch rows plus ``batch_id``."""
    return with_batch_id((per_batch(stream) if per_batch else stream).schema)


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of a ``run_batches`` table, ``batch_id`` included."""
    return read_table_parts(spark, table, schema)
