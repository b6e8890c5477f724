"""Archive valid citation lines once each in a folder table partitioned by UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.lines import MESSAGE_ID, archive_rows
from curbside.sources.commits import path_exists


def event_date(ts: str = "ts"):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def _existing_ids(batch: DataFrame, table: str, dates: list) -> DataFrame | None:
    """Message ids already archived under the given dates; only those date folders are read."""
    spark = batch.sparkSession
    folders = [f"{table}/event_date={d.isoformat()}" for d in dates]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return None
    return spark.read.option("basePath", table).parquet(*folders).select(*MESSAGE_ID)


def append_new(batch: DataFrame, batch_id: int, table: str) -> None:
    """Append the batch's valid lines not yet in ``table``.

    Copies inside the batch are dropped; rows already archived (a replayed
    batch, or a copy in an earlier batch) are removed by an anti-join against
    the ids of the same date partitions only.
    """
    rows = archive_rows(batch).dropDuplicates(MESSAGE_ID).withColumn("event_date", event_date())
    dates = [r[0] for r in rows.select("event_date").distinct().collect()]
    if not dates:
        return
    seen = _existing_ids(batch, table, dates)
    if seen is not None:
        rows = rows.join(seen, MESSAGE_ID, "left_anti")
    rows.write.mode("append").partitionBy("event_date").parquet(table)


def run_archive(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, wait: bool = True):
    """Start (and by default finish) the archive stream of valid lines into ``table``."""
    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda b, i: append_new(b, i, table))
        .trigger(**(trigger or {"availableNow": True}))
    )
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query
