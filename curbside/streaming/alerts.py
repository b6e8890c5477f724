"""Alerts when a violation code is suddenly ticketed far more often than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.operators.windows import parsed
from curbside.streaming.metrics import Send, changed_messages, newest_messages, publish_waiting, read_captured_topic
from curbside.streaming.runner import read_batches, run_each, running_query, store_batch, with_batch_id

MINUTE = 60_000_000
#: Minutes that a minute is compared with.
BEFORE = 10
TOPIC = "surges"
ALERT = "tickets LONG, usual DOUBLE"


def minute_counts(lines: DataFrame) -> DataFrame:
    """Valid lines per minute and violation code, and one row without a code for every minute that has any line."""
    end = F.timestamp_micros((F.floor(F.unix_micros("ts") / MINUTE) + 1) * MINUTE)
    one = lambda code, n: F.struct(code.alias("violation_code"), F.lit(n).cast("long").alias("tickets"))
    nothing = one(F.lit(None).cast("string"), 0)
    rows = F.when(F.col("is_valid"), F.array(nothing, one(F.col("violation_code"), 1))).otherwise(F.array(nothing))
    counted = parsed(lines).where("ts IS NOT NULL").select(end.alias("window_end"), F.inline(rows))
    return counted.groupBy("window_end", "violation_code").agg(F.sum("tickets").alias("tickets"))


def merge_minutes(counts: DataFrame) -> DataFrame:
    """Add up the counts of several batches, in order of time."""
    merged = counts.groupBy("window_end", "violation_code").agg(F.sum("tickets").alias("tickets"))
    return merged.repartitionByRange("window_end").sortWithinPartitions("window_end")


def surges(counts: DataFrame, start: int, factor: float = 2.0, min_tickets: int = 5) -> DataFrame:
    """Minutes with at least ``min_tickets`` of a code and over ``factor`` times its mean of the ten minutes before.

    Minutes without tickets count as 0 in the mean.  ``start`` is the end of the
    first minute of all, in microseconds; the first ten minutes give no alerts.
    Returns ``window_end, violation_code, tickets, usual``.
    """
    at = F.unix_micros("window_end")
    before = Window.partitionBy("violation_code").orderBy(at).rangeBetween(-BEFORE * MINUTE, -MINUTE)
    usual = F.coalesce(F.sum("tickets").over(before), F.lit(0)) / BEFORE
    rows = counts.where("violation_code IS NOT NULL").withColumn("usual", usual)
    enough = (F.col("tickets") >= min_tickets) & (F.col("tickets") > factor * F.col("usual"))
    return rows.where(enough & (at >= start + BEFORE * MINUTE)).select("window_end", "violation_code", "tickets", "usual")


def run_surge_alerts(
    lines: DataFrame,
    folder: str,
    checkpoint: str,
    send: Send,
    factor: float = 2.0,
    min_tickets: int = 5,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Pass alerts to ``send`` as they arise, every line counting however late.

    An alert that a late line changes is sent again, and one that no longer
    holds with a NULL value (see ``streaming.metrics.run_live_metrics``, which keeps
    its tables and restarts in the same way).
    """

    def work(batch: DataFrame, batch_id: int) -> None:
        spark, owner = batch.sparkSession, running_query(batch.sparkSession)
        counts = minute_counts(batch)
        store_batch(counts, f"{folder}/minutes", batch_id, owner, merge_minutes)
        end = F.unix_micros("window_end")
        first, last = counts.agg(F.min(end), F.max(end)).first()
        if first is not None:
            known = read_batches(spark, f"{folder}/minutes", with_batch_id(counts.schema))
            start, newest = known.agg(F.min(end), F.max(end)).first()
            # A line can change the ten minutes after it, and the first line of all changes where alerts begin.
            last = newest if first == start else last + BEFORE * MINUTE
            near = known.where(end.between(first - BEFORE * MINUTE, last))
            alerts = surges(merge_minutes(near), start, factor, min_tickets).where(end >= first)
            value = F.to_json(F.struct("tickets", "usual"))
            now = alerts.select("window_end", F.lit(TOPIC).alias("topic"), F.col("violation_code").alias("key"), value.alias("value"))
            store_batch(changed_messages(now, f"{folder}/outbox", first, last), f"{folder}/outbox", batch_id, owner, newest_messages)
        publish_waiting(spark, f"{folder}/outbox", f"{folder}/sent", owner, send)

    return run_each(lines, work, checkpoint, trigger=trigger, wait=wait)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts that hold, from a captured topic: ``window_end, violation_code, tickets, usual``."""
    alerts = read_captured_topic(spark, table)
    return alerts.select("window_end", F.col("key").alias("violation_code"), F.inline(F.array(F.from_json("value", ALERT))))
