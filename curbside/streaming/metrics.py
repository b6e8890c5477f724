"""Live sliding-window metrics over a topic of citation lines.

``run_live_metrics`` is the job: every message counts however late.  Each
micro-batch adds its partial aggregates to a table of windows.  Messages whose
value changed by that go to an outbox with the batch as their revision, and what
the outbox holds beyond the last revision sent is published.  The last message
of a window is thus its final value, and a stop at any point loses nothing.
``start_live_metrics`` runs the same job from Kafka to Kafka.
``run_early_updates`` re-emits windows while they are open, for dashboards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from curbside.operators.windows import (
    keyed_metric_messages,
    live_metric_messages,
    merge_metric_partials,
    metric_messages,
    metric_partials,
)
from curbside.sources.commits import commit
from curbside.sources.topics import read_topics, send_to_topics
from curbside.streaming.deliveries import first_deliveries
from curbside.streaming.runner import own_state, read_batches, run_batches, run_each, running_query, store_batch, with_batch_id

#: Publishes revised messages of a batch: ``window_end, topic, key, value, batch_id``.
Send = Callable[[DataFrame, int], None]
MESSAGE = ["window_end", "topic", "key"]
MESSAGES = with_batch_id(
    StructType([StructField("window_end", TimestampType()), *[StructField(c, StringType()) for c in ("topic", "key", "value")]])
)


def run_live_metrics(
    lines: DataFrame,
    folder: str,
    checkpoint: str,
    send: Send,
    topics: dict[str, str] | None = None,
    threshold: int = 50,
    dedup: bool = False,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Keep the metric messages of ``lines`` up to date and pass every change to ``send``.

    A message is sent when it is new and again whenever a later line changes
    it; one that no longer holds (a sum that fell to ``threshold``) is sent with
    a NULL value.  A smaller ``topics`` map computes and sends those metrics
    only.  With ``dedup`` repeated deliveries of a line count once.  ``folder`` holds the job's
    tables and, like ``checkpoint``, belongs to this one query.  After a
    stop ``send`` may get the last revisions again, with the same ``batch_id``.
    """

    def work(batch: DataFrame, batch_id: int) -> None:
        spark, owner = batch.sparkSession, running_query(batch.sparkSession)
        if dedup:
            batch = first_deliveries(batch, f"{folder}/deliveries", batch_id, owner)
        partials = metric_partials(batch, topics)
        first, last = _store_partials(partials, f"{folder}/windows", batch_id, owner, _merge_windows)
        if first is not None:
            revised = _revisions(spark, folder, partials.schema, first, last, threshold, topics)
            store_batch(revised, f"{folder}/outbox", batch_id, owner, newest_messages)
        publish_waiting(spark, f"{folder}/outbox", f"{folder}/sent", owner, send)

    return run_each(lines, work, checkpoint, trigger=trigger, wait=wait)


def _store_partials(
    partials: DataFrame, table: str, batch_id: int, owner: str, merge: Callable[[DataFrame], DataFrame]
) -> tuple[int | None, int | None]:
    """Add a batch's partial rows to ``table``; returns the first and last end of their windows in microseconds."""
    ends = F.unix_micros("window_end")
    span, bounds = Observation(), [F.min(ends).alias("first"), F.max(ends).alias("last")]
    stored = store_batch(partials.observe(span, *bounds), table, batch_id, owner, merge)
    first, last = span.get.values() if stored else partials.agg(*bounds).first()
    return first, last


def _merge_windows(partials: DataFrame) -> DataFrame:
    """Merged partials in order of time, so that a batch reads only its own windows."""
    return merge_metric_partials(partials).repartitionByRange("window_end").sortWithinPartitions("window_end")


def _revisions(
    spark: SparkSession, folder: str, partials: StructType, first: int, last: int, threshold: int, topics: dict[str, str] | None
) -> DataFrame:
    """Messages of the windows from ``first`` to ``last`` whose value differs from the one in the outbox."""
    windows = read_batches(spark, f"{folder}/windows", with_batch_id(partials)).where(in_span(first, last))
    return changed_messages(keyed_metric_messages(merge_metric_partials(windows), threshold, topics), f"{folder}/outbox", first, last)


def in_span(first: int, last: int) -> Column:
    """Whether a window's end lies between two times in microseconds."""
    return F.col("window_end").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))


def changed_messages(now: DataFrame, outbox: str, first: int, last: int) -> DataFrame:
    """Of all messages that hold in a span of time, those that the outbox has not or has with another value.

    A message of the outbox that no longer holds comes with a NULL value.
    """
    known = read_batches(now.sparkSession, outbox, MESSAGES).where(in_span(first, last))
    # One pass over both: rows of the outbox have a batch, present values have none.
    both = now.withColumn("batch_id", F.lit(None).cast("long")).unionByName(known)
    present = F.max(F.when(F.col("batch_id").isNull(), F.col("value")))
    compared = both.groupBy(*MESSAGE).agg(present.alias("value"), F.max(_revision())["value"].alias("known"))
    return compared.where(~F.col("value").eqNullSafe(F.col("known"))).drop("known")


def _revision() -> Column:
    return F.when(F.col("batch_id").isNotNull(), F.struct("batch_id", "value"))


def newest_messages(messages: DataFrame) -> DataFrame:
    """The last revision of every message; its value is NULL where the message was withdrawn."""
    newest = F.max(_revision()).alias("newest")
    return messages.groupBy(*MESSAGE).agg(newest).select(*MESSAGE, "newest.value", "newest.batch_id")


def publish_waiting(spark: SparkSession, outbox: str, sent: str, owner: str, send: Send) -> None:
    """Send what the outbox holds beyond the last batch sent, then remember that batch."""
    state, newest = own_state(spark, sent, owner), own_state(spark, outbox, owner).batch
    if newest > state.batch:
        waiting = read_batches(spark, outbox, MESSAGES).where(F.col("batch_id") > state.batch)
        send(newest_messages(waiting), newest)
        commit(spark, sent, state, (), owner, newest)


def to_captured_topic(table: str) -> Send:
    """Publish into a table that plays the topics, each revision once."""
    return lambda messages, batch_id: store_batch(messages.drop("batch_id"), table, batch_id, running_query(messages.sparkSession)) and None


def read_captured_topic(spark: SparkSession, table: str) -> DataFrame:
    """The last message of every window, topic and key of a captured topic, without those that were withdrawn."""
    return newest_messages(read_batches(spark, table, MESSAGES)).where("value IS NOT NULL").drop("batch_id")


def to_kafka(servers: str) -> Send:
    """Publish to the metric topics; headers carry the window's end and the revision, the larger one being newer."""

    def header(name: str, value: str):
        return F.struct(F.lit(name).alias("key"), F.col(value).cast("string").cast("binary").alias("value"))

    def send(messages: DataFrame, _: int) -> None:
        headers = F.array(header("window_end", "window_end"), header("revision", "batch_id"))
        send_to_topics(messages.select("topic", "value", headers.alias("headers")), servers)

    return send


def start_live_metrics(
    spark: SparkSession,
    servers: str,
    source_topics: str,
    folder: str,
    topics: dict[str, str] | None = None,
    threshold: int = 50,
    trigger: str = "2 seconds",
    max_offsets_per_trigger: int | None = None,
):
    """Subscribe to citation lines and publish metric messages with all-replica acks.

    ``folder`` keeps the job's checkpoint and tables and must be reachable by
    all executors.  A smaller ``topics`` map gives the one-metric feeds, e.g.
    ``{"fine_sum": "averageFine"}`` or ``{"count": "test"}``.
    """
    lines = read_topics(spark, servers, source_topics, max_offsets_per_trigger=max_offsets_per_trigger)
    return run_live_metrics(
        lines, f"{folder}/tables", f"{folder}/checkpoint", to_kafka(servers), topics, threshold, trigger={"processingTime": trigger}, wait=False
    )


def run_early_updates(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    threshold: int = 50,
    watermark: str | None = None,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Every trigger re-emits the metrics that got new lines, with their values so far.

    Each emitted revision is stored with its ``batch_id``; a dashboard shows the
    newest revision of each window.  The values so far are in a table beside
    ``table``, of which a batch reads only its own span of time.  With
    ``watermark`` they are in a state store, which closed windows leave.
    """
    if watermark:
        revisions = live_metric_messages(lines, threshold, watermark=watermark)
        return run_batches(revisions, table, checkpoint, None, output_mode="update", trigger=trigger, wait=wait)

    def work(batch: DataFrame, batch_id: int) -> None:
        spark, owner, windows = batch.sparkSession, running_query(batch.sparkSession), f"{table}-windows"
        partials = metric_partials(batch)
        first, last = _store_partials(partials, windows, batch_id, owner, _merge_touched)
        if first is not None:
            so_far = read_batches(spark, windows, with_batch_id(partials.schema)).where(in_span(first, last))
            touched = merge_metric_partials(so_far, F.max("batch_id").alias("batch_id")).where(F.col("batch_id") == batch_id)
            store_batch(metric_messages(touched, threshold), table, batch_id, owner)

    return run_each(lines, work, checkpoint, trigger=trigger, wait=wait)


def _merge_touched(partials: DataFrame) -> DataFrame:
    """Merged partials in order of time, each with the last batch that had lines for it."""
    merged = merge_metric_partials(partials, F.max("batch_id").alias("batch_id"))
    return merged.repartitionByRange("window_end").sortWithinPartitions("window_end")


def newest_revisions(revisions: DataFrame) -> DataFrame:
    """What a dashboard shows: the newest revision of each window, topic and metric key.

    The key is the text before the comma of a '(key,n)' value; bare counts have
    none.  A fine sum that falls back to the threshold or below after being
    sent keeps its last sent value, as the published topic would.
    """
    key = F.when(F.col("value").startswith("("), F.regexp_extract("value", r"^\((.*),[^,]*\)$", 1))
    return (
        revisions.withColumn("_key", key)
        .groupBy("window_end", "topic", "_key")
        .agg(F.max_by("value", "batch_id").alias("value"))
        .select("window_end", "topic", "value")
    )
