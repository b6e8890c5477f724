"""Jobs over the captured topic of citation lines (``citation_lines``)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import completeness
from curbside.operators import lines as ops
from curbside.operators import windows
from curbside.sources.tables import read_table, stream_table
from curbside.sources.topics import message_text
from curbside.streaming import alerts, archive, metrics, state
from curbside.streaming import windows as stream_windows
from curbside.streaming.runner import batch_schema, read_batches, read_folder, run_to_folder
from curbside.workspace import run_dir

TABLE = "citation_lines"


def citation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured topic of citation lines in ``data_dir``."""
    return read_table(spark, data_dir, TABLE)


def parse_citation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message typed by position, with a validity flag."""
    return ops.parse_citation_lines(citation_lines(spark, data_dir))


def invalid_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid parsed lines and invalid lines with a reason; return the quarantine.

    One scan and one write: the triaged lines are stored partitioned by
    outcome, so ``outcome=clean`` is the clean table and
    ``outcome=quarantine`` the quarantine table.
    """
    work = run_dir(spark, "invalid_line_quarantine")
    triaged = ops.triaged_lines(citation_lines(spark, data_dir))
    triaged.write.partitionBy("outcome").parquet(f"{work}/lines")
    stored = spark.read.schema(triaged.schema).parquet(f"{work}/lines")
    return stored.filter(F.col("outcome") == "quarantine").select(
        "kafka_partition", "kafka_offset", "ts", "value", "reason"
    )


def clean_lines_table(spark: SparkSession, lines_table: str) -> DataFrame:
    """The clean side of a triaged lines table written by :func:`invalid_line_quarantine`."""
    stored = spark.read.parquet(lines_table)
    return stored.filter(F.col("outcome") == "clean").select(
        "kafka_partition", "kafka_offset", "ts", "ticket_number", "plate_state", "violation_code", "fine"
    )


def redelivered_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message (equal time, key and value) with its number of copies."""
    return ops.dedup_redeliveries(citation_lines(spark, data_dir))


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than 2 s older than the newest earlier one of their partition."""
    return ops.late_lines(citation_lines(spark, data_dir), 2.0)


def _window_metric(
    spark: SparkSession,
    data_dir: str,
    per_batch: Callable[[DataFrame], DataFrame],
    merges: dict[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """A window metric of the topic, read as a stream whose batches merge into one result."""
    work = run_dir(spark, "window-metric")
    stream = stream_table(spark, data_dir, TABLE)
    stream_windows.run_window_metric(stream, f"{work}/partials", f"{work}/checkpoint", per_batch, merges, keys)
    return stream_windows.read_window_metric(spark, f"{work}/partials", per_batch(stream).schema, merges, keys)


def window_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per 10 s window sliding by 2 s."""
    return _window_metric(spark, data_dir, windows.window_line_count, {"tickets": "sum"})


def window_fines_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and code, sums of valid fines over 50."""
    every_sum = partial(windows.window_fines_over_threshold, threshold=None)
    sums = _window_metric(spark, data_dir, every_sum, {"total_fine": "sum"}, ["violation_code"])
    return sums.where("total_fine > 50")


def window_count_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and code, valid lines."""
    return _window_metric(spark, data_dir, windows.window_count_by_code, {"tickets": "sum"}, ["violation_code"])


def window_max_fine_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and plate state, the largest valid fine."""
    return _window_metric(spark, data_dir, windows.window_max_fine_by_state, {"max_fine": "max"}, ["plate_state"])


def window_count_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and ticket, messages."""
    counts = lambda lines: windows.window_count_by_ticket(lines, tasks=windows.tasks_for(lines))
    return _window_metric(spark, data_dir, counts, {"occurrences": "sum"}, ["ticket_number"])


def window_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, occurrences of each comma-separated token."""
    counts = lambda lines: windows.window_token_counts(lines, tasks=windows.tasks_for(lines))
    return _window_metric(spark, data_dir, counts, {"occurrences": "sum"}, ["token"])


def window_stats_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and code: count, sum, min and max of valid fines."""
    merges = {"tickets": "sum", "total_fine": "sum", "min_fine": "min", "max_fine": "max"}
    return _window_metric(spark, data_dir, windows.window_stats_by_code, merges, ["violation_code"])


def approx_window_distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, an estimate of distinct tickets."""
    return windows.distinct_tickets(_window_metric(spark, data_dir, windows.window_ticket_sketches, {"sketch": "hll"}))


def window_fine_quantiles_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and code, valid lines with their approximate median and 90th-percentile fine."""
    merges = {"fines": "sum", "sketch": "kll"}
    return windows.fine_quantiles(_window_metric(spark, data_dir, windows.window_fine_sketches, merges, ["violation_code"]))


# --- whole streaming jobs over the topic ---------------------------------------------

def _metric_feed(spark: SparkSession, data_dir: str, job: str, dedup: bool = False, topics=None) -> DataFrame:
    """Run the live metrics job into captured topics and return the last message of every window."""
    work = run_dir(spark, job)
    send = metrics.to_captured_topic(f"{work}/topics")
    metrics.run_live_metrics(stream_table(spark, data_dir, TABLE), f"{work}/tables", f"{work}/checkpoint", send, topics, 50, dedup)
    return metrics.read_captured_topic(spark, f"{work}/topics").select("window_end", "topic", "value")


def live_citation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four metric topics real1..real4 as ``window_end, topic, value``."""
    return _metric_feed(spark, data_dir, "live_citation_metrics")


def live_metrics_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four live metrics after dropping repeated deliveries, from a stream."""
    return _metric_feed(spark, data_dir, "live_metrics_deduplicated", dedup=True)


def live_fine_sum_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """'(code,sum)' messages for topic averageFine."""
    feed = _metric_feed(spark, data_dir, "live_fine_sum_feed", topics={"fine_sum": "averageFine"})
    return feed.select("window_end", "value")


def live_line_count_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare message counts for topic test."""
    feed = _metric_feed(spark, data_dir, "live_line_count_feed", topics={"count": "test"})
    return feed.select("window_end", "value")


def live_metrics_early_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision emitted by the update-mode metrics job, with its ``batch_id``."""
    work = run_dir(spark, "live_metrics_early_updates")
    stream = stream_table(spark, data_dir, TABLE, max_files_per_trigger=1)
    revisions = windows.live_metric_messages(stream)
    schema = batch_schema(revisions)
    metrics.run_early_updates(stream, f"{work}/revisions", f"{work}/checkpoint")
    return read_batches(spark, f"{work}/revisions", schema).select("batch_id", "window_end", "topic", "value")


def read_citation_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic as ``ts, value`` into a folder and return it."""
    work = run_dir(spark, "read_citation_topic")
    stream = message_text(stream_table(spark, data_dir, TABLE))
    run_to_folder(stream, f"{work}/messages", f"{work}/checkpoint")
    return read_folder(spark, f"{work}/messages", stream.schema)


def citation_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid lines once each, partitioned by UTC date; return the archive."""
    work = run_dir(spark, "citation_line_archive")
    stream = stream_table(spark, data_dir, TABLE)
    schema = ops.archive_rows(stream).schema
    archive.run_archive(stream, f"{work}/archive", f"{work}/checkpoint")
    return read_folder(spark, f"{work}/archive", schema).select(*schema.fieldNames())


def running_tickets_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-mode running counts per code; the newest full table is returned."""
    work = run_dir(spark, "running_tickets_by_code")
    stream = stream_table(spark, data_dir, TABLE)
    schema = batch_schema(state.running_code_counts(stream))
    state.run_running_counts(stream, f"{work}/counts", f"{work}/checkpoint")
    return state.read_running_counts(spark, f"{work}/counts", schema)


def plate_state_share_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, valid lines and the share with a plate state other than CA."""
    return windows.plate_state_share(citation_lines(spark, data_dir), "CA")


def topic_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offsets that are missing and rows that were captured again."""
    return completeness.topic_completeness(completeness.offset_bitmaps(citation_lines(spark, data_dir)))


def live_metric_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per violation code: citations that the live metrics leave out, and their fines."""
    return ops.uncounted_lines(citation_lines(spark, data_dir))


def live_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the surge alerts over the topic into a captured one and return the alerts that hold."""
    work = run_dir(spark, "surge-alerts")
    send = metrics.to_captured_topic(f"{work}/topic")
    alerts.run_surge_alerts(stream_table(spark, data_dir, TABLE), f"{work}/tables", f"{work}/checkpoint", send)
    return alerts.read_alerts(spark, f"{work}/topic")
