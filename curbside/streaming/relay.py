"""Record relay: CSV records -> JSON messages on a topic -> typed rows.

Production jobs use Kafka (``start_files_to_topic``, ``start_topic_to_console``).
``run_relay`` runs the same two queries at once over a folder that plays the
topic, each with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.records import decode_records, encode_records, parse_record_lines
from curbside.schema import RECORD_FIELDS
from curbside.sources.files import read_csv_stream, write_stream
from curbside.sources.topics import read_topics, write_topics
from curbside.streaming.runner import run_to_folder


def start_files_to_topic(spark: SparkSession, folder: str, servers: str, topic: str, checkpoint: str):
    """Watch ``folder`` for headerless record CSV files and publish each record as keyed JSON."""
    records = read_csv_stream(spark, folder)
    messages = encode_records(records.select(*RECORD_FIELDS))
    return write_topics(messages, servers, checkpoint, topic=topic)


def start_topic_to_console(spark: SparkSession, servers: str, topic: str, checkpoint: str):
    """Decode the relay topic into typed rows with their message time and print them untruncated."""
    rows = decode_records(read_topics(spark, servers, topic))
    return write_stream(rows, "console", checkpoint)


def record_messages(lines: DataFrame) -> DataFrame:
    """Record lines (``line`` column) -> ``key, value`` JSON messages, one per non-empty line."""
    return encode_records(parse_record_lines(lines, keep=()))


def run_relay(lines: DataFrame, topic_dir: str, rows_dir: str, checkpoints: str, wait: bool = True):
    """Two concurrent queries: lines -> JSON messages in ``topic_dir`` -> typed rows in ``rows_dir``.

    Returns both queries; with ``wait`` the first runs to the end of its input
    and the second drains everything the first published, then stops.
    """
    spark = lines.sparkSession
    messages = record_messages(lines).withColumn("ts", F.current_timestamp())
    publish = run_to_folder(messages, topic_dir, f"{checkpoints}/publish", wait=False)
    topic = spark.readStream.schema("key STRING, value STRING, ts TIMESTAMP").parquet(topic_dir)
    decode = run_to_folder(
        decode_records(topic), rows_dir, f"{checkpoints}/decode", trigger={"processingTime": "1 second"}, wait=False
    )
    if wait:
        publish.awaitTermination()
        decode.processAllAvailable()
        decode.stop()
    return publish, decode
