"""Jobs that build and refresh tables of citations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.functions.lines import record_text
from curbside.operators.cleaning import CLEAN_SCHEMA, citations_without_fine, clean_citations
from curbside.schema import CITATION_COLUMNS
from curbside.sources.commits import read_table_parts, replace_table
from curbside.sources.tables import read_table, stream_table
from curbside.streaming import citations as jobs
from curbside.workspace import run_dir

#: The topic that the live metrics read.
CITATION_TOPIC = "testingNew"


def write_clean_table(citations: DataFrame, folder: str) -> None:
    """Write ``folder/clean`` and, with their raw text, the citations without a usable fine to ``folder/quarantine``.

    The clean table lies in order of issue date, so a reader that asks for a
    year skips the files and row groups of other years.  A rerun replaces both tables.
    """
    clean = clean_citations(citations)
    replace_table(clean.repartitionByRange("issue_date", "ticket_number").sortWithinPartitions("issue_date"), f"{folder}/clean")
    replace_table(citations_without_fine(citations), f"{folder}/quarantine")


def clean_citation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean citation table and return it."""
    work = run_dir(spark, "clean-citations")
    write_clean_table(read_table(spark, data_dir, "citations"), work)
    return read_table_parts(spark, f"{work}/clean", CLEAN_SCHEMA)


def citation_file_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every citation as a headerless line to a table that plays the citation topic, and return the lines.

    ``sources.topics.send_to_topics`` sends the same lines to Kafka.
    """
    work = run_dir(spark, "citation-feed")
    lines = citation_messages(read_table(spark, data_dir, "citations"))
    replace_table(lines, f"{work}/{CITATION_TOPIC}")
    return read_table_parts(spark, f"{work}/{CITATION_TOPIC}", lines.schema)


def citation_messages(citations: DataFrame) -> DataFrame:
    """One message ``value`` per citation: its nineteen fields as a comma-separated record, NULL as nothing."""
    return citations.select(record_text(CITATION_COLUMNS).alias("value"))


def citation_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the citation file into a table, add the citations of the topic, and return the table."""
    work = run_dir(spark, "citation-refresh")
    jobs.load_citations(read_table(spark, data_dir, "citations"), f"{work}/citations")
    jobs.run_table_refresh(stream_table(spark, data_dir, "citation_lines"), work, f"{work}/checkpoint")
    return jobs.read_citation_table(spark, f"{work}/citations")


def incremental_citation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the citation files that are new into the report figures, and return the figures of all files."""
    work = run_dir(spark, "report-figures")
    files = stream_table(spark, data_dir, "citations", max_files_per_trigger=1000)
    jobs.run_report_figures(files, f"{work}/figures", f"{work}/checkpoint")
    return jobs.read_report_figures(spark, f"{work}/figures")
