"""Jobs that keep citation tables up to date as files and messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.lines import record_fields
from curbside.operators.figures import merge_figures, report_figures
from curbside.schema import CITATION_COLUMNS, CITATION_CSV_HEADER, CITATION_SCHEMA
from curbside.sources.commits import commit, new_part, newest_commit, read_table_parts
from curbside.streaming.deliveries import first_deliveries
from curbside.streaming.runner import read_batches, run_batches, run_each, running_query, store_batch, with_batch_id

#: The level of loaded citations, which no number of small batches reaches: they are never written again.
LOADED = 60


def load_citations(citations: DataFrame, table: str) -> None:
    """Fill the new citation table ``table``, to which a refresh can then add."""
    spark = citations.sparkSession
    before = newest_commit(spark, table)
    if before.parts:
        raise ValueError(f"{table} already holds citations")
    part, path = new_part(table, LOADED)
    citations.select(*CITATION_COLUMNS).write.parquet(path)
    commit(spark, table, before, [part])


def message_citations(messages: DataFrame) -> DataFrame:
    """Messages with their citation in ``citation``, or NULL when the value is no record of nineteen fields.

    A header line is no citation either.  Empty fields are NULL, and text keeps its spaces.
    """
    fields = F.col("fields")
    fits = (F.size(fields) == len(CITATION_COLUMNS)) & (F.get(fields, F.lit(0)) != CITATION_CSV_HEADER[0])
    citation = F.struct(*[F.nullif(F.get(fields, F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(CITATION_COLUMNS)])
    return messages.withColumn("fields", record_fields("value")).withColumn("citation", F.when(fits, citation)).drop("fields")


def run_table_refresh(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None, wait: bool = True):
    """Add the citations of a topic to the table ``folder/citations``, each message once however late it comes again.

    Messages that hold no citation go to ``folder/quarantine`` unchanged.  A
    stop at any point neither loses a message nor adds it twice.
    """

    def work(batch: DataFrame, batch_id: int) -> None:
        owner = running_query(batch.sparkSession)
        new = message_citations(first_deliveries(batch, f"{folder}/deliveries", batch_id, owner))
        store_batch(new.where("citation IS NOT NULL").select("citation.*"), f"{folder}/citations", batch_id, owner)
        store_batch(new.where("citation IS NULL").drop("citation"), f"{folder}/quarantine", batch_id, owner)

    return run_each(messages, work, checkpoint, trigger=trigger, wait=wait)


def read_citation_table(spark: SparkSession, table: str) -> DataFrame:
    """The present rows of a citation table."""
    return read_table_parts(spark, table, CITATION_SCHEMA)


def run_report_figures(citations: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, wait: bool = True):
    """Keep the figures behind all reports in ``table`` as citation files arrive.

    ``citations`` streams a folder of files.  Its checkpoint remembers their
    names, so a run reads new files only, and one delivered again changes nothing.
    """
    return run_batches(citations, table, checkpoint, report_figures, trigger=trigger, wait=wait, merge=merge_figures)


def read_report_figures(spark: SparkSession, table: str) -> DataFrame:
    """The figures of all files so far."""
    schema = report_figures(spark.createDataFrame([], CITATION_SCHEMA)).schema
    return merge_figures(read_batches(spark, table, with_batch_id(schema)))
