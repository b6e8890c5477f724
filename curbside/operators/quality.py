"""Data-quality checks of the citation table: repeats, re-issues, NULL and blank values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_citation_rows(df: DataFrame) -> DataFrame:
    """One copy of every distinct row (all columns, NULL equal to NULL).

    Planned as a hash aggregate on all columns with a map-side step, so a
    group of thousands of identical copies shrinks before the shuffle.
    """
    return df.dropDuplicates()


def duplicate_ticket_audit(df: DataFrame, ticket: str = "ticket_number") -> DataFrame:
    """Tickets on two or more rows, with their row count and number of distinct rows.

    Copies of a full row are counted first, then the rows of each ticket.  Both
    counts combine before their shuffle, and full rows are dealt by all columns,
    so a ticket with very many rows never gathers in one task.
    """
    per_row = df.filter(F.col(ticket).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_ticket = per_row.groupBy(ticket).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_ticket.filter(F.col("rows") >= 2)


def distinct_ticket_count(df: DataFrame, ticket: str = "ticket_number") -> DataFrame:
    """One row: all rows, rows with a ticket, distinct ticket texts (exact)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(ticket).alias("tickets"),
        F.count_distinct(ticket).alias("distinct_tickets"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL values, blank values ('' or ASCII spaces only), distinct non-NULL values.

    The table is unpivoted to ``(column_name, value)`` and counted per value with
    a map-side step, then summarised per column: one scan, two shuffles of
    already-combined rows, and no per-column pass.
    """
    cells = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in df.columns
                ]
            )
        )
    )
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    blank = F.col("value").rlike(r"^ *\z")
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_values"),
        F.coalesce(F.sum(F.when(blank, F.col("_n"))), F.lit(0)).cast("long").alias("blank_values"),
        F.count("value").alias("distinct_values"),
    )


def fine_mismatch_audit(df: DataFrame) -> DataFrame:
    """Rows whose numeric fine differs from the usual fine of their violation code.

    The usual fine of a code is its most frequent numeric fine (ties: the
    smaller amount).  Counting (code, fine) pairs first keeps every window
    partition to the distinct fines of one code.  The per-code table is joined
    back with a plain join: adaptive execution measures it at run time and
    broadcasts it only when it is small, without a second scan to count it.
    """
    from pyspark.sql import Window

    from curbside.functions.fines import numeric_fine

    priced = df.withColumn("fine", numeric_fine("fine_amount")).filter(
        F.col("violation_code").isNotNull() & F.col("fine").isNotNull()
    )
    pairs = priced.groupBy("violation_code", "fine").agg(F.count(F.lit(1)).alias("_n"))
    first = Window.partitionBy("violation_code").orderBy(F.desc("_n"), F.asc("fine"))
    usual = (
        pairs.withColumn("_r", F.row_number().over(first))
        .filter(F.col("_r") == 1)
        .select("violation_code", F.col("fine").alias("usual_fine"))
    )
    return (
        priced.join(usual, "violation_code")
        .filter(F.col("fine") != F.col("usual_fine"))
        .select("ticket_number", "violation_code", "fine_amount", "fine", "usual_fine")
    )


def plate_expiry_audit(df: DataFrame, column: str = "plate_expiry_date") -> DataFrame:
    """Per plate state: rows, missing expiry texts, and expiry texts that are not a YYYYMM month.

    A valid text is six ASCII digits whose last two are a month from 01 to 12.
    """
    text = F.col(column)
    valid = text.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z")
    return df.groupBy("rp_state_plate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(text.isNull()).alias("missing"),
        F.count_if(text.isNotNull() & ~valid).alias("invalid"),
    )
