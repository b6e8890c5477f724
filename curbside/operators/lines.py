"""Citation messages from a topic: typing, quarantine, redelivery and lateness audits.

Input frames carry ``kafka_partition, kafka_offset, ts, key, value`` as a
captured or live topic does; every operator here also runs on a stream unless
its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.fines import numeric_fine
from curbside.functions.lines import invalid_reason, parsed_columns, record_fields
from curbside.schema import CITATION_COLUMNS, CITATION_CSV_HEADER, LINE_POSITIONS

MESSAGE_ID = ["kafka_partition", "kafka_offset"]


def parse_citation_lines(lines: DataFrame, positions: dict[str, int] | None = None, on_error: str = "flag") -> DataFrame:
    """Type each line by position.

    ``on_error``: ``"flag"`` keeps every row with ``is_valid``; ``"drop"`` keeps
    valid rows only; ``"fail"`` raises on the first invalid line.
    """
    cols = parsed_columns("value", positions)
    keep = [c for c in ("kafka_partition", "kafka_offset", "ts") if c in lines.columns]
    parsed = lines.select(*keep, *cols)
    if on_error == "drop":
        return parsed.filter("is_valid")
    if on_error == "fail":
        guard = F.when(~F.col("is_valid"), F.raise_error(F.lit("invalid citation line"))).otherwise(F.col("fine"))
        return parsed.withColumn("fine", guard)
    if on_error != "flag":
        raise ValueError(f"on_error must be flag, drop or fail, not {on_error!r}")
    return parsed.select(*keep, "ticket_number", "plate_state", "violation_code", "fine", "is_valid")


def valid_lines(lines: DataFrame) -> DataFrame:
    """The clean output: parsed valid lines only."""
    return parse_citation_lines(lines, on_error="drop").drop("is_valid", "violation_description")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Invalid messages unchanged with ``reason`` 'too_short' or 'bad_fine'."""
    keep = [c for c in ("kafka_partition", "kafka_offset", "ts", "value") if c in lines.columns]
    return lines.select(*keep, invalid_reason("value").alias("reason")).filter(F.col("reason").isNotNull())


def split_valid_invalid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine); together they hold every input row exactly once."""
    return valid_lines(lines), quarantine_lines(lines)


def triaged_lines(lines: DataFrame) -> DataFrame:
    """Every message once with its parsed fields, ``reason`` (NULL when valid) and ``outcome``.

    Writing this one frame partitioned by ``outcome`` gives the clean and the
    quarantine tables from a single scan of the topic.
    """
    reason = invalid_reason("value")
    parsed = lines.select(
        *MESSAGE_ID, "ts", "value", *parsed_columns("value"), reason.alias("reason")
    )
    return parsed.select(
        *MESSAGE_ID,
        "ts",
        "value",
        "ticket_number",
        "plate_state",
        "violation_code",
        "fine",
        "reason",
        F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
    )


def dedup_redeliveries(lines: DataFrame) -> DataFrame:
    """One row per message (equal ts, key and value), keeping the first copy's position.

    Grouping treats NULL keys as equal.  The kept copy has the smallest offset,
    then the smallest partition.  Copies of one message are combined map-side,
    so a heavily retried message does not pile up in one task.
    """
    first = F.min(F.struct("kafka_offset", "kafka_partition"))
    return lines.groupBy("ts", "key", "value").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies")).select(
        F.col("_first.kafka_partition").alias("kafka_partition"),
        F.col("_first.kafka_offset").alias("kafka_offset"),
        "ts",
        "key",
        "value",
        "copies",
    )


def late_lines(lines: DataFrame, allowance_seconds: float = 2.0, block: int = 1_000_000) -> DataFrame:
    """Messages whose time is more than ``allowance_seconds`` before the newest earlier one.

    Arrival order is the offset within a partition.  A running maximum over a
    whole topic partition would put all of its rows in one task, so offsets are
    cut into blocks of ``block``: the maximum of all earlier blocks comes from a
    small per-block table, and only the rows of one block are ordered together.
    Batch only (it orders by offset).
    """
    # Keys made non-nullable so both branches below plan identically and the
    # one hash exchange on (partition, block) is reused.  That exchange serves
    # the dedup, the in-block window and the join back.
    block_of = F.coalesce(F.floor(F.col("kafka_offset") / F.lit(block)), F.lit(-1))
    msgs = (
        lines.select(F.coalesce("kafka_partition", F.lit(-1)).alias("kafka_partition"), "kafka_offset", "ts")
        .withColumn("_block", block_of)
        .repartition("kafka_partition", "_block")
        .dropDuplicates(["kafka_partition", "_block", "kafka_offset"])
    )
    block_max = msgs.groupBy("kafka_partition", "_block").agg(F.max("ts").alias("_block_max"))
    earlier_blocks = Window.partitionBy("kafka_partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(
        "kafka_partition", "_block", F.max("_block_max").over(earlier_blocks).alias("_before_block")
    )
    in_block = Window.partitionBy("kafka_partition", "_block").orderBy("kafka_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_prev = msgs.withColumn("_before_in_block", F.max("ts").over(in_block)).join(
        carried, ["kafka_partition", "_block"]
    )
    newest = F.greatest("_before_in_block", "_before_block")
    delay = (F.unix_micros(newest) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000.0)
    return (
        with_prev.withColumn("newest_before", newest)
        .withColumn("delay_seconds", delay)
        .filter(F.col("delay_seconds") > F.lit(allowance_seconds))
        .select(*MESSAGE_ID, "ts", "newest_before", "delay_seconds")
    )


def archive_rows(lines: DataFrame) -> DataFrame:
    """Valid lines with their message position, text fields and fine, for the archive."""
    parsed = lines.select(*MESSAGE_ID, "ts", *parsed_columns("value")).filter("is_valid")
    return parsed.select(
        *MESSAGE_ID,
        "ts",
        "ticket_number",
        "plate_state",
        "violation_code",
        "violation_description",
        "fine",
    )


def uncounted_lines(lines: DataFrame) -> DataFrame:
    """Per violation code: citations, those the live metrics leave out (``missed``), and the numeric fines of these.

    The live metrics split a line on every comma.  Read as a record with quotes,
    a line may have its code and fine elsewhere, and then it is missed.  Only
    records of nineteen fields count; header lines do not.
    """
    field = lambda name: F.get("fields", F.lit(LINE_POSITIONS[name]))
    read = lines.select(record_fields("value").alias("fields"), *parsed_columns("value")).where(
        (F.size("fields") == len(CITATION_COLUMNS)) & (F.get("fields", F.lit(0)) != CITATION_CSV_HEADER[0])
    )
    code = field("violation_code")
    missed = ~(F.col("is_valid") & F.col("violation_code").eqNullSafe(code))
    return (
        read.select(code.alias("violation_code"), missed.alias("missed"), numeric_fine(field("fine")).alias("fine"))
        .groupBy("violation_code")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("missed").alias("missed"),
            F.coalesce(F.sum(F.when(F.col("missed"), F.col("fine"))), F.lit(0.0)).alias("missed_fines"),
        )
    )
