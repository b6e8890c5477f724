"""When the usual fine of a violation code changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.dates import issue_day
from curbside.functions.fines import numeric_fine


def fine_schedule(citations: DataFrame) -> DataFrame:
    """Spans of months in which a violation code had one usual fine.

    A month's usual fine is its most frequent one, of equals the smallest.
    Months without a citation do not end a span.  Returns ``violation_code,
    from_month, to_month, fine, citations`` (all of the code's in these months).
    Citations are counted by code, month and fine first; what follows sees one
    row per code and month.
    """
    month = F.trunc(issue_day("issue_date"), "month").alias("month")
    counted = citations.select("violation_code", month, numeric_fine("fine_amount").alias("fine")).dropna()
    by_fine = counted.groupBy("violation_code", "month", "fine").agg(F.count(F.lit(1)).alias("n"))
    monthly = by_fine.groupBy("violation_code", "month").agg(
        F.max_by("fine", F.struct(F.col("n"), -F.col("fine"))).alias("fine"), F.sum("n").alias("n")
    )
    in_time = Window.partitionBy("violation_code").orderBy("month")
    changed = F.coalesce(F.col("fine") != F.lag("fine").over(in_time), F.lit(True)).cast("int")
    spans = monthly.withColumn("changed", changed).withColumn("span", F.sum("changed").over(in_time))
    return spans.groupBy("violation_code", "span", "fine").agg(
        F.min("month").alias("from_month"), F.max("month").alias("to_month"), F.sum("n").alias("citations")
    ).select("violation_code", "from_month", "to_month", "fine", "citations")
