"""Sliding-window metrics over citation lines, for batch or streaming frames.

Windows are ``size`` long and start at multiples of ``slide`` since the epoch,
covering ``[start, start + size)``; with 10 s and 2 s each row lies in five.
Outputs start with ``window_end``.  On a stream, pass ``watermark`` to bound
state and emit each window once in append mode; without it every row counts
however late.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.lines import first_field, parsed_columns
from curbside.functions.tokens import split_tokens
from curbside.schema import METRIC_TOPICS, WINDOW_SIZE, WINDOW_SLIDE


#: Lines whose tokens one task counts; they give about a million rows.
LINES_PER_TASK = 20_000

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def duration_micros(text: str) -> int:
    """'10 seconds' -> 10_000_000 (one number and one unit)."""
    number, unit = text.split()
    return int(float(number) * _UNIT_MICROS[unit.lower().rstrip("s")])


def spread_panes(panes: DataFrame, size_us: int, slide_us: int) -> DataFrame:
    """Copy each pane row (column ``_p`` from a tumbling window) into every window containing it."""
    rest = [c for c in panes.columns if c != "_p"]
    copies = F.sequence(F.lit(0), F.lit(size_us // slide_us - 1))
    return panes.select(F.explode(copies).alias("_i"), "_p", *rest).select(
        F.timestamp_micros(F.unix_micros(F.col("_p.end")) + F.col("_i") * F.lit(slide_us)).alias("window_end"),
        *rest,
    )


def _merge(kind: str, name: str) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](name).alias(name)


def tasks_for(lines: DataFrame) -> int | None:
    """Tasks to share the lines of a batch if nearly each gives groups of its own; None for streams and few lines."""
    tasks = 0 if lines.isStreaming else math.ceil(lines.count() / LINES_PER_TASK)
    return tasks if tasks > 1 else None


def _grouped(df: DataFrame, name: str, window: Column, keys: Sequence[str | Column], aggs: Sequence[Column], tasks: int | None) -> DataFrame:
    if not tasks:
        return df.groupBy(window.alias(name), *keys).agg(*aggs)
    return df.withColumn(name, window).repartition(tasks, name, *keys).groupBy(name, *keys).agg(*aggs)


def windowed(
    df: DataFrame,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    watermark: str | None = None,
    ts: str = "ts",
    merges: dict[str, str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Group by sliding window and ``keys``; returns ``window_end, keys..., aggs...``.

    With ``merges`` (output name -> 'sum', 'max' or 'min', i.e. how two
    partial values combine) a batch frame is aggregated per slide-long pane
    first, and only the pane rows are copied into the ``size / slide`` windows
    that contain them.  A key that repeats within a pane then costs one row,
    not one per input row and window; for keys that are nearly unique per pane
    leave ``merges`` out, since the pane step would only add a shuffle.
    Streams and other aggregates use Spark's sliding ``window()`` directly.

    ``tasks`` is for keys that hardly repeat (see :func:`tasks_for`): rows are
    dealt out to so many tasks before they are grouped, so that none holds more
    groups when the input grows.
    """
    if watermark:
        df = df.withWatermark(ts, watermark)
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    use_panes = merges is not None and not df.isStreaming and size_us % slide_us == 0
    if not use_panes:
        grouped = _grouped(df, "_w", F.window(ts, size, slide), keys, aggs, tasks)
        rest = [c for c in grouped.columns if c != "_w"]
        return grouped.select(F.col("_w.end").alias("window_end"), *rest)
    panes = _grouped(df, "_p", F.window(ts, slide), keys, aggs, tasks)
    rest = [c for c in panes.columns if c != "_p"]
    spread = spread_panes(panes, size_us, slide_us)
    names = [c for c in rest if c in merges]
    group_keys = [c for c in rest if c not in merges]
    if tasks:
        spread = spread.repartition(tasks, "window_end", *group_keys)
    merged = spread.groupBy("window_end", *group_keys).agg(*[_merge(merges[n], n) for n in names])
    return merged.select("window_end", *rest)


def parsed(lines: DataFrame) -> DataFrame:
    """``ts`` plus the positional fields of each line."""
    return lines.select("ts", *parsed_columns("value"))


def window_line_count(lines: DataFrame, **window) -> DataFrame:
    """Messages per window, valid or not, repeats included."""
    return windowed(lines, [], [F.count(F.lit(1)).alias("tickets")], merges={"tickets": "sum"}, **window)


def window_fines_over_threshold(lines: DataFrame, threshold: int | None = 50, **window) -> DataFrame:
    """Per window and violation code, the 64-bit sum of valid fines when strictly over ``threshold``.

    ``threshold=None`` keeps every sum (the partial form, to merge across batches).
    """
    valid = parsed(lines).filter("is_valid")
    sums = windowed(
        valid, ["violation_code"], [F.sum(F.col("fine").cast("long")).alias("total_fine")], merges={"total_fine": "sum"}, **window
    )
    return sums if threshold is None else sums.filter(F.col("total_fine") > F.lit(threshold))


def window_count_by_code(lines: DataFrame, **window) -> DataFrame:
    """Per window and violation code, the number of valid lines."""
    valid = parsed(lines).filter("is_valid")
    return windowed(valid, ["violation_code"], [F.count(F.lit(1)).alias("tickets")], merges={"tickets": "sum"}, **window)


def window_max_fine_by_state(lines: DataFrame, key: str = "plate_state", **window) -> DataFrame:
    """Per window, the largest valid fine for each value of ``key`` (a parsed field; position 5 by default)."""
    valid = parsed(lines).filter("is_valid")
    return windowed(valid, [key], [F.max("fine").alias("max_fine")], merges={"max_fine": "max"}, **window)


def window_count_by_ticket(lines: DataFrame, **window) -> DataFrame:
    """Messages per window and ticket (text before the first comma), invalid lines included.

    A ticket rarely repeats within one pane, so per-pane aggregation would
    only add a shuffle; rows go straight into their windows.
    """
    tickets = lines.select("ts", first_field("value").alias("ticket_number"))
    return windowed(tickets, ["ticket_number"], [F.count(F.lit(1)).alias("occurrences")], **window)


def window_token_counts(lines: DataFrame, sep: str = ",", **window) -> DataFrame:
    """Occurrences of each ``sep``-separated token per window."""
    tokens = lines.select("ts", F.explode(split_tokens("value", sep)).alias("token"))
    return windowed(tokens, ["token"], [F.count(F.lit(1)).alias("occurrences")], merges={"occurrences": "sum"}, **window)


def window_stats_by_code(lines: DataFrame, **window) -> DataFrame:
    """Per window and code: count, 64-bit total, min and max of valid fines, from one read."""
    valid = parsed(lines).filter("is_valid")
    return windowed(
        valid,
        ["violation_code"],
        [
            F.count(F.lit(1)).alias("tickets"),
            F.sum(F.col("fine").cast("long")).alias("total_fine"),
            F.min("fine").alias("min_fine"),
            F.max("fine").alias("max_fine"),
        ],
        merges={"tickets": "sum", "total_fine": "sum", "min_fine": "min", "max_fine": "max"},
        **window,
    )


def window_ticket_sketches(lines: DataFrame, lg_k: int = 14, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per window, a mergeable HyperLogLog sketch of ticket texts (``window_end, sketch``).

    One sketch is built per slide-long pane and copied into the windows that
    contain the pane.  Sketches of disjoint inputs (micro-batches) merge with
    :func:`merge_ticket_sketches`.
    """
    # The sketch skips empty strings, and '' is a ticket of its own here: a
    # fixed prefix keeps every ticket non-empty and distinct tickets distinct.
    tickets = lines.select("ts", F.concat(F.lit("#"), first_field("value")).alias("ticket"))
    panes = tickets.groupBy(F.window("ts", slide).alias("_p")).agg(F.hll_sketch_agg("ticket", lg_k).alias("sketch"))
    spread = spread_panes(panes, duration_micros(size), duration_micros(slide))
    return merge_ticket_sketches(spread)


def merge_ticket_sketches(sketches: DataFrame) -> DataFrame:
    """Union the ticket sketches of the same window (from disjoint inputs)."""
    return sketches.groupBy("window_end").agg(F.hll_union_agg("sketch").alias("sketch"))


def approx_window_distinct_tickets(lines: DataFrame, lg_k: int = 14, **window) -> DataFrame:
    """HyperLogLog estimate of distinct tickets per window (relative error about 0.8% at lg_k 14)."""
    return distinct_tickets(window_ticket_sketches(lines, lg_k, **window))


def distinct_tickets(sketches: DataFrame) -> DataFrame:
    """The estimate of each row of :func:`window_ticket_sketches`."""
    return sketches.select("window_end", F.hll_sketch_estimate("sketch").alias("distinct_tickets"))


def tumbling_token_counts(lines: DataFrame, size: str = "2 seconds", ts: str = "arrived_at", sep: str = " ", line: str = "line") -> DataFrame:
    """Word counts per tumbling window of ``size`` (no running total)."""
    tokens = lines.select(F.col(ts).alias("ts"), F.explode(split_tokens(line, sep)).alias("token"))
    return windowed(tokens, ["token"], [F.count(F.lit(1)).alias("occurrences")], size=size, slide=size)


# --- the four live metrics from one read --------------------------------------

#: The partial rows that each live metric is made from.
METRIC_SOURCES = {"count": "all", "fine_sum": "code", "code_count": "code", "state_max": "state"}


def metric_partials(lines: DataFrame, topics: dict[str, str] | None = None, **window) -> DataFrame:
    """Per window: message count, and per code and per plate state the count, sum and max of valid fines.

    Each line is expanded into at most three (metric, key) rows and all of
    them are aggregated in one pass: ``metric`` is 'all', 'code' or 'state',
    of which a smaller ``topics`` map needs fewer.
    Partials of disjoint inputs merge with :func:`merge_metric_partials`.
    """
    needed = {METRIC_SOURCES[m] for m in (METRIC_TOPICS if topics is None else topics)}
    p = parsed(lines)
    fine = F.col("fine").cast("long")
    every = F.struct(F.lit("all").alias("metric"), F.lit(None).cast("string").alias("key"), fine.alias("fine"))
    by_code = F.struct(F.lit("code").alias("metric"), F.col("violation_code").alias("key"), fine.alias("fine"))
    by_state = F.struct(F.lit("state").alias("metric"), F.col("plate_state").alias("key"), fine.alias("fine"))
    whole = [every] if "all" in needed else []
    valid = whole + [row for name, row in (("code", by_code), ("state", by_state)) if name in needed]
    if len(valid) > len(whole):
        expanded = F.when(F.col("is_valid"), F.array(*valid))
        rows = p.select("ts", F.inline(expanded.otherwise(F.array(every)) if whole else expanded))
    else:
        rows = p.select("ts", F.inline(F.array(every)))
    return windowed(
        rows,
        ["metric", "key"],
        [F.count(F.lit(1)).alias("n"), F.sum("fine").alias("total"), F.max("fine").alias("top")],
        merges={"n": "sum", "total": "sum", "top": "max"},
        **window,
    )


def merge_metric_partials(partials: DataFrame, *others: Column) -> DataFrame:
    """Combine partial metric rows of the same window, metric and key, with any ``others`` to aggregate."""
    return partials.groupBy("window_end", "metric", "key").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("top").alias("top"), *others
    )


def metric_messages(metrics: DataFrame, threshold: int = 50, topics: dict[str, str] | None = None) -> DataFrame:
    """Metric rows -> ``window_end, topic, value`` text messages (see :func:`keyed_metric_messages`)."""
    return keyed_metric_messages(metrics, threshold, topics).drop("key")


def keyed_metric_messages(metrics: DataFrame, threshold: int = 50, topics: dict[str, str] | None = None) -> DataFrame:
    """Metric rows -> ``window_end, topic, key, value``, the key being a code, a plate state or NULL.

    ``count``: bare count; ``fine_sum``: '(code,sum)' when the sum is over
    ``threshold``; ``code_count``: '(code,count)'; ``state_max``: '(state,max)'.
    A smaller ``topics`` map publishes only those metrics.
    """
    names = dict(METRIC_TOPICS if topics is None else topics)
    m, key = F.col("metric"), F.col("key")
    candidates = {
        "count": F.when(m == "all", F.col("n").cast("string")),
        "fine_sum": F.when((m == "code") & (F.col("total") > threshold), F.format_string("(%s,%d)", key, F.col("total"))),
        "code_count": F.when(m == "code", F.format_string("(%s,%d)", key, F.col("n"))),
        "state_max": F.when(m == "state", F.format_string("(%s,%d)", key, F.col("top"))),
    }
    structs = [
        F.struct(F.lit(topic).alias("topic"), candidates[metric].alias("value"))
        for metric, topic in names.items()
    ]
    return metrics.select("window_end", "key", F.inline(F.array(*structs))).filter(F.col("value").isNotNull()).select(
        "window_end", "topic", "key", "value"
    )


def live_metric_messages(lines: DataFrame, threshold: int = 50, topics: dict[str, str] | None = None, **window) -> DataFrame:
    """The live metric messages of ``lines`` (batch, or stream with a watermark)."""
    return metric_messages(metric_partials(lines, topics, **window), threshold, topics)


def plate_state_share(lines: DataFrame, home_state: str = "CA", **window) -> DataFrame:
    """Per window: valid lines, lines whose plate state is not ``home_state``, and their share."""
    valid = parsed(lines).filter("is_valid")
    away = F.coalesce(F.col("plate_state") != F.lit(home_state), F.lit(True))
    counts = windowed(
        valid,
        [],
        [F.count(F.lit(1)).alias("lines"), F.count_if(away).alias("out_of_state")],
        merges={"lines": "sum", "out_of_state": "sum"},
        **window,
    )
    return counts.withColumn("share", F.col("out_of_state") / F.col("lines"))


def window_fine_sketches(lines: DataFrame, k: int = 1000, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per window and violation code, the valid lines (``fines``) and a mergeable quantile sketch of their fines.

    One sketch is built per slide-long pane and merged into the windows that
    contain the pane.  ``k`` bounds its size; at 1000 ranks are off by about 0.3%.
    """
    fines = parsed(lines).filter("is_valid").groupBy(F.window("ts", slide).alias("_p"), "violation_code")
    panes = fines.agg(F.count(F.lit(1)).alias("fines"), F.kll_sketch_agg_bigint(F.col("fine").cast("long"), k).alias("sketch"))
    spread = spread_panes(panes, duration_micros(size), duration_micros(slide))
    return spread.groupBy("window_end", "violation_code").agg(
        F.sum("fines").alias("fines"), F.kll_merge_agg_bigint("sketch", k).alias("sketch")
    )


def fine_quantiles(sketches: DataFrame) -> DataFrame:
    """Median and 90th-percentile fine of each row of :func:`window_fine_sketches`."""
    quantile = lambda rank: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast("int")
    return sketches.select("window_end", "violation_code", "fines", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
