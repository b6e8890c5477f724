"""Run a Python function over whole texts in small Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.workspace import shared_dir

#: Text held by one slice; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: A group is large if it holds more than one in so many rows, hence there are never more large groups than this.
LARGE_GROUPS = 1_000
#: Makes Spark delete the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        start = size = 0
        for row, length in enumerate(pc.binary_length(batch[column]).to_pylist()):
            if size and size + (length or 0) > SLICE_BYTES:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    work: Callable[[list[bytes], pa.RecordBatch], dict],
    result: str,
    text: str = "text",
    keys: dict[str, Column] | None = None,
    finish: Callable[[], dict] | None = None,
) -> DataFrame:
    """Apply ``work`` to every text, as UTF-8 bytes with NULL as empty.

    ``keys`` are the columns that ``work`` gets beside the texts (by default
    ``doc_id``).  ``work`` returns the columns of ``result`` (a DDL schema) by
    name, for any number of rows.  ``finish`` returns further rows when a task
    has seen all of its texts.
    """
    keys = {"doc_id": F.col("doc_id")} if keys is None else keys
    source = docs.select(*[c.alias(k) for k, c in keys.items()], F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    types = {f.name: f.dataType for f in source.schema}
    fields = [
        T.StructField(name, types[name]) if kind == "same" else T.StructField(name, T._parse_datatype_string(kind))
        for name, kind in (part.strip().split(" ", 1) for part in result.split(";"))
    ]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in fields]

        def frame(found: dict) -> pa.RecordBatch:
            columns = [found[n] if isinstance(found[n], pa.Array) else pa.array(found[n], k) for n, k in zip(names, kinds)]
            return pa.RecordBatch.from_arrays(columns, names)

        for part in text_slices(batches):
            yield frame(work(part["text"].to_pylist(), part))
        if finish:
            yield frame(finish())

    return source.mapInArrow(run, T.StructType(fields))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder now and go on from there.

    Later steps neither repeat the work nor lose it with an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as a table; nothing reads the shuffle files behind it again."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join each row with the one row of ``groups`` for its ``key``; ``size`` is the number of rows in a group.

    Large groups are broadcast, so that their rows stay where they are instead of meeting in one task.
    """
    groups = stored(groups)
    least = (groups.agg(F.sum(size)).first()[0] or 0) / LARGE_GROUPS
    large, small = groups.where(F.col(size) > least), groups.where(F.col(size) <= least)
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(F.broadcast(large), key).unionByName(others.join(small, key))
