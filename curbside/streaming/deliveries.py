"""Which messages a stream has seen before, however long ago.

A message is known by its time, key and value.  An index table keeps the time
and a digest of each message that was new, in order of time.  A batch opens only
the parts of the index that hold its own span of time, so neither a state store
nor the work of a batch grows with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from curbside.streaming.runner import own_state, read_batches, store_batch, with_batch_id

INDEX = StructType([StructField("at", LongType()), StructField("digest", BinaryType())])


def message_digest() -> Column:
    """SHA-256 of a message's key and value, which tells NULL from empty text and one field from the next."""
    key = F.coalesce(F.concat(F.char_length("key").cast("string"), F.lit(":"), F.col("key")), F.lit("-"))
    value = F.coalesce(F.concat(F.lit(":"), F.col("value")), F.lit("-"))
    return F.unhex(F.sha2(F.concat(key, value).cast("binary"), 256))


def first_deliveries(batch: DataFrame, index: str, batch_id: int, owner: str) -> DataFrame:
    """The messages of ``batch`` that neither it nor an earlier batch had before, one row each.

    The index remembers which batch a message came with, so a batch that is
    replayed after a stop gives the same messages again.
    """
    spark = batch.sparkSession
    at = F.coalesce(F.unix_micros("ts"), F.lit(-1))
    own = batch.withColumns({"at": at, "digest": message_digest()}).dropDuplicates(["at", "digest"])
    first, last = batch.agg(F.min(at), F.max(at)).first()
    own_state(spark, index, owner)
    known = read_batches(spark, index, with_batch_id(INDEX)).where(F.col("at").between(first, last) & (F.col("batch_id") < batch_id))
    fresh = own.join(known.select("at", "digest"), ["at", "digest"], "left_anti").select(*own.columns)
    store_batch(fresh.select("at", "digest"), index, batch_id, owner, _in_order_of_time)
    return fresh.select(*batch.columns)


def _in_order_of_time(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("at").sortWithinPartitions("at")
