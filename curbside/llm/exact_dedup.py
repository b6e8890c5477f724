"""Exact duplicates by recipes of content-defined chunks.

A document without its white space is cut where a rolling hash of its last 32
bytes says so, hence equal passages give equal chunks wherever they stand.
Each distinct chunk moves through one shuffle, once, to verify that no two
chunks share an identifier.  From then on a document is its recipe, the ordered
list of chunk identifiers, and only recipes are compared.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import join_groups, map_texts, stored

SPACE = b" \t\n\r\x0b\x0c"
MIN_CHUNK, MAX_CHUNK = 1024, 32768
#: One random 32-bit value for each byte value, the same in every process.
_GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut_chunks(data: bytes) -> list[bytes]:
    """Cut ``data`` at content-defined places, about every 3 KB; never an empty list."""
    if len(data) <= MIN_CHUNK:
        return [data]
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        h[step:] += h[:-step].copy() << np.uint32(step)
    chunks, start = [], 0
    for cut in [*(np.flatnonzero(h < 1 << 21) + 1).tolist(), len(data)]:
        while cut - start > MAX_CHUNK:
            chunks.append(data[start : start + MAX_CHUNK])
            start += MAX_CHUNK
        if cut - start >= MIN_CHUNK or cut == len(data) > start:
            chunks.append(data[start:cut])
            start = cut
    return chunks


def _digest(chunk: bytes, attempt: int, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size, salt=attempt.to_bytes(8, "little")).digest()


def _identifiers_hold(docs: DataFrame, attempt: int, size: int) -> bool:
    """Whether each identifier stands for one chunk only, by comparing the chunks' bytes."""

    def chunks(texts: list[bytes], _: pa.RecordBatch) -> dict:
        found = {c for t in texts for c in cut_chunks(t.translate(None, SPACE))}
        return {"chunk_id": [_digest(c, attempt, size) for c in found], "chunk": list(found)}

    store = map_texts(docs, chunks, "chunk_id binary; chunk binary", keys={}).distinct()
    return store.groupBy("chunk_id").count().where("count > 1").isEmpty()


def exact_duplicates(docs: DataFrame, digest_bytes: int = 16) -> DataFrame:
    """Group documents that are equal but for white space (``[\\x20\\x09-\\x0D]``).

    Returns one row per input row: ``doc_id``, ``keep_id`` (of the group's row
    with the most code points, then the smallest ``doc_id``), ``group_size``,
    ``kept``, ``text_sha256`` of the text without white space, and ``n_chunks``.
    A NULL text counts as empty, and all empty texts are equal.  A NULL
    ``doc_id`` is kept only if its group has no other.  Rows that repeat a
    ``doc_id`` within a group share its decision.  Other columns are ignored.

    Should two different chunks ever get the same identifier, all identifiers
    are made anew with another salt, so results are exact for any digest size.
    """
    attempt = next(n for n in count() if _identifiers_hold(docs, n, digest_bytes))

    def recipes(texts: list[bytes], part: pa.RecordBatch) -> dict:
        bare = [t.translate(None, SPACE) for t in texts]
        lists = [[_digest(c, attempt, digest_bytes) for c in cut_chunks(t)] for t in bare]
        return {
            "doc_id": part["doc_id"],
            "chars": part["chars"],
            "recipe": [b"".join(ids) for ids in lists],
            "n_chunks": [len(ids) for ids in lists],
            "text_sha256": [hashlib.sha256(t).hexdigest() for t in bare],
        }

    keys = {"doc_id": F.col("doc_id"), "chars": F.coalesce(F.char_length("text"), F.lit(0))}
    rows = stored(map_texts(docs, recipes, "doc_id same; chars int; recipe binary; n_chunks int; text_sha256 string", keys=keys))
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id")))
    groups = rows.groupBy("recipe").agg(best["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
    return join_groups(rows, groups, "recipe", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "n_chunks"
    )
