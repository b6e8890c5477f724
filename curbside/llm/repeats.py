"""Remove passages that stand anywhere else in the corpus, byte by byte.

A full suffix array would need every suffix of the corpus in order.  Only
suffixes whose next ``SPAN`` bytes may come again matter, so these are found
first.  Each window of that length is filed under the 32 bytes with the lowest
hash in it, which equal windows share.  Neighbouring windows filed under the
same place form a stretch.  Stretches that are equal as a whole need no sort.
The others under one key form a suffix bucket: buckets are sorted one after
another by the first and last 57 of these bytes, and ties among them are resolved
by ranks of a difference cover, computed once: any two suffixes have two positions
at the same small distance that both lie in the cover.  Thus long strings are
compared for one position in seven only, and memory stays within one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import map_texts, written
from curbside.workspace import run_dir

#: Bytes that a repeated passage has at least.
SPAN = 200
_GRAM = 32
_WINDOW = SPAN - _GRAM + 1
#: A perfect difference set: every distance modulo ``PERIOD`` lies between two of its members.
PERIOD, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)
#: Text of the buckets that are sorted together.
_BLOCK_BYTES = 1 << 20
#: Buckets with more stretches are compared by digests of single windows, which spread over all tasks.
LARGEST_BUCKET = 5000
_PLACE_BITS = 20
_STEP = (1 << _PLACE_BITS) - 2 * SPAN

_random = np.random.default_rng(9)
_BYTES = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 63, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def stretches(data: bytes) -> Iterator[tuple[int, int, int, int]]:
    """First window, number of windows (169 at most), filing place and key of every stretch of ``data``."""
    place = np.uint64((1 << _PLACE_BITS) - 1)
    for at in range(0, max(0, len(data) - SPAN + 1), _STEP):
        h = _BYTES[np.frombuffer(data[at : at + _STEP + SPAN - 1], np.uint8)]
        for step, factor in zip((1, 2, 4, 8, 16), _FACTORS):
            h = h[:-step] * factor + h[step:]
        h ^= h >> np.uint64(29)
        h *= _FACTORS[0]
        low = h & ~place | np.arange(len(h), dtype=np.uint64)
        for step in (1, 2, 4, 8, 16, 32, 64, _WINDOW - 128):
            low = np.minimum(low[:-step], low[step:])
        where = (low & place).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1])))
        sizes = np.diff(np.append(first, len(where)))
        yield from zip((first + at).tolist(), sizes.tolist(), (where[first] + at).tolist(), h[where[first]].view(np.int64).tolist())


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, which of its windows of ``SPAN`` bytes stand anywhere else in ``texts``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    at = np.concatenate([np.arange(e - n, e - SPAN + 1) for n, e in zip(sizes, ends)])
    rest = SPAN - PERIOD + 1

    def ranks(places: np.ndarray, length: int) -> np.ndarray:
        strings = np.lib.stride_tricks.sliding_window_view(data, length)[places]
        return np.unique(strings.view(f"S{length}").ravel(), return_inverse=True)[1]

    # Both ends of a window, which the cover's strings between them overlap whatever the distance.
    head = np.unique(ranks(at, PERIOD) << 32 | ranks(at + SPAN - PERIOD, PERIOD), return_inverse=True)[1]
    cover = np.flatnonzero(np.isin(np.arange(len(data) - rest + 1) % PERIOD, COVER))
    rank = np.zeros(len(data), np.int64)
    rank[cover] = ranks(cover, rest)
    again = np.zeros(len(at), bool)
    tied = np.flatnonzero(np.bincount(head)[head] > 1)
    covered = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    phase = at[tied] % PERIOD
    for distance in range(PERIOD):
        some = tied[covered[phase + distance]]
        key = head[some] << 32 | rank[at[some] + distance]
        order = np.argsort(key)
        same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        again[some[order[same]]] = again[some[order[same + 1]]] = True
    return np.split(again, np.cumsum(sizes - SPAN + 1)[:-1])


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark repeated windows of stretches that come sorted by bucket."""

    def marked(rows: dict) -> pa.RecordBatch:
        found = [np.flatnonzero(x).astype(np.int16).tobytes() for x in repeated_windows([text for *_, text in rows])]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(found, pa.binary())],
            ["key", "content", "again"],
        )

    rows: dict[tuple, None] = {}  # a repeated row of the table gives the same stretch twice
    size, last = 0, None
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("key", "content", "piece"))):
            if size > _BLOCK_BYTES and row[0] != last:
                yield marked(rows)
                rows, size = {}, 0
            size += len(row[2])
            last = row[0]
            rows[row] = None
    if rows:
        yield marked(rows)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the bytes of any 200-byte string that starts twice in the corpus.

    Texts are compared as UTF-8 bytes and matches never cross documents.  All
    strings are judged on the input, so every copy goes, the first included.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept`` (binary: a cut may fall
    inside a character).  NULL counts as empty.  Of rows that repeat both
    ``doc_id`` and text, each is a copy of the other.  Other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "repeats")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    row = {"row": F.col("row")}

    def spots(found: list[bytes], part: pa.RecordBatch) -> dict:
        owner, spot, keys, content = [], [], [], []
        for n, data in enumerate(found):
            for first, size, place, key in stretches(data):
                owner.append(n)
                spot.append(first << 8 | size)
                keys.append(key)
                content.append(xxhash.xxh3_64_intdigest(data[first : first + size + SPAN - 1], place - first))
        return {
            "row": part["row"].take(pa.array(owner, pa.int32())),
            "spot": spot,
            "key": keys,
            "content": pa.array(np.array(content, np.uint64).view(np.int64)),
        }

    every = map_texts(texts, spots, "row same; spot bigint; key bigint; content bigint", keys=row)
    shared = written(every.join(every.groupBy("key").count().where("count > 1").select("key"), "key"), f"{folder}/shared")
    contents = shared.groupBy("key", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "spot")).alias("one"))
    buckets = contents.groupBy("key").agg(F.count("*").alias("stretches")).where("stretches > 1")
    unclear = contents.join(buckets, "key").select("one.row", F.struct("one.spot", "key", "content", "stretches").alias("want"))

    def pieces(found: list[bytes], part: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("key", "content", "at", "piece")}
        for data, wanted in zip(found, part["wanted"].to_pylist()):
            for want in wanted:
                first, size = want["spot"] >> 8, want["spot"] & 255
                if want["stretches"] > LARGEST_BUCKET:
                    cut = [(i, hashlib.md5(data[first + i : first + i + SPAN]).digest()) for i in range(size)]
                else:
                    cut = [(-1, data[first : first + size + SPAN - 1])]
                for i, piece in cut:
                    for k, v in zip(out, (want["key"], want["content"], i, piece)):
                        out[k].append(v)
        return out

    wanted = unclear.groupBy("row").agg(F.collect_list("want").alias("wanted"))
    cut = map_texts(
        texts.join(wanted, "row"), pieces, "key bigint; content bigint; at int; piece binary", keys={"wanted": F.col("wanted")}
    )
    cut = written(cut, f"{folder}/pieces")
    sorted_buckets = cut.where("at < 0").repartition("key").sortWithinPartitions("key", "content")
    marks = sorted_buckets.select("key", "content", "piece").mapInArrow(_sort_buckets, "key long, content long, again binary")
    single = cut.where("at >= 0").distinct()
    twice = single.groupBy("piece").count().where("count > 1").select("piece")
    at = F.col("at").cast("int")
    # Two bytes, the lower first, for each window, as the sorted buckets give them.
    number = F.concat(F.unhex(F.lpad(F.hex(at % 256), 2, "0")), F.unhex(F.lpad(F.hex(F.floor(at / 256)), 2, "0")))
    spread = single.join(twice, "piece").groupBy("key", "content").agg(F.array_join(F.collect_set(F.hex(number)), "").alias("again"))
    marks = marks.union(spread.select("key", "content", F.unhex("again")))
    whole = contents.where("copies > 1").select("key", "content", F.lit(None).cast("binary").alias("again"))
    known = marks.join(whole, ["key", "content"], "left_anti").where(F.length("again") > 0).union(whole)
    found = shared.join(known, ["key", "content"]).groupBy("row").agg(F.collect_set(F.struct("spot", "again")).alias("repeats"))

    def remove(texts_: list[bytes], part: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept")}
        for data, repeats in zip(texts_, part["repeats"].to_pylist()):
            edge = np.zeros(len(data) + 1, np.int32)
            for repeat in repeats or ():
                first, size = repeat["spot"] >> 8, repeat["spot"] & 255
                if repeat["again"] is None:
                    edge[first] += 1
                    edge[first + size + SPAN - 1] -= 1
                else:
                    starts = first + np.frombuffer(repeat["again"], "<i2").astype(np.int64)
                    edge[starts] += 1
                    edge[starts + SPAN] -= 1
            gone = edge[:-1].cumsum() > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if repeats else data
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            for k, v in zip(out, (len(data), len(data) - len(kept), spans, kept)):
                out[k].append(v)
        return out | {"doc_id": part["doc_id"]}

    result = "doc_id same; n_bytes bigint; n_removed bigint; n_spans bigint; kept binary"
    return map_texts(texts.join(found, "row", "left"), remove, result, keys={"doc_id": F.col("doc_id"), "repeats": F.col("repeats")})
