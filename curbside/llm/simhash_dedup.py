"""Near duplicates by SimHash fingerprints, found through Golay codes.

The perfect binary Golay code puts every 23-bit word within three bits of
exactly one codeword.  Two words that differ in up to two bits therefore have a
codeword within four bits of both: the one nearest to a word halfway between
them.  So a segment of a fingerprint gets the numbers of all codewords within
four bits (one or six) as keys, and neighbours share at least one of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import join_groups, map_texts, stored
from curbside.llm.components import connected_components

#: Generator polynomial of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: First bit and width of the three segments of a 64-bit fingerprint.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Fingerprints under one key that are compared pair by pair; larger groups are linked through shared neighbours.
PAIRED = 32
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1], ends[k - 1 :] - 1
    total = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        spans = zip(starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(starts)).tobytes(), "big")


def _syndrome(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def _near_patterns() -> np.ndarray:
    """For each syndrome, the bit patterns of weight up to four that have it; gaps repeat the first."""
    of_bit = [_syndrome(1 << b) for b in range(23)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            s = 0
            for b in bits:
                s ^= of_bit[b]
            found[s].append(sum(1 << b for b in bits))
    return np.array([(x + x[:1] * 6)[:6] for x in found], np.int64)


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys (rows of 18, with repeats) such that fingerprints within two bits share one.

    With at most two differing bits, one of three segments has none.  A key is
    such a segment as it is, with a codeword number of the segment after it.
    """
    high = np.array([_syndrome(i << 11) for i in range(4096)], np.int64)
    near = _near_patterns()
    parts = [(fingerprints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    keys = []
    for i, part in enumerate(parts):
        word = parts[(i + 1) % 3]
        codewords = word[:, None] ^ near[high[word >> 11] ^ (word & 2047)]
        keys.append(i << 40 | part[:, None] << 12 | codewords >> 11)
    return np.concatenate(keys, axis=1)


def _fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_distance`` bits."""

    def keyed(batches):
        for batch in batches:
            fp = batch["fp"].to_numpy()
            keys = np.sort(golay_keys(fp.view(np.uint64)), axis=1)
            first = np.concatenate((np.ones((len(fp), 1), bool), keys[:, 1:] != keys[:, :-1]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(np.repeat(fp, first.sum(axis=1)))], ["key", "fp"])

    keys = prints.mapInArrow(keyed, "key long, fp long")
    sizes = keys.groupBy("key").count().where("count > 1")
    shared = stored(keys.join(sizes, "key"))
    few = shared.where(F.col("count") <= PAIRED)
    close = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_distance
    pairs = few.alias("x").join(few.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.fp") < F.col("y.fp")) & close)
    pairs = pairs.select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))
    # Two fingerprints within two bits have a word within one bit of both; two within one bit are equal
    # once that bit is set.  All who name the same word are linked, so no group needs its pairs.
    crowded = shared.where(F.col("count") > PAIRED).select("fp").distinct()
    bits = crowded.select("fp", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("bit"))
    mask = F.when(F.col("bit") < 64, F.expr("shiftleft(1L, bit)")).otherwise(F.lit(0))
    if max_distance == 2:
        named = bits.select("fp", F.col("fp").bitwiseXOR(mask).alias("near"), F.lit(0).alias("bit"))
    else:
        named = bits.select("fp", F.col("fp").bitwiseOR(mask).alias("near"), "bit")
    hubs = named.groupBy("near", "bit").agg(F.min("fp").alias("b"), F.max("fp").alias("top")).where("b != top")
    return pairs.union(named.join(hubs, ["near", "bit"]).select("fp", "b").where("fp != b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Link documents whose SimHash fingerprints differ in at most ``max_distance`` (0 to 2) bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` reachable over links.
    Words are cut at ASCII white space and compared without ASCII case.  NULL
    and blank texts have fingerprint zero and are linked like any other.  A NULL
    ``doc_id`` is never a component's name unless it has no other.  Other
    columns are ignored.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")

    def prints(texts: list[bytes], part: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return {"doc_id": part["doc_id"], "fp": pa.array(found.view(np.int64))}

    rows = stored(map_texts(docs, prints, "doc_id same; fp bigint"))
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("documents"))
    if max_distance:
        distinct = stored(distinct)
        roots = connected_components(_fingerprint_links(distinct.select("fp"), max_distance)).withColumnRenamed("node", "fp")
        linked = distinct.join(roots, "fp", "left").withColumn("node", F.coalesce("root", "fp"))
        least = linked.groupBy("node").agg(F.min("component_id").alias("component_id"), F.count("*").alias("members"))
        distinct = join_groups(linked.select("node", "fp", "documents"), least, "node", "members")
    named = join_groups(rows, distinct.select("fp", "component_id", "documents"), "fp", "documents")
    return named.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
