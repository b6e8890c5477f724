"""Find benchmark items inside documents, word for word or slightly changed.

A text window as long as an item is compared with that item by SimHash.  Eight
blocks of a fingerprint's bits serve as indexes: of two fingerprints within the
radius, at least one block differs in no more than an eighth of it.  Candidates
are then judged by the exact similarity of their counted word shingles.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import map_texts

_WORD = re.compile(r"\w+")
BLOCKS = 8
#: Benchmark items that are sent to every task at once; a larger table is searched in several passes.
ITEMS_AT_ONCE = 20_000


def _sums(shingles: list[tuple]) -> np.ndarray:
    """Running sums of the shingles' 64 hash bits, as -1 and 1, from zero on."""
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(s)) for s in shingles], ">u8")
    signs = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate((np.zeros((1, 64), np.int32), signs.cumsum(axis=0, dtype=np.int32)))


def _windows_over(places: np.ndarray, size: int, total: int) -> np.ndarray:
    """Starts of all windows of ``size`` among ``total`` shingles that hold one of ``places``."""
    steps = np.zeros(total - size + 2, np.int64)
    np.add.at(steps, np.maximum(places - size + 1, 0), 1)
    np.add.at(steps, np.minimum(places, total - size) + 1, -1)
    return np.flatnonzero(steps[:-1].cumsum() > 0)


class ItemIndex:
    """Benchmark items by length, with their fingerprints indexed by blocks of bits."""

    def __init__(self, items: list[tuple], shingle_words: int, radius: int):
        self.k, self.radius = shingle_words, radius
        self.words: dict[str, int] = {}
        #: The items that hold each shingle, by length and number among the items of that length.
        self.holders: dict[tuple, list[tuple[int, int]]] = {}
        by_length: dict[int, list] = {}
        for item_id, text in items:
            words = _WORD.findall((text or "").lower())
            if len(words) >= self.k:
                shingles = self.shingles(words)
                same = by_length.setdefault(len(words), [])
                for shingle in set(shingles):
                    self.holders.setdefault(shingle, []).append((len(words), len(same)))
                same.append((item_id, Counter(shingles), _sums(shingles)[-1] > 0))
        for key in self.holders:
            for word in key:
                self.words.setdefault(word, len(self.words) + 1)
        distance = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)
        self.sizes = {}
        for length, found in by_length.items():
            blocks = np.packbits(np.array([bits for *_, bits in found]), axis=1)
            near = distance[np.arange(256)[:, None, None] ^ blocks[None]] <= radius // BLOCKS
            self.sizes[length] = (found, blocks, near.transpose(2, 0, 1))
        self.longest = max(by_length, default=0)
        self.distance = distance

    def shingles(self, words: list[str]) -> list[tuple]:
        return list(zip(*(words[i:] for i in range(self.k))))

    def regions(self, words: list[str]) -> list[tuple[int, int]]:
        """Word ranges that hold every window with a shingle of some item."""
        known = np.fromiter(map(self.words.get, words, (0 for _ in words)), np.int64, len(words)) > 0
        run = np.concatenate(([0], known.cumsum()))
        starts = np.flatnonzero(run[self.k :] - run[: -self.k] == self.k) if len(words) >= self.k else ()
        found: list[tuple[int, int]] = []
        for at in starts:
            if tuple(words[at : at + self.k]) in self.holders:
                first, last = max(0, at + self.k - self.longest), min(len(words), at + self.longest)
                if found and first <= found[-1][1]:
                    first = found.pop()[0]
                found.append((int(first), int(last)))
        return found

    def matches(self, text: str, threshold: float) -> dict:
        """The most similar window of each item that reaches ``threshold``: ``{item: (similarity, start, words)}``."""
        words = _WORD.findall(text.lower())
        best: dict = {}
        for first, last in self.regions(words):
            shingles = self.shingles(words[first:last])
            sums = _sums(shingles)
            places: dict[tuple[int, int], list[int]] = {}
            for at, shingle in enumerate(shingles):
                for holder in self.holders.get(shingle, ()):
                    places.setdefault(holder, []).append(at)
            prints: dict[int, np.ndarray] = {}
            for (length, i), shared in sorted(places.items()):
                size = length - self.k + 1
                if size > len(shingles):
                    continue
                if length not in prints:
                    prints[length] = np.packbits(sums[size:] - sums[:-size] > 0, axis=1)
                items, blocks, near = self.sizes[length]
                starts = _windows_over(np.array(shared), size, len(shingles))
                windows = prints[length][starts]
                close = near[np.arange(BLOCKS), windows, i].any(axis=1)
                close &= self.distance[windows ^ blocks[i]].sum(axis=1) <= self.radius
                name, counts, _ = items[i]
                for start in starts[close].tolist():
                    window = Counter(shingles[start : start + size])
                    common = (window & counts).total()
                    similarity = common / (2 * size - common)
                    if similarity >= threshold and similarity > best.get(name, (0,))[0]:
                        best[name] = (similarity, first + start, length)
        return best


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, threshold: float = 0.8, radius: int = 23
) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that occur in documents.

    Returns one row per document and item found: ``doc_id``, ``item_id``,
    ``similarity`` (weighted Jaccard of counted word shingles), ``start_word``
    and ``n_words`` of the most similar window, the first of equals.  Words are
    compared in lower case without punctuation.  Only windows that share a
    shingle with an item are fingerprinted, as no other can reach a positive
    ``threshold``.  Items with fewer words than a shingle, NULL or empty texts
    match nothing.  Items with a NULL id are found like others.

    ``radius`` is the largest number of differing fingerprint bits; at the
    default, a window with similarity 0.8 is missed about once in 100,000.
    """
    items = benchmark.select("item_id", "text").distinct()
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(part.collect(), shingle_words, radius))

        def search(texts: list[bytes], rows: pa.RecordBatch, shared=shared) -> dict:
            hits = [(row, i, *m) for row, t in enumerate(texts) for i, m in shared.value.matches(t.decode(), threshold).items()]
            row, item, similarity, start, length = map(list, zip(*hits)) if hits else ([],) * 5
            return {
                "doc_id": rows["doc_id"].take(pa.array(row, pa.int32())),
                "item_id": item,
                "similarity": similarity,
                "start_word": start,
                "n_words": length,
            }

        result = f"doc_id same; item_id {item_type}; similarity double; start_word bigint; n_words int"
        matches = map_texts(docs, search, result)
        found = matches if found is None else found.union(matches)
    return found
