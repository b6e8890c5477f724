"""Exact and near duplicates against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from curbside.llm import batches, exact_dedup, simhash_dedup
from curbside.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def _docs(spark, texts):
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, recipe int")


def _texts():
    rng = random.Random(5)
    long = " ".join(rng.choices(WORDS, k=30_000))
    base = [" ".join(rng.choices(WORDS, k=rng.randint(1, 300))) for _ in range(40)]
    odd = [None, "", " \n\t", "é", "é ", "É", "a b", "ab", "a  b", " ", long, long.replace(" ", "\n"), long[:-1] + "x"]
    return base + base[:7] + [t + " " for t in base[3:9]] + odd


@pytest.mark.parametrize("digest_bytes", [1, 16])
def test_exact_duplicates_equal_brute_force(spark, digest_bytes):
    texts = _texts() if digest_bytes > 1 else ["a", "b ", "b", None]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(_docs(spark, texts), digest_bytes).collect()}
    bare = [(t or "").translate({c: None for c in (32, *range(9, 14))}) for t in texts]
    assert len(got) == len(texts)
    for i, t in enumerate(bare):
        group = [j for j, u in enumerate(bare) if u == t]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        want = (keep, len(group), keep == i, hashlib.sha256(t.encode()).hexdigest())
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want


def test_chunks_rejoin_and_resynchronise():
    rng = random.Random(1)
    data = bytes(rng.choices(range(97, 123), k=200_000))
    chunks = exact_dedup.cut_chunks(data)
    assert b"".join(chunks) == data and max(map(len, chunks)) <= exact_dedup.MAX_CHUNK
    assert len(set(exact_dedup.cut_chunks(b"new start " + data)) & set(chunks)) > 0.9 * len(chunks)
    assert exact_dedup.cut_chunks(b"") == [b""]


def _fingerprint(text, k):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(prints, distance):
    root = list(range(len(prints)))
    for _ in root:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_near_duplicates_equal_brute_force(spark, distance):
    rng = random.Random(3)
    base = [rng.choices(WORDS, k=150) for _ in range(6)]
    texts = [None, "", "One", "one", "one two", "ONE  two\n", "É", "é"]
    for words in base:
        for _ in range(9):
            copy = list(words)
            copy[rng.randrange(150)] = "Changed"
            texts.append(" ".join(copy))
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(_docs(spark, texts), 3, distance).collect()}
    prints = [_fingerprint(t, 3) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == _roots(prints, distance)


def test_golay_keys_meet_within_two_bits():
    rng = np.random.default_rng(7)
    a = rng.integers(0, 1 << 63, 4000, dtype=np.uint64) * np.uint64(2)
    flips = rng.integers(0, 64, (2, 4000)).astype(np.uint64)
    b = a ^ (np.uint64(1) << flips[0]) ^ (np.uint64(1) << flips[1])
    for x, y in zip(simhash_dedup.golay_keys(a), simhash_dedup.golay_keys(b)):
        assert set(x.tolist()) & set(y.tolist())


@pytest.mark.parametrize("distance", [1, 2])
def test_crowded_keys_keep_their_links(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash_dedup, "PAIRED", 3)
    rng = random.Random(9)
    prints = sorted({0, *(sum(1 << b for b in rng.sample(range(12), 3)) for _ in range(60)), 1 << 63, 3 << 62})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash_dedup._fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), distance)
    found = {r.node: r.root for r in connected_components(links).collect()}
    groups = {}
    for p, r in zip(signed, _roots(prints, distance)):
        groups.setdefault(r, set()).add(p)
    assert {frozenset(g) for g in groups.values()} == {
        frozenset(p for p in signed if found.get(p, p) == r) for r in {found.get(p, p) for p in signed}
    }


@pytest.mark.parametrize("large", [1, 4, 1_000])
def test_large_groups_join_like_others(spark, monkeypatch, large):
    monkeypatch.setattr(batches, "LARGE_GROUPS", large)
    texts = ["the same text", *["the same  text"] * 30, *(f"text {i % 9}" for i in range(20)), None, "", " "]
    exact = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(_docs(spark, texts)).collect()}
    near = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(_docs(spark, texts)).collect()}
    bare = ["".join((t or "").split()) for t in texts]
    assert {i: size for i, (_, size) in exact.items()} == {i: bare.count(t) for i, t in enumerate(bare)}
    assert {i: near[i] for i in near} == dict(enumerate(_roots([_fingerprint(t, 3) for t in texts], 2)))


def test_repeated_rows_share_their_decision(spark):
    docs = _docs(spark, ["one text", "one  text", "another"])
    rows = exact_dedup.exact_duplicates(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in rows) == [(0, 1, 4)] * 2 + [(1, 1, 4)] * 2 + [(2, 2, 2)] * 2
    assert simhash_dedup.near_duplicates(docs.union(docs)).where("component_id = 0").count() == 4


def test_empty_table(spark):
    none = _docs(spark, ["a"]).where("false")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 501), (501, 501)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 301)}, 501: 500}
