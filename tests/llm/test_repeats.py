"""Removal of repeated passages against brute force; all texts are made up."""

from __future__ import annotations

import random
import time

import pytest

from curbside.llm import repeats


def _texts():
    rng = random.Random(8)

    def fresh(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    passage, line = fresh(700), fresh(150)
    texts = [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "d" * 900, "xyz" * 300]
    texts += [fresh(rng.randint(0, 400)) + passage[a : a + n] + fresh(300) for a, n in ((0, 700), (0, 700), (30, 400), (350, 350), (300, 190), (5, 205))]
    texts += [fresh(200) + line + fresh(200) for _ in range(12)]
    texts += [texts[8], texts[9][:500] + "!" + texts[9][500:], fresh(3000), passage + passage]
    return texts


def _brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for t in data:
        for i in range(len(t) - 199):
            seen[t[i : i + 200]] = seen.get(t[i : i + 200], 0) + 1
    result = []
    for t in data:
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result.append((len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return result


@pytest.mark.parametrize("largest", [5000, 1])
def test_removal_equals_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(repeats, "LARGEST_BUCKET", largest)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    want = _brute(texts)
    assert [got[i] for i in range(len(texts))] == want
    assert sum(w[1] > 0 for w in want) > 8


def test_long_text_is_cut_into_blocks(monkeypatch):
    rng = random.Random(1)
    data = bytes(rng.choices(range(256), k=5000))
    whole = list(repeats.stretches(data))
    assert [s[0] for s in whole] == [0, *(a + n for a, n, *_ in whole)][:-1] and sum(s[1] for s in whole) == 4801
    monkeypatch.setattr(repeats, "_STEP", 1000)
    parts = list(repeats.stretches(data))
    assert sum(s[1] for s in parts) == 4801 and {s[2:] for s in parts} == {s[2:] for s in whole}


def test_repeated_rows_and_an_empty_table(spark):
    text = "".join(random.Random(3).choices("abcdef", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[:100])], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeats.remove_repeats(docs).collect()) == [0, 300, 300]
    assert repeats.remove_repeats(docs.where("false")).count() == 0


def test_no_shuffle_files_stay_behind_stored_steps(spark):
    def files():
        every = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = {every.apply(i).getName() for i in range(every.size())}
        return {n for n in names if n.startswith("shuffle_")}

    docs = spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string")
    before = files()
    repeats.remove_repeats(docs)
    until = time.monotonic() + 10
    while files() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not files() - before
