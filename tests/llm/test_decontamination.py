"""Benchmark search against comparing every window with every item; all texts are made up."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

from curbside.llm import decontamination
from curbside.llm.decontamination import ItemIndex, benchmark_matches


def _case():
    rng = random.Random(11)
    words = [f"{a}{b}o" for a in "bcdfglmnprst" for b in "aeiou"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([12, 25, 26, 40])))) for i in range(12)]
    items += [(90, None), (91, ""), (92, "too short"), (None, " ".join(words[:20]))]
    docs = [None, "", "too short", " ".join(rng.choices(words, k=3000))]
    for _, text in items[:12]:
        part = text.split()
        docs.append(" ".join(rng.choices(words, k=60) + part + rng.choices(words, k=9)))
        part[len(part) // 2] = "changed"
        docs.append(" ".join([*rng.choices(words, k=5), *part]).upper().replace(" ", ", "))
        docs.append(" ".join(part[:-1][: len(part) * 2 // 3] + rng.choices(words, k=50)))
    docs += [" ".join(words), docs[4], items[0][1] + " " + items[1][1] + " " + items[0][1]]
    return docs, items


def _brute(docs, items, threshold):
    found = {}
    for d, text in enumerate(docs):
        words = re.findall(r"\w+", (text or "").lower())
        for name, item in items:
            own = re.findall(r"\w+", (item or "").lower())
            if len(own) < 5:
                continue
            want = Counter(zip(*(own[i:] for i in range(5))))
            for at in range(len(words) - len(own) + 1):
                part = words[at : at + len(own)]
                got = Counter(zip(*(part[i:] for i in range(5))))
                score = (want & got).total() / (want | got).total()
                if score >= threshold and score > found.get((d, name), 0):
                    found[d, name] = score
    return found


def test_matches_equal_brute_force(spark, monkeypatch):
    docs, items = _case()
    want = _brute(docs, items, 0.6)
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    for at_once in (20_000, 5):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
        rows = benchmark_matches(table, bench, threshold=0.6, radius=30).collect()
        assert {(r.doc_id, r.item_id): r.similarity for r in rows} == want
        assert len(rows) == len(want) == 25


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two three four five six")], "item_id string, text string")
    assert benchmark_matches(docs, bench).count() == 1
    assert benchmark_matches(docs, bench.where("false")).count() == 0
    assert benchmark_matches(docs.where("false"), bench).count() == 0


def test_text_with_thousands_of_items_needs_little_memory():
    """Every fifth of 10,000 made-up items stands in one text."""
    rng = random.Random(8)
    items = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.choice([20, 30])))) for i in range(10_000)]
    index = ItemIndex(items, 5, 23)
    tracemalloc.start()
    found = index.matches(" ".join(text for _, text in items[::5]), 0.8)
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()
    assert set(found) == set(range(0, 10_000, 5))
