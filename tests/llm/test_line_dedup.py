"""Line removal against comparing all lines; all texts are made up."""

from __future__ import annotations

import random

import pytest

from curbside.llm import line_dedup
from curbside.llm.line_dedup import repeated_lines


def test_equals_comparison_of_all_lines(spark):
    rng = random.Random(6)
    words = [f"w{min(rng.randrange(60), rng.randrange(60))}" for _ in range(300)]
    lines = [" ".join(rng.choices(words, k=rng.randint(3, 14))) for _ in range(60)]
    for line in lines[:40]:
        part = line.split()
        part[rng.randrange(len(part))] = "Other"
        lines.append(" ".join(part))
    lines += [" ".join(rng.choices(words[:12], k=rng.randint(1, 4))) for _ in range(40)]
    lines += ["All rights reserved.", "all  rights reserved.", "reserved. all rights", "end", "END end", "all rights"]
    lines += ["", "  ", "a b c d e", " A b  c d e\t", "é é é é é", *lines[:9]]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)] + [None, "", lines[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, place string")
    got = {(r.doc_id, r.line_no): (r.match_doc_id, r.match_line_no) for r in repeated_lines(docs).collect()}
    placed = [((d, n), line.split(), set(line.lower().split())) for d, t in enumerate(texts) for n, line in enumerate((t or "").split("\n"))]
    placed = [(p, s) for p, w, s in placed if w]
    want = {}
    for i, (place, own) in enumerate(placed):
        earlier = [p for p, s in placed[:i] if len(own & s) >= 0.8 * len(own | s) - 1e-9]
        if earlier:
            want[place] = earlier[0]
    assert got == want and len(want) > 20
    assert sum(len(own) < 5 for place, own in placed if place in want) > 10
    assert repeated_lines(docs.where("false")).count() == 0


@pytest.mark.parametrize("threshold", [0.45, 0.65])
def test_other_thresholds(spark, threshold):
    rng = random.Random(7)
    lines = [" ".join(f"w{rng.randrange(12)}" for _ in range(rng.randint(1, 12))) for _ in range(90)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sets = [set(line.split()) for line in lines]
    alike = lambda a, b: len(a & b) >= threshold * len(a | b) - 1e-9
    want = {i: next(j for j in range(i) if alike(own, sets[j])) for i, own in enumerate(sets) if any(alike(own, s) for s in sets[:i])}
    assert {r.doc_id: r.match_doc_id for r in repeated_lines(docs, threshold).collect()} == want


def test_lines_with_one_rare_word_in_common_are_not_compared(spark, monkeypatch):
    lines = [" ".join(["rare", *(f"w{i}x{n}" for n in range(9))]) for i in range(40)]
    compared = []
    matches = line_dedup._matches
    monkeypatch.setattr(line_dedup, "_matches", lambda pairs, *rest: compared.append(pairs.count()) or matches(pairs, *rest))
    docs = spark.createDataFrame([(0, "\n".join([*lines, lines[0] + " more"]))], "doc_id long, text string")
    assert [(r.line_no, r.match_line_no) for r in repeated_lines(docs).collect()] == [(40, 0)]
    assert sum(compared) < 5


def test_runs_of_common_words_are_longer_and_lose_no_similar_line(spark):
    rng = random.Random(8)
    names = [f"w{n}" for n in range(40)]
    lines = [" ".join(rng.sample(names, rng.randint(8, 20))) for _ in range(300)]
    lines += [" ".join(w for w in line.split() if rng.random() > 0.1) + " new" for line in lines[:60]]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sets = [set(line.split()) for line in lines]
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b) - 1e-9
    want = {i: next(j for j in range(i) if alike(own, sets[j])) for i, own in enumerate(sets) if any(alike(own, s) for s in sets[:i])}
    assert {r.doc_id: r.match_doc_id for r in repeated_lines(docs).collect()} == want and len(want) > 20


def test_lines_of_a_large_group_that_are_not_similar_are_not_compared_in_full(spark, monkeypatch):
    rng = random.Random(9)
    names = [f"w{n}" for n in range(70)]
    lines = []
    for i in range(120):
        # Variants of one line, each with 5 words of its own: any two differ in up to 20 words, where 15 may differ.
        own = set(rng.sample(range(70), 5))
        lines.append(" ".join(f"x{i}y{n}" if n in own else name for n, name in enumerate(names)))
    compared = []
    matches = line_dedup._matches
    monkeypatch.setattr(line_dedup, "_matches", lambda pairs, *rest: compared.append(pairs.count()) or matches(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sets = [set(line.split()) for line in lines]
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b) - 1e-9
    want = {i: next(j for j in range(i) if alike(own, sets[j])) for i, own in enumerate(sets) if any(alike(own, s) for s in sets[:i])}
    assert {r.doc_id: r.match_doc_id for r in repeated_lines(docs).collect()} == want
    assert compared[1] < 120 * 119 / 2 / 5
