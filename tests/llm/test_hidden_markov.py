"""Language-model scores against direct counting, and on held-out texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from curbside.llm import queries
from curbside.llm.hidden_markov import CLASSES, END, HiddenMarkov, score_texts
from curbside.sources.tables import read_table


def _tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*lower.encode().split(), END]


@pytest.mark.parametrize("frequent", [200_000, 3])
def test_counts_and_base_score_equal_direct_counting(spark, frequent):
    train = ["the cat sat on the mat", "The dog É é", None, "", "a b c a b c\tx1 x2 x3"]
    texts = [*train, "the unseen É words\x0bcat", " ", "UNSEEN unseen"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = score_texts(docs, docs.where("doc_id < 5"), symbol_words=2, frequent_words=frequent).collect()
    count = Counter(w for t in train for w in _tokens(t))
    total, size = sum(count.values()), len(count)
    assert len(rows) == len(texts)
    for r in rows:
        words = _tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in count for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (total + size + 1)) for w in words), abs_tol=1e-9)
        assert r.score < 0


def test_symbols_form_a_distribution():
    model = HiddenMarkov([END, b"a", b"b"], 3, np.full(CLASSES + 3, 1 / (CLASSES + 3)))
    for _ in range(3):
        model.update(model.expected_counts([b"a b a b c", b"", b"b a " * 400]))
    assert np.allclose(model.emission.sum(axis=1), 1) and np.allclose(model.moves.sum(axis=1), 1)
    codes, starts, lengths, others = model.encode([b"a c"])
    assert others == [[b"c"]] and lengths.tolist() == [3]
    likely = model.initial * model.emission[:, codes[0]]
    for c in codes[1:]:
        likely = likely @ model.moves * model.emission[:, c]
    assert np.isclose(model.log_likelihood(codes, starts, lengths)[0], np.log10(likely.sum()))


def test_held_out_texts_are_likelier_than_by_single_words(spark, data_root):
    rows = queries.language_model_scores(spark, f"{data_root}/sf0.01").where("held_out").collect()
    assert len(rows) > 80
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) * 0.97
    assert np.mean([r.score > r.base_score for r in rows]) > 0.9


def test_no_training_texts(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents").limit(3)
    rows = score_texts(docs, docs.where("false")).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in rows] == [(0, 0, 0.0)] * 3
    assert score_texts(docs.where("false"), docs).count() == 0
