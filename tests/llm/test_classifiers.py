"""Language and toxicity on held-out documents, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm import chains, queries
from curbside.llm.language import LanguageModel, fit_language_model, identify_languages
from curbside.llm.toxicity import EXACT, FUZZY, NONE, TermAutomaton, fit_toxicity_model, score_toxicity
from curbside.sources.tables import read_table

ODD = [None, "", "123 !?", "é", "word " * 30_000, "\"", "the cat sat", "½ 12 ² ⅷ"]


def _odd(spark):
    return spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(ODD)], "doc_id long, text string, score double")


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = queries.document_languages(spark, folder).join(read_table(spark, folder, "documents"), "doc_id").collect()
    assert len(rows) == read_table(spark, folder, "documents").count()
    held = [r for r in rows if r.held_out]
    assert 150 < len(held) < 350
    assert np.mean([r.lang_pred == r.lang for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_code_switched_text_keeps_word_languages(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    model = fit_language_model(docs)
    one, two = (docs.where((F.col("lang") == k) & (F.length("text") > 900)).first().text[:800] for k in ("de", "en"))
    assert model.predict([one + " " + two[:200], two + " " + one[:200]])[0] == ["de", "en"]


def test_odd_texts_have_a_language_or_none(spark, data_root):
    model = fit_language_model(read_table(spark, f"{data_root}/sf0.001", "documents"))
    got = {r.doc_id: r for r in identify_languages(_odd(spark), model).collect()}
    assert [got[i].lang_pred == "und" for i in range(len(ODD))] == [True, True, True, False, False, True, False, True]
    untrained = identify_languages(_odd(spark), LanguageModel([])).collect()
    assert {(r.lang_pred, r.score) for r in untrained} == {("und", 0.0)}
    assert fit_language_model(spark.createDataFrame([], "text string, lang string")).languages == []


def test_recursions_equal_enumeration():
    rng = np.random.default_rng(4)
    e, step, initial = rng.random((7, 3)), rng.random((3, 3)), rng.random(3)
    starts, lengths = np.array([0, 4]), np.array([4, 3])
    alpha, scale = chains.forward(e, starts, lengths, initial, step)
    share = chains.posteriors(alpha, chains.backward(e, starts, lengths, step))
    moves = np.zeros((3, 3))
    for start, length in zip(starts, lengths):
        total, labels = 0.0, np.zeros((length, 3))
        turns = np.zeros((3, 3))
        for path in np.ndindex(*[3] * length):
            weight = initial[path[0]] * np.prod([e[start + i, s] for i, s in enumerate(path)])
            weight *= np.prod([step[a, b] for a, b in zip(path, path[1:])])
            total += weight
            labels[range(length), path] += weight
            for a, b in zip(path, path[1:]):
                turns[a, b] += weight
        moves += turns / total
        assert np.isclose(scale[start : start + length].prod(), total)
        assert np.allclose(share[start : start + length], labels / total)
    beta = chains.backward(e, starts, lengths, step)
    assert np.allclose(chains.transition_counts(e, starts, alpha, beta, step), moves)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.97
    assert np.mean([r.toxic for r in rows if r.predicted]) > 0.95
    # Some documents with the label are junk: one word repeated, or a word list without any insult.
    assert np.mean([r.predicted for r in rows if r.toxic]) > 0.8


def test_odd_texts_and_missing_labels(spark):
    labels = spark.createDataFrame([(3, None), (0, 1), (99, 1)], "doc_id long, toxic int")
    for table in (labels, labels.where("false")):
        model = fit_toxicity_model(_odd(spark).select("doc_id", "text"), table)
        assert {r.score for r in score_toxicity(_odd(spark), model).collect()} == {0.5}


@pytest.mark.parametrize("word", ["grumbo", "grumbos", "grubmo", "grumb", "grimbo", "ggrumbo", "xrumbo", "grumxo", "grum", "grumboo", "zif", "zifo", "zof", "", "plain"])
def test_automaton_equals_edit_distance(word):
    """The terms are made-up words."""

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, c in enumerate(a, 1):
            last, row = row, [i]
            for j, d in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (c != d)))
        return row[-1]

    want = NONE
    for term in ("grumbo", "zif"):
        for n in range(len(word) + 1):
            if word[:n] == term:
                want = EXACT
            elif len(term) >= 5 and word[:1] == term[:1] and edits(word[1:n], term[1:]) <= 1:
                want = max(want, FUZZY)
    assert TermAutomaton(["grumbo", "zif"]).find([word]).tolist() == [want]
