"""Language of every word, and so of a text, by a linear-chain conditional random field.

A word speaks for a language through its affixes and inner letter groups (all
runs of one to four letters, with marks for its ends) and through the word
itself, as far as the training texts had it.  Learned transitions say how
readily writers change language, and forward-backward weighs both over the
whole text, so a text that quotes another language keeps its own.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm import chains
from curbside.llm.batches import map_texts
from curbside.llm.words import Coded

#: Words; signs such as ½ and ² count as letters here, so a word may have none.
LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
_FEATURES = 1 << 16
#: Longest training text, in characters.
_LONGEST = 20_000


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers (one row per kind) and where each word's columns start.

    The number ``_FEATURES`` stands for no feature.
    """
    data = np.frombuffer((" " + " ".join(words) + "    ").encode(), np.uint8)
    gap = data == 32
    size = len(data) - 4
    rows, number, inner = [], np.zeros(size, np.uint32), np.zeros(size, bool)
    for n in range(4):
        if n > 1:
            inner |= gap[n - 1 : n - 1 + size]
        number = (number * np.uint32(0x01000193)) ^ (data[n : n + size] + np.uint32(n << 8))
        rows.append(np.where(inner, _FEATURES, (number * np.uint32(0x9E3779B1)) >> np.uint32(16)))
    starts = np.flatnonzero(gap[:size])[: len(words)]
    whole = np.full(size, _FEATURES, np.int64)
    whole[starts] = [zlib.crc32(w.encode()) % _FEATURES for w in words]
    return np.array([*rows, whole], np.int64), starts


class LanguageModel:
    """Weights of word features and transitions for each language."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((_FEATURES + 1, len(languages)))
        self.moves = np.zeros((len(languages), len(languages)))

    def potentials(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        weights = self.weights.astype(np.float32)
        total = sum(weights[row] for row in features)
        scores = np.add.reduceat(total, starts, axis=0)
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)).astype(np.float64)

    def fit(self, texts: dict[str, list[str]], words: int = 100_000, rounds: int = 25, run: int = 12, length: int = 120) -> None:
        """Learn from chains that change language every ``run`` words or so, as mixed texts do."""
        rng = np.random.default_rng(0)
        found = {k: [w for t in v if (w := LETTERS.findall(t.lower()))] for k, v in texts.items()}
        chain: list[str] = []
        labels: list[int] = []
        while len(chain) < words:
            label = int(rng.integers(len(self.languages)))
            source = found[self.languages[label]]
            text = source[rng.integers(len(source))]
            at = int(rng.integers(len(text)))
            part = text[at : at + 1 + int(rng.geometric(1 / run))]
            chain += part
            labels += [label] * len(part)
        coded = Coded([" ".join(chain)], LETTERS)
        features, columns = word_features(coded.distinct)
        owner = np.searchsorted(columns, np.arange(features.shape[1]), side="right") - 1
        starts = np.arange(0, len(chain), length)
        lengths = np.minimum(length, len(chain) - starts)
        k = len(self.languages)
        truth = np.eye(k)[labels]
        inside = np.arange(1, len(chain))[np.arange(1, len(chain)) % length > 0]
        moved = truth[inside - 1].T @ truth[inside]
        squares = np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)
        for _ in range(rounds):
            e = self.potentials(features, columns)[coded.codes]
            step = np.exp(self.moves)
            alpha, _ = chains.forward(e, starts, lengths, np.ones(k), step)
            beta = chains.backward(e, starts, lengths, step)
            off = truth - chains.posteriors(alpha, beta)
            by_word = np.array([np.bincount(coded.codes, c, len(coded.distinct)) for c in off.T])
            slope = np.array([sum(np.bincount(row, c[owner], _FEATURES + 1) for row in features) for c in by_word]).T
            turns = moved - chains.transition_counts(e, starts, alpha, beta, step)
            for value, change, total in ((self.weights, slope - 0.1 * self.weights, squares[0]), (self.moves, turns - self.moves, squares[1])):
                total += change**2
                value += 0.3 * change / np.sqrt(total)
            self.weights[_FEATURES] = 0

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language that most of each text's words speak for, and their mean share."""
        coded = Coded(texts, LETTERS)
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        spelled = np.array([w[0].isalpha() or any(map(str.isalpha, w)) for w in coded.distinct], bool)
        before = np.concatenate([[0], np.cumsum(spelled[coded.codes])])
        full = np.flatnonzero(before[coded.starts + coded.lengths] > before[coded.starts])
        if not self.languages or not len(full):
            return names, scores
        e = self.potentials(*word_features(coded.distinct))[coded.codes]
        starts, lengths, step = coded.starts[full], coded.lengths[full], np.exp(self.moves)
        alpha, _ = chains.forward(e, starts, lengths, np.ones(len(self.languages)), step)
        share = np.add.reduceat(chains.posteriors(alpha, chains.backward(e, starts, lengths, step)), starts, axis=0)
        share /= lengths[:, None]
        for row, best in zip(full.tolist(), share.argmax(axis=1).tolist()):
            names[row] = self.languages[best]
        scores[full] = np.clip(share.max(axis=1), 0, 1)
        return names, scores


def fit_language_model(labelled: DataFrame, per_language: int = 300) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a sample of about ``per_language`` texts for each language.

    Rows with a NULL language, no letters or over 20,000 characters are passed over.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") <= _LONGEST)).select("lang", "text")
    usable = usable.where(F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = {lang: min(1.0, per_language / n) for lang, n in counts.items()}
    texts: dict[str, list[str]] = {}
    if share:
        for lang, text in sorted(set(map(tuple, usable.sampleBy("lang", share, seed=7).collect()))):
            if LETTERS.search(text):
                texts.setdefault(lang, []).append(text)
    model = LanguageModel(sorted(texts))
    if len(texts) > 1:
        model.fit(texts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every document: ``doc_id``, ``lang_pred``, ``score`` (0 to 1).

    ``und`` with score zero stands for texts that are NULL or have no letter,
    or for every text if the model has learned no language.  Rows that repeat
    are judged each on its own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[bytes], part: pa.RecordBatch) -> dict:
        names, scores = shared.value.predict([t.decode() for t in texts])
        return {"doc_id": part["doc_id"], "lang_pred": names, "score": scores}

    return map_texts(docs, predict, "doc_id same; lang_pred string; score double")
