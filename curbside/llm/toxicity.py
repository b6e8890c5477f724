"""Toxicity of texts from a learned lexicon, misspellings included, and from what stands around its terms.

The lexicon comes from labelled texts: word beginnings that toxic texts share
and others lack.  It forms a trie; joined with Levenshtein automata, one for
each term, it becomes a single automaton that reads a word once and tells
whether it begins with a term, exactly or with one edit.  The words around
each match are scored too, as a report of an insult uses other words than the
insult, and quotation marks set it apart.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import map_texts
from curbside.llm.words import Coded

TOKEN = re.compile(r"\w+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
SHORTEST, LONGEST = 4, 12
#: Words on either side of a match that count as its context.
WINDOW = 4
#: Terms this long may be misspelled, but for their first letter.
FUZZY_FROM = 5
NONE, FUZZY, EXACT = 0, 1, 2


def without_copies(texts: list[str]) -> list[str]:
    """Leave out texts that share most of their eight lowest word-pair hashes with earlier ones."""
    seen: set[int] = set()
    kept = []
    for text in texts:
        words = text.lower().split()
        lowest = nsmallest(8, {zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])})
        if 2 * len(seen.intersection(lowest)) <= len(lowest):
            kept.append(text)
        seen.update(lowest)
    return kept


def learn_terms(toxic: list[str], other: list[str], odds: float = 20.0, doubt: float = 0.01) -> list[str]:
    """Word beginnings that toxic texts have ``odds`` times as often as others.

    They stand in so many toxic texts that chance would give less than
    ``doubt`` such terms in all.
    """

    def texts_with(texts: list[str]) -> Counter:
        found: Counter = Counter()
        for text in texts:
            words = set(TOKEN.findall(text.lower()))
            found.update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
        return found

    bad, good = texts_with(toxic), texts_with(other)
    scale = (len(other) + 1) / (len(toxic) + 1)
    least = math.log((len(bad) + 1) / doubt) / math.log(1 + scale)
    likely = {p for p, n in bad.items() if n >= least and n * scale >= odds * (good[p] + 0.5)}
    shortest = {p for p in likely if p[:-1] not in likely}
    longer: dict[str, list[str]] = {}
    for p in likely:
        longer.setdefault(p[:-1], []).append(p)
    terms = set()
    for term in shortest:  # as long as nearly all texts with it go on in the same way
        while (best := max(longer.get(term, ()), key=bad.__getitem__, default="")) and bad[best] >= 0.95 * bad[term]:
            term = best
        terms.add(term)
    return sorted(terms)


class TermAutomaton:
    """Finds words that begin with a term, or with a term changed by one edit."""

    def __init__(self, terms: list[str]):
        letters = sorted(set("".join(terms)))
        self.letter = np.zeros(0x110000, np.uint8 if len(letters) < 255 else np.uint16)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        trie: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}  # the number of edits that a term's last node allows
        for term in terms:
            node = 0
            for c in term:
                if c not in trie[node]:
                    trie[node][c] = len(trie)
                    trie.append({})
                node = trie[node][c]
            ends[node] = int(len(term) >= FUZZY_FROM)
        fuzzy = [False] * len(trie)  # whether some term below a node allows an edit
        for node in reversed(range(len(trie))):
            fuzzy[node] = ends.get(node, 0) > 0 or any(fuzzy[x] for x in trie[node].values())

        def settle(states: set[tuple[int, int]], found: int) -> tuple[frozenset, int]:
            """Add skipped letters, then note which terms are complete."""
            states = states | {(x, 1) for node, edits in states if not edits and node and fuzzy[node] for x in trie[node].values()}
            for node, edits in states:
                if edits <= ends.get(node, -1):
                    found = max(found, FUZZY if edits else EXACT)
            return (frozenset() if found == EXACT else frozenset(states)), found

        start = (frozenset({(0, 0)}), NONE)
        numbers, todo, table = {start: 0}, [start], []
        for states, found in todo:
            row = []
            for c in ["", *letters]:
                after = set()
                for node, edits in states:
                    if c in trie[node]:
                        after.add((trie[node][c], edits))
                    if not edits and node and fuzzy[node]:
                        after |= {(node, 1), *((x, 1) for x in trie[node].values())}
                state = settle(after, found) if found != EXACT else (states, found)
                if state not in numbers:
                    numbers[state] = len(numbers)
                    todo.append(state)
                row.append(numbers[state])
            table.append(row)
        self.table = np.array(table, np.int32)
        self.found = np.array([found for _, found in todo], np.int8)
        self.steps = max(map(len, terms), default=0) + 1

    def find(self, words: list[str]) -> np.ndarray:
        """``NONE``, ``FUZZY`` or ``EXACT`` for each word."""
        lengths = np.array([len(w) for w in words], np.int64)
        text = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        starts, state = np.cumsum(lengths) - lengths, np.zeros(len(words), np.int32)
        for step in range(self.steps):
            rows = np.flatnonzero(lengths > step)
            state[rows] = self.table[state[rows], text[starts[rows] + step]]
        return self.found[state]


class ToxicityModel:
    """A lexicon, scores of context words, and weights that join them to a probability."""

    def __init__(self, terms: list[str]):
        self.automaton = TermAutomaton(terms)
        self.context: dict[str, float] = {}
        self.weights = np.zeros(6)

    def _matches(self, coded: Coded) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of matches, their kinds, and the texts they stand in."""
        kinds = self.automaton.find(coded.distinct)[coded.codes]
        at = np.flatnonzero(kinds)
        return at, kinds[at], np.searchsorted(coded.starts + coded.lengths, at, side="right")

    @staticmethod
    def _around(coded: Coded, at: int, text: int) -> list[str]:
        first, last = coded.starts[text], coded.starts[text] + coded.lengths[text]
        near = [*range(max(first, at - WINDOW), at), *range(at + 1, min(last, at + WINDOW + 1))]
        return [coded.distinct[c] for c in coded.codes[near]]

    def features(self, texts: list[str]) -> np.ndarray:
        """For each text: 1, exact and misspelled matches (as logarithms), any match, quoted share, context score."""
        coded = Coded(texts, TOKEN)
        at, kinds, owner = self._matches(coded)
        size = len(texts)
        exact, fuzzy = np.bincount(owner[kinds == EXACT], minlength=size), np.bincount(owner[kinds == FUZZY], minlength=size)
        marks = np.array([w in QUOTES for w in coded.distinct], bool)[coded.codes]
        before = np.concatenate(([0], np.cumsum(marks)))
        quoted = (before[at] - before[coded.starts[owner]]) % 2
        context = [sum(self.context.get(w, 0.0) for w in self._around(coded, a, t)) for a, t in zip(at.tolist(), owner.tolist())]
        every = np.maximum(exact + fuzzy, 1)
        return np.column_stack((
            np.ones(size), np.log1p(exact), np.log1p(fuzzy), exact > 0,
            np.bincount(owner, quoted, size) / every, np.tanh(np.bincount(owner, context, size) / every),
        ))

    def fit(self, texts: list[str], toxic: np.ndarray) -> None:
        """Learn context scores from the words around matches, then the weights by Newton's method."""
        coded = Coded(texts, TOKEN)
        at, _, owner = self._matches(coded)
        near: tuple[Counter, Counter] = (Counter(), Counter())
        for a, t in zip(at.tolist(), owner.tolist()):
            near[int(toxic[t])].update(set(self._around(coded, a, t)))
        matches = [max(1, int((toxic[owner] == label).sum())) for label in (0, 1)]
        if min(map(len, near)):
            for word in near[0].keys() | near[1].keys():
                if near[0][word] + near[1][word] >= 20:
                    rates = [(near[label][word] + 1) / (matches[label] + 2) for label in (0, 1)]
                    self.context[word] = math.log(rates[1] / rates[0])
        x = self.features(texts)
        penalty = np.diag([0.01, *[0.3] * (x.shape[1] - 1)])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (toxic - p) - penalty @ self.weights
            self.weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 2500, longest: int = 20_000) -> ToxicityModel:
    """Learn from the texts of about ``per_label`` rows of ``labels`` with either value of ``toxic`` (0 or 1).

    The sample is drawn before the join with ``docs`` (by ``doc_id``), so only
    its texts move.  Rows with a NULL text or label, and texts over ``longest``
    characters, are passed over.
    """
    usable = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    chosen = usable.sampleBy("toxic", {k: min(1.0, per_label / n) for k, n in counts.items()}, seed=11) if counts else usable
    sample = docs.join(F.broadcast(chosen), "doc_id").where(F.length("text") <= longest).select("toxic", "text")
    rows = sorted(set(map(tuple, sample.collect())))
    texts = {label: without_copies([t for y, t in rows if y == label]) for label in (0, 1)}
    model = ToxicityModel(learn_terms(texts[1], texts[0]))
    if texts[0] and texts[1]:
        model.fit(texts[0] + texts[1], np.repeat([0, 1], [len(texts[0]), len(texts[1])]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every whole text: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on).

    NULL and empty texts get the score of a text without any lexicon term.
    With no labelled texts of both kinds every score is 0.5.  Rows that repeat
    are scored each on its own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[bytes], part: pa.RecordBatch) -> dict:
        scores = shared.value.score([t.decode() for t in texts])
        return {"doc_id": part["doc_id"], "score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return map_texts(docs, work, "doc_id same; score double; predicted int")
