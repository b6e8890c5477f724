"""Likelihood of texts under a hidden Markov model of their words.

The model passes from state to state and emits a symbol in each: a frequent
word, the end of the text, or a class of rarer words told by their last
letters.  A rare word then has its share of its class, from counts over the
whole training corpus.  Baum-Welch training adds up expected counts of all
texts, task by task, and scoring runs the exact forward recursion.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm import chains
from curbside.llm.batches import map_texts, stored

#: Classes of rare words; the symbol before the first class is the end of a text.
CLASSES = 256
#: Words after which training starts a new chain.  Scoring never cuts a text.
_TRAINING_CHAIN = 256
END = b"\n"  # no word can hold a line feed


def tokens(text: bytes) -> list[bytes]:
    """Words at ASCII white space without ASCII case, then the end."""
    return [*text.lower().split(), END]


def _class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % CLASSES


class _Symbols(dict):
    """Symbols of frequent words; any other word has that of its class."""

    def __missing__(self, word: bytes) -> int:
        return 1 + _class(word)


class HiddenMarkov:
    """Initial, transition and emission probabilities over symbols."""

    def __init__(self, frequent: list[bytes], states: int, share: np.ndarray):
        self.symbols = _Symbols({w: CLASSES + 1 + i for i, w in enumerate(w for w in frequent if w != END)})
        self.symbols[END] = 0
        size = CLASSES + len(self.symbols)
        noise = np.random.default_rng(3).uniform(0.5, 1.5, (states, size))
        self.emission = noise * (share[:size] + 1e-9)
        self.emission /= self.emission.sum(axis=1, keepdims=True)
        self.initial = np.full(states, 1 / states)
        self.moves = (np.eye(states) * 4 + 1) / (states + 4)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
        """Symbols of all texts, where each text starts, its length, and its words without a symbol of their own."""
        codes, lengths, others = [], [], []
        symbol = self.symbols.__getitem__
        for text in texts:
            words = tokens(text)
            found = np.array(list(map(symbol, words)), np.int32)
            others.append([words[i] for i in np.flatnonzero((found > 0) & (found <= CLASSES)).tolist()])
            codes.append(found)
            lengths.append(len(found))
        sizes = np.array(lengths, np.int64)
        return np.concatenate(codes), np.cumsum(sizes) - sizes, sizes, others

    def expected_counts(self, texts: list[bytes]) -> np.ndarray:
        """Baum-Welch counts in one row per state: of starts, of moves to each state, of each symbol."""
        codes, starts, lengths, _ = self.encode(texts)
        cuts = np.concatenate([np.arange(s, s + n, _TRAINING_CHAIN) for s, n in zip(starts, lengths)])
        sizes = np.diff(np.append(cuts, len(codes)))
        e, moves = self.emission.T.astype(np.float32)[codes], self.moves.astype(np.float32)
        initial = np.where(np.isin(cuts, starts)[:, None], self.initial, 1 / len(self.initial)).astype(np.float32)
        alpha, _ = chains.forward(e, cuts, sizes, initial[np.argsort(-sizes, kind="stable")], moves)
        beta = chains.backward(e, cuts, sizes, moves)
        share = chains.posteriors(alpha, beta)
        emitted = [np.bincount(codes, s, self.emission.shape[1]) for s in share.T]
        return np.column_stack((share[starts].sum(axis=0), chains.transition_counts(e, cuts, alpha, beta, moves), emitted))

    def update(self, counts: np.ndarray) -> None:
        """Set all probabilities from expected counts, none of them to zero."""
        k = len(self.initial)
        total = counts[:, k + 1 :].sum(axis=0)
        self.initial = (counts[:, 0] + 1) / (counts[:, 0] + 1).sum()
        self.moves = (counts[:, 1 : k + 1] + 1) / (counts[:, 1 : k + 1] + 1).sum(axis=1, keepdims=True)
        smooth = counts[:, k + 1 :] + (total + 1) / (total + 1).sum() * 50
        self.emission = smooth / smooth.sum(axis=1, keepdims=True)

    def log_likelihood(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 probability of the symbols of each text, over all ways through the states."""
        _, scale = chains.forward(self.emission.T[codes], starts, lengths, self.initial, self.moves)
        return np.add.reduceat(np.log10(scale), starts)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Number of times each token stands in ``docs``: ``token`` (binary), ``n``."""

    def count(texts: list[bytes], _: pa.RecordBatch) -> dict:
        found: Counter = Counter()
        for text in texts:
            found.update(tokens(text))
        return {"token": list(found), "n": list(found.values())}

    return map_texts(docs, count, "token binary; n bigint", keys={}).groupBy("token").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, words: int) -> dict[bytes, int]:
    """The end, then at most ``words`` of the most frequent words with their counts.

    The number of words at each level of frequency tells where to stop, so the driver gets no others.
    """
    level = F.floor(F.log2("n") * 8)
    least, room = None, words
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            break
        least = r.level
    often = F.lit(False) if least is None else level >= least
    found = [(bytes(r.token), r.n) for r in counts.where((F.col("token") == F.lit(END)) | often).collect()]
    return dict(sorted(found, key=lambda word: (word[0] != END, -word[1], word[0])))


def _baum_welch(docs: DataFrame, model: HiddenMarkov) -> None:
    """One round over all texts of ``docs``; expected counts meet state by state."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    total: list[np.ndarray] = []

    def expect(texts: list[bytes], _: pa.RecordBatch) -> dict:
        counts = shared.value.expected_counts(texts)
        total[:] = [counts + total[0]] if total else [counts]
        return {"state": [], "place": [], "n": []}

    def finish() -> dict:
        counts = total.pop() if total else np.zeros((0, 0))
        state, place = np.nonzero(counts)
        return {"state": state.astype(np.int32), "place": place.astype(np.int32), "n": counts[state, place]}

    rows = map_texts(docs, expect, "state int; place int; n double", keys={}, finish=finish)
    sums = rows.groupBy("state", "place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(model.initial), 1 + len(model.initial) + model.emission.shape[1]))
    counts[sums["state"], sums["place"]] = sums["n"]
    model.update(counts)


def score_texts(
    docs: DataFrame,
    training: DataFrame,
    states: int = 8,
    symbol_words: int = 20_000,
    frequent_words: int = 200_000,
    sample: int = 400,
    rounds: int = 2,
) -> DataFrame:
    """Score every text of ``docs`` with a model learned from all texts of ``training``.

    Training begins with ten rounds over about ``sample`` texts of at most
    20,000 characters, which only set the states apart; ``rounds`` rounds over
    the whole of ``training`` follow.  The most frequent ``symbol_words`` words
    get a symbol of their own.  Every task knows the counts of ``frequent_words``
    words; those of all others are joined, so each word is scored by its count.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (with the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability from single-token counts, with one added to each) and
    ``score`` (the model's).  NULL and empty texts are an end alone.  Other
    columns are ignored.
    """
    training = training.select("text")
    counts = stored(count_tokens(training))
    size, all_tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = _frequent(counts, frequent_words)
    top = list(frequent.items())[: max(1, symbol_words)]
    # Words without a symbol by class: how many tokens and how many distinct ones.
    word_class = F.crc32(F.when(F.length("token") > 3, F.expr("substring(token, -3)")).otherwise(F.col("token"))) % CLASSES
    in_classes = np.zeros((CLASSES, 2))
    for r in counts.groupBy(word_class.cast("int").alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        in_classes[r.c] = r.n, r.v
    for word, n in top:
        in_classes[_class(word)] -= n, 1
    share = np.concatenate(([frequent.get(END, 0)], in_classes[:, 0], [n for w, n in top if w != END])) + 0.5
    model = HiddenMarkov([w for w, _ in top], states, share / share.sum())
    rows = training.where(F.length("text") <= 20_000)
    number = rows.count()
    texts = [r.text.encode() for r in rows.sample(min(1.0, sample / number), seed=5).collect()] if number else []
    for _ in range(10 if texts else 0):
        model.update(model.expected_counts(texts))
    for _ in range(rounds if all_tokens else 0):
        _baum_welch(training, model)

    weights = {word: float(np.log10(n + 1)) for word, n in frequent.items()}
    by_symbol = np.zeros(model.emission.shape[1])
    by_symbol[[model.symbols[w] for w, _ in top]] = [weights[w] for w, _ in top]
    class_size = np.log10(in_classes.sum(axis=1) + 1)
    shared = docs.sparkSession.sparkContext.broadcast((model, weights, by_symbol, class_size))

    def score(texts: list[bytes], part: pa.RecordBatch) -> dict:
        model, weights, by_symbol, class_size = shared.value
        codes, starts, lengths, others = model.encode(texts)
        inner = np.array([sum(weights.get(w, 0.0) for w in words) for words in others])
        in_class = np.concatenate(([0.0], class_size, np.zeros(len(by_symbol) - CLASSES - 1)))
        return {
            "doc_id": part["doc_id"],
            "row": part["row"],
            "n_tokens": lengths,
            "symbols": model.log_likelihood(codes, starts, lengths) - np.add.reduceat(in_class[codes], starts) + inner,
            "often": np.add.reduceat(by_symbol[codes], starts) + inner,
            "rare": [[w for w in words if w not in weights] for words in others],
        }

    # A row's number ties its rare words to it again; the stored table keeps it fixed.
    keys = {"doc_id": F.col("doc_id"), "row": F.monotonically_increasing_id()}
    result = "doc_id same; row bigint; n_tokens bigint; symbols double; often double; rare array<binary>"
    scored = stored(map_texts(docs, score, result, keys=keys))
    found = scored.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count("*").alias("k"))
    seen = found.join(counts, "token").groupBy("row").agg(
        F.sum(F.col("k") * F.log10(F.col("n") + 1)).alias("logs"), F.sum("k").alias("seen")
    )
    logs, seen_rare = F.coalesce("logs", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    end_known = F.lit(0 if all_tokens else 1)  # without training texts not even the end is known
    whole = F.log10(F.lit(float(all_tokens + size + 1)))
    return scored.join(seen, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.size("rare") + seen_rare - end_known).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("often") + logs - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("symbols") + logs).alias("score"),
    )
