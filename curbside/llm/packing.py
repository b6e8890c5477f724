"""Pack documents into token sequences without crossing documents.

A document's tokens are cut into pieces whose lengths are powers of two: as
many full sequences as fit, then the binary digits of the rest.  Each piece is
a sequence of its own that needs no padding, and sequences of equal length
follow each other in the order of their numbers, ready to form batches.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import map_texts

#: Words whose ids a worker remembers.
CACHED_WORDS = 600_000


class WordTokenizer:
    """Token ids as little-endian 32-bit integers, found once per distinct word.

    For lower-case tokenizers that join no text across a space or line feed,
    take punctuation after a letter by itself, and mark the last token of a
    word with ``</w>``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Special tokens are cut out of the text as it is written; what looks like one after that is plain text.
        self.tokenizer.encode_special_tokens = True
        self.special = {t.content.encode(): np.uint32(i).tobytes() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.cut = re.compile(b"(" + b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + b")") if self.special else None
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode ``words``: those of letters in long lines, which costs half, the others one by one."""
        plain = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        for start in range(0, len(plain), 1000):
            part = plain[start : start + 1000]
            ids = self._ids([" ".join(part)])[0]
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) == len(part):
                data = ids.tobytes()
                self.known.update((w, data[4 * a : 4 * b]) for w, a, b in zip(part, [0, *ends], ends))
            else:  # a letter came apart when it was normalised
                others += part
        for start in range(0, len(others), 1000):
            part = others[start : start + 1000]
            self.known.update(zip(part, (ids.tobytes() for ids in self._ids(part))))

    def encode(self, text: bytes) -> bytes:
        if any(map(text.__contains__, self.special)):
            return b"".join(self.special.get(part) or self._encode_plain(part) for part in self.cut.split(text))
        return self._encode_plain(text)

    def _encode_plain(self, text: bytes) -> bytes:
        words = text.lower().replace(b"\n", b" ").decode().split(" ")
        known = self.known
        new = {w for w in set(words) if w not in known}
        if len(known) + 2 * len(new) > CACHED_WORDS:
            known.clear()
            new = set(words)
        if new:
            marked = [w for w in new if w[-1:] in (".", ",") and w[-2:-1].isalpha()]
            self._learn([w for w in (new.difference(marked) | {w[:-1] for w in marked} | {".", ","}) if w not in known])
            known.update((w, known[w[:-1]] + known[w[-1]]) for w in marked)
        return b"".join(map(known.__getitem__, words))


@lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a sum of powers of two, largest first, none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document into pieces and give each piece its place in a sequence.

    ``sequence_length`` is a power of two.  Returns one row per piece:
    ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens`` (with the
    end token), ``sequence_id``, ``offset`` in the sequence (0, as a piece fills
    its sequence).  No token is lost and no sequence is padded.  An empty or
    NULL text is its end token alone.  Rows that repeat a ``doc_id`` are packed
    each on its own, and other columns are ignored.
    """
    if sequence_length < 1 or sequence_length & (sequence_length - 1):
        raise ValueError("sequence_length must be a power of two")
    end = np.uint32(end_id).tobytes()

    def pieces(texts: list[bytes], part: pa.RecordBatch) -> dict:
        encode = _tokenizer(tokenizer_path).encode
        out: dict[str, list] = {k: [] for k in ("row", "start", "length", "ids", "doc_tokens")}
        for row, text in enumerate(texts):
            ids = encode(text) + end
            start = 0
            for length in piece_lengths(len(ids) // 4, sequence_length):
                for k, v in zip(out, (row, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4)):
                    out[k].append(v)
                start += length
        return out | {"doc_id": part["doc_id"].take(pa.array(out.pop("row"), pa.int32()))}

    cut = map_texts(docs, pieces, "doc_id same; start bigint; length bigint; ids binary; doc_tokens bigint")
    # The length's exponent leads the number, so equal lengths are neighbours; the rest is unique below 2**58.
    exponent = F.round(F.log2("length")).cast("long")
    number = F.shiftleft(exponent, 58) + F.monotonically_increasing_id()
    return cut.withColumns({"sequence_id": number, "offset": F.lit(0).cast("long")})
