"""Conversations as token ids for training a chat model, with a mask of the tokens to learn.

The role and the text of a message are encoded by themselves, and three ids that
no text can produce are put around them.  The same marks have a written form,
so a text that contains one is escaped and reads back unchanged.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.batches import map_texts

#: Written forms of the marks before a role, before a text and after it.
MARKS = ("<turn>", "<text>", "</turn>")
#: How the vocabulary's text is split before it is encoded.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MARK = re.compile(r"<(\\*)(turn>|text>|/turn>)")
_ESCAPED_MARK = re.compile(r"<\\(\\*)(turn>|text>|/turn>)")


def escape(text: str) -> str:
    """Put one backslash more into everything that looks like a mark."""
    return _MARK.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARK.sub(r"<\1\2", text)


@lru_cache(1)
def chat_encoding(vocabulary_path: str):
    """The byte-level vocabulary of a rank file, with the marks' ids behind it."""
    import tiktoken

    with open(vocabulary_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    free = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={m: free + i for i, m in enumerate(MARKS)})


def assemble(roles: list[np.ndarray], texts: list[np.ndarray], learned: np.ndarray, marks: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all messages in a row, the mask of those to learn, and where each message ends."""
    role_sizes, text_sizes = (np.array([len(x) for x in part], np.int64) for part in (roles, texts))
    ends = np.cumsum(role_sizes + text_sizes + 3)
    before_text = ends - text_sizes - 2
    before_role = before_text - role_sizes - 1
    total = int(ends[-1]) if len(ends) else 0
    free = np.ones(total, bool)
    ids = np.empty(total, np.uint32)
    for mark, places in zip(marks, (before_role, before_text, ends - 1)):
        ids[places], free[places] = mark, False
    ids[free] = np.concatenate([x for pair in zip(roles, texts) for x in pair]) if total else []
    # A step up where a learned text begins and down where it ends; an empty one has both in one place.
    steps = np.zeros(total + 1, np.int8)
    np.add.at(steps, before_text[learned] + 1, 1)
    np.add.at(steps, ends[learned] - 1, -1)
    return ids, np.cumsum(steps[:-1], dtype=np.int8), ends


def format_chats(messages: DataFrame, vocabulary_path: str, learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Encode messages (``conv_id``, ``turn``, ``role``, ``text``) as the token ids of their conversations.

    Returns one row per message: ``conv_id``, ``turn``, ``start`` (the
    conversation's ids before it), ``length``, ``ids`` (binary, little-endian
    unsigned 32-bit) and ``loss_mask`` (binary, a byte 1 for each id of a text by
    ``learned_roles``, else 0).  A conversation is its messages' ids in a row, and its
    rows stand together in one partition, in order.  Texts are encoded where they are
    read; only ids move.

    A NULL turn comes first; messages of one turn are taken by role and ids, repeats
    included.  A NULL role or text counts as empty, a NULL ``conv_id`` is a
    conversation too, other columns are ignored, and an empty table gives no rows.
    """

    def encode(texts: list[bytes], part: pa.RecordBatch) -> dict:
        encoding = chat_encoding(vocabulary_path)
        names = part["role"].to_pylist()

        def ids(text: str) -> np.ndarray:
            return encoding.encode_to_numpy(escape(text), disallowed_special=())

        found, mask, ends = assemble(
            [ids(n) for n in names],
            [ids(t.decode()) for t in texts],
            np.isin(np.array(names, object), learned_roles),
            [encoding._special_tokens[m] for m in MARKS],
        )
        spans = list(zip([0, *ends.tolist()], ends.tolist()))
        return {
            **{c: part[c] for c in ("conv_id", "turn", "role")},
            "length": [b - a for a, b in spans],
            "ids": [found[a:b].astype("<u4").tobytes() for a, b in spans],
            "loss_mask": [mask[a:b].tobytes() for a, b in spans],
        }

    keys = {"conv_id": F.col("conv_id"), "turn": F.col("turn"), "role": F.coalesce("role", F.lit(""))}
    encoded = map_texts(messages, encode, "conv_id same; turn same; role string; length long; ids binary; loss_mask binary", keys=keys)
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("ids")]
    # Sorted by itself, as the window goes where no one reads ``start``; it needs no other shuffle or sort.
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    earlier = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("length").over(earlier), F.lit(0))
    return ordered.select("conv_id", "turn", start.alias("start"), "length", "ids", "loss_mask")


def read_message(ids: bytes, loss_mask: bytes, vocabulary_path: str) -> tuple[str, str, str, str]:
    """Role, text, learned text and written form of a formatted message."""
    encoding = chat_encoding(vocabulary_path)
    numbers = np.frombuffer(ids, "<u4")

    def decode(part: np.ndarray) -> str:
        return encoding.decode_bytes(part.tolist()).decode()

    middle = int(np.flatnonzero(numbers == encoding._special_tokens[MARKS[1]])[0])
    learned = numbers[np.frombuffer(loss_mask, np.int8) == 1]
    role, text, learned_text = (unescape(decode(part)) for part in (numbers[1:middle], numbers[middle + 1 : -1], learned))
    return role, text, learned_text, decode(numbers)


def summarize_chats(chats: DataFrame, vocabulary_path: str) -> DataFrame:
    """Read the rows of ``format_chats`` back, as that function leaves them, one row per conversation.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text, each with a
    line feed), ``loss_chars`` and ``loss_sha256`` of the text to learn, and
    ``formatted_chars`` of the written form.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            rows = []
            for conversation, ids, mask in batch.itertuples(index=False, name=None):
                role, text, learned, written = read_message(ids, mask, vocabulary_path)
                if current is None or current[0] != conversation:
                    if current:
                        rows.append(_digests(current))
                    current = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(written)
            yield pd.DataFrame(rows, columns=names)
        if current:
            yield pd.DataFrame([_digests(current)], columns=names)

    kind = chats.schema["conv_id"].dataType
    result = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    rows = chats.select(F.col("conv_id").cast("string").alias("conv_id"), "ids", "loss_mask").mapInPandas(summarize, result)
    return rows.withColumn("conv_id", F.col("conv_id").cast(kind))


def _digests(row: list) -> list:
    return [x.hexdigest() if hasattr(x, "hexdigest") else x for x in row]
