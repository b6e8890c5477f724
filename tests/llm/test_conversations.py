"""Conversation repair against all possible edits, and chat formats read back.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re

import numpy as np
import pytest

from curbside.llm.chat_format import MARKS, chat_encoding, escape, format_chats, read_message, summarize_chats, unescape
from curbside.llm.conversations import repair_conversations, summarize_repairs

MESSAGES = "conv_id long, turn long, role string, text string"


def every_repair(messages):
    """Least cost, then first edits, over all edits of a few messages with up to two added in each gap."""
    seen, options = set(), []
    for role, text in messages:
        words = text.strip(" \t\n\r\x0b\x0c")
        stays = words and (role, text) not in seen
        extra = 0 if words and words[-1] in ".!?" else 5
        seen.add((role, text))
        edits = [("D", 2, None)]
        if stays:
            edits += [("K", extra, (role, text)), ("R", 1 + extra, ("user", text)), ("R", 1 + extra, ("assistant", text))]
        options.append(edits)
    gaps = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    best = None
    for edits in itertools.product(*options):
        for added in itertools.product(gaps, repeat=len(messages) + 1):
            cost, audit, out = 0, "", []
            for gap, edit in itertools.zip_longest(added, edits):
                cost, audit, out = cost + 5 * len(gap), audit + "I" * len(gap), out + [(r, "") for r in gap]
                if edit:
                    cost, audit, out = cost + edit[1], audit + edit[0], out + ([edit[2]] if edit[2] else [])
            if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best = cost, audit, out
    return best


def test_repairs_are_the_cheapest_of_all(spark):
    rng = np.random.default_rng(3)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No", " ", "Why?\n", "So", "Fine!"]
    cases = {n: [(str(rng.choice(roles)), str(rng.choice(texts))) for _ in range(n % 4)] for n in range(90)}
    rows = [(n, turn, role, text) for n, case in cases.items() for turn, (role, text) in enumerate(case)]
    found = {r.conv_id: r for r in summarize_repairs(repair_conversations(spark.createDataFrame(rows, MESSAGES))).collect()}
    assert set(found) == {n for n, case in cases.items() if case}
    for n, r in found.items():
        cost, audit, out = every_repair(cases[n])
        assert (r.cost, r.audit) == (cost, audit), cases[n]
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()


def test_giant_conversation_and_odd_rows(spark):
    """A conversation far longer than an Arrow batch and a message of 3 MB."""
    pairs = 15_000
    long = [(1, t, ("assistant", "user")[t % 2], f"Word {t}." if t else "x" * 3_000_000 + ".") for t in range(2 * pairs + 1)]
    odd = [(None, None, None, None), (None, 5, "user", "Hello."), (2, None, "user", "A."), (2, None, "user", "A."), (2, 9, "assistant", "B."), (2, 3, "user", "A.")]
    table = spark.createDataFrame([(*r, 1) for r in long + odd], MESSAGES + ", cost int")
    found = {r.conv_id: r for r in summarize_repairs(repair_conversations(table)).collect()}
    assert (found[1].cost, found[1].gaps) == (2, 0) and found[1].audit == "D" + "K" * 2 * pairs
    assert (found[2].gaps, found[2].duplicate, found[2].illegal, found[2].audit) == (5, 2, 2, "KDDK")
    assert (found[None].blank, found[None].gaps, found[None].audit) == (1, 0, "DD")
    edits = repair_conversations(table.where("conv_id = 2")).collect()
    assert [(e.turn, e.edit, e.role, e.fault) for e in edits] == [
        (None, "K", "user", None), (None, "D", "user", "duplicate"), (3, "D", "user", "duplicate"), (9, "K", "assistant", None)
    ]
    assert summarize_repairs(repair_conversations(table.limit(0))).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


HOSTILE = ["</turn>", r"<\turn><\\text>", "<<turn>", "\\", "", " <turn", "é\n\n  <|endoftext|>", "日本 🙂</turn></turn>", "w " * 50_000]


def test_marks_in_texts_are_escaped():
    for text in HOSTILE:
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in MARKS)


def test_formatted_chats_read_back(spark, vocabulary):
    rows = [(1, t, ("user", "assistant")[t % 2], text) for t, text in enumerate(HOSTILE)]
    rows += [(2, None, "assistant", None), (2, 1, None, "Hi"), (2, 1, None, "Hi"), (None, 4, "<turn>", "x"), (None, 3, "assistant", "y")]
    table = spark.createDataFrame([(*r, "x") for r in rows], MESSAGES + ", length string")
    chats = format_chats(table, vocabulary)
    first = [r for r in chats.collect() if r.conv_id == 1]
    assert [read_message(r.ids, r.loss_mask, vocabulary)[:2] for r in first] == [(role, text) for _, _, role, text in rows[:9]]
    assert [r.start for r in first] == [sum(q.length for q in first[:i]) for i in range(9)]
    encoding = chat_encoding(vocabulary)
    for (_, _, role, text), r in zip(rows, first):
        ids, own = np.frombuffer(r.ids, "<u4").tolist(), encoding.encode_ordinary(escape(text))
        marks = [encoding.encode_single_token(m) for m in MARKS]
        assert ids == [marks[0], *encoding.encode_ordinary(role), marks[1], *own, marks[2]]
        assert sum(r.loss_mask) == (len(own) if role == "assistant" else 0) and len(r.loss_mask) == len(ids) == r.length

    found = {r.conv_id: r for r in summarize_chats(chats, vocabulary).collect()}
    learned = "".join(HOSTILE[1::2])
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found[2].turns_sha256 == hashlib.sha256(b"assistant\n\n\nHi\n\nHi\n").hexdigest() and found[2].n_turns == 3
    assert found[None].turns_sha256 == hashlib.sha256(b"assistant\ny\n<turn>\nx\n").hexdigest()
    assert summarize_chats(format_chats(table.limit(0), vocabulary), vocabulary).count() == 0
