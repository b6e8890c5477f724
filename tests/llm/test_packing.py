"""Packing against direct tokenization and an exact round trip."""

from __future__ import annotations

import os

import numpy as np
import pytest

from curbside.llm.packing import pack_documents, piece_lengths

TEXTS = [None, "", " ", "Plain words, it's 12 o'clock.", "é́  x y\x1cz\tq\n\nr", "<|endoftext|> inside", "x<|endoftext|><|startoftext|>'s <|ENDOFTEXT|> <|endoftext|", "word " * 5000, "İstanbul ΣΑΣ ς. K. don't., x., a.b, É, e\u0301. ..., 7. q\u0301, I\u0307.", "a" * 9000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_rebuild_the_token_ids(spark, path):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")
    rows = pack_documents(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert all(p.length & (p.length - 1) == 0 and p.length <= 2048 and p.offset == 0 for p in pieces)
        assert all(p.doc_tokens == len(ids) for p in pieces)
    lengths = [r.length for r in sorted(rows, key=lambda r: r.sequence_id)]
    assert lengths == sorted(lengths)


def test_piece_lengths():
    assert piece_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]
    assert piece_lengths(1, 2048) == [1] and piece_lengths(2048, 2048) == [2048]


def test_empty_table_and_bad_length(spark, path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, path).count() == 0
    with pytest.raises(ValueError):
        pack_documents(none, path, sequence_length=1000)
