"""The corpus pipeline on a small table with odd rows; all texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_name_and_keep_the_rest(spark, scratch):
    rng = random.Random(2)
    words = {"aa": [f"ka{i}lo" for i in range(300)], "bb": [f"ßu{i}me" for i in range(300)]}
    clean = [(lang, " ".join(rng.choices(words[lang], k=150))) for lang in words for _ in range(12)]
    item = " ".join(rng.choices(words["aa"], k=30))
    rows = [*clean, ("aa", None), ("aa", ""), (None, "12 34"), clean[0], ("aa", clean[1][1] + "\n"), ("aa", clean[5][1] + " " + item)]
    rows = [(i, text, lang, None, 0) for i, (lang, text) in enumerate(rows)]
    rows.append((None, clean[2][1] + " more", "aa", "s", 1))
    schema = "doc_id long, text string, lang string, source string, kept int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema == spark.read.parquet(f"{scratch}/documents.parquet").schema
        left.append({r.doc_id for r in docs.collect()})
    ids = {*range(len(rows) - 1), None}
    assert left[0] == ids - {24, 25, 26}
    assert left[1] == left[0] - {27, 1}
    assert left[3] == left[2] - {29}
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == left[3] >= set(range(2, 24)) | {0, 28}
