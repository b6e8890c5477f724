"""Prepare a document table for training: from raw texts to packed token sequences.

Each stage takes what its predecessor kept.  All but the last return the
columns of ``documents``, so stages can be left out or run on their own.
Documents are told apart by ``doc_id``; a row without one is never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.llm.decontamination import benchmark_matches
from curbside.llm.exact_dedup import exact_duplicates
from curbside.llm.language import UNKNOWN, fit_language_model, identify_languages
from curbside.llm.packing import pack_documents
from curbside.llm.queries import word_tokenizer_path
from curbside.llm.simhash_dedup import near_duplicates
from curbside.sources.tables import read_table
from curbside.workspace import run_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language, such as empty texts and bare numbers."""
    found = identify_languages(docs, fit_language_model(docs.select("text", "lang")))
    return _without(docs, found.where(found.lang_pred == UNKNOWN))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space."""
    return _without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents linked by SimHash fingerprints."""
    return _without(docs, near_duplicates(docs, shingle_words=3, max_distance=2).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, benchmark_matches(docs, read_table(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, cut into training sequences."""
    return pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored in the shared folder."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
