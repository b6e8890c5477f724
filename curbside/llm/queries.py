"""Corpus jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.clustering import cluster_vectors
from curbside.llm.decontamination import benchmark_matches
from curbside.llm.exact_dedup import exact_duplicates
from curbside.llm.hidden_markov import score_texts
from curbside.llm.language import fit_language_model, identify_languages
from curbside.llm.line_dedup import repeated_lines
from curbside.llm.packing import pack_documents
from curbside.llm.repeats import remove_repeats
from curbside.llm.simhash_dedup import near_duplicates
from curbside.llm.toxicity import fit_toxicity_model, score_toxicity
from curbside.sources.tables import read_table


def word_tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_vocabulary_path() -> str:
    """The ranks of a byte-level BPE vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is held out from learning: the share ``part`` of ``parts`` by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all that are equal but for white space."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and group of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and similarity of each."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is passages of 200 bytes or more that stand elsewhere too."""
    rest = remove_repeats(read_table(spark, data_dir, "documents"))
    return rest.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def lines_to_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that an equal or similar line of the documents precedes."""
    return repeated_lines(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels").where(~held_out(3, 1)))
    return _with_held_out(score_toxicity(docs, model), 3, 1)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them, beside that of its single words."""
    docs = read_table(spark, data_dir, "documents")
    return _with_held_out(score_texts(docs, docs.where(~held_out(7, 2))), 7, 2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out(4, 2)).select("text", "lang"))
    return _with_held_out(identify_languages(docs, model), 4, 2)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every vector of 64 components, with a checksum of the centroid."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"), dimensions=64, clusters=40, rounds=5, scale=256, seed=2)
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def _with_held_out(scores: DataFrame, parts: int, part: int) -> DataFrame:
    first, *others = scores.columns
    return scores.select(first, F.coalesce(held_out(parts, part), F.lit(False)).alias("held_out"), *others)
