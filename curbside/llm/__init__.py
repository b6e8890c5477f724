"""Preparation of text corpora for training language models.

Every operator takes a table of documents and returns a table: exact and near
duplicates, repeated passages and lines, toxicity, language, leaked benchmark
items, secrets, language-model scores and packed token sequences.  There are
also operators on vectors (clusters) and on conversations (repair, chat format).
"""
