"""Operators that prepare text and embeddings for training language models.

Each module holds one operator over DataFrames: near-duplicate removal for
texts and embeddings, quality selection, mixing to target weights, personal
data surrogates, packing, language-model scores, url rules, toxicity scores,
document fingerprints, prefix tries of conversations, spelling variants and
removal of repeated passages.  :mod:`clickpulse.llm.jobs` binds them to a folder
of input tables.
"""
