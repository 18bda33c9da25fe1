"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operation on a table of documents (or of vectors, or of page
addresses): exact and near-duplicate removal, repeated passages, language and toxicity
scores, address filters, token files, byte-pair encoding, nearest neighbours and mixing.
"""
