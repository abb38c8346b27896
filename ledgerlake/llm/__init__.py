"""Preparing text corpora for language-model training.

Each module holds one operation over a table of documents or vectors: quality
and toxicity filters, near-duplicate search, secret scans, language
identification, tokenisation, token files, sequence packing and document
fingerprints. Operators take DataFrames and column names; the ``*_job``
functions apply them to the tables of a folder.
"""
