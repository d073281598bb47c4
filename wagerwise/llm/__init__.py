"""Corpus operators for preparing language-model training data.

Tokenisation, deduplication, neighbour search, quality scoring, packing and
archive formats over tables of documents, pages and embeddings.  Nothing else
in the library depends on this subpackage.
"""
