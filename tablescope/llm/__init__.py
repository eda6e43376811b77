"""Preparing text corpora for language-model training, as Spark jobs.

Filtering, de-duplication, classification, extraction, mixing, packing and
search over tables of documents, pages, conversations and vectors. Each module
holds one operator with a general interface; ``queries`` applies them to the
standard tables of a data folder.
"""
