"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents, pages or vectors:
tokenising, packing, quality rules and scoring, near-duplicate search,
repeated passages, page text, personal data and compact token files.
Nothing else in the library imports this package.
"""
