"""Preparation of text corpora for language-model training: deduplication, filtering, packing,
web archives and token files. Nothing else in the library imports this package."""
