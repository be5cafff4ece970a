"""Operators for preparing text corpora: classifiers, deduplication, search and tokenising."""
