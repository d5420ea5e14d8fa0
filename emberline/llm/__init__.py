"""Operators that turn a corpus of documents into training data for language models.

Each takes a table with ``doc_id`` and ``text``. Nothing else in the package depends on them.
"""
