"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` (long) and ``text``. It may have additional columns of any
name. Nothing else in the library depends on this package.
"""
