"""Operators that turn raw text into training data for language models.

They read documents from the ``doc_id`` (integer) and ``text`` columns and ignore all other columns,
regardless of name. Nothing else in the library depends on this subpackage.
"""
