"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in the library depends on this package. ``jobs`` runs each operator on a directory of tables.
"""
