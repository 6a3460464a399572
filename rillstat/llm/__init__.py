"""Operators that prepare text and embeddings for training language models.

Text operators read ``doc_id`` and ``text``; vector operators read ``vec_id`` and a vector column.
They either select those columns first or run as single expressions, so other input columns cannot
cause name collisions. Nothing else in the library depends on this package.
"""
