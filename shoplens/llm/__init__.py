"""Operators that prepare text corpora for training language models.

Documents are DataFrames with ``doc_id`` and ``text``; other columns are never
read and pass through where an operator returns documents. A null text counts
as an empty one.
"""
