"""Prepare a text corpus for training language models.

Each operator has its own module and transforms DataFrames into a DataFrame. ``jobs`` applies the
operators to the tables in an input folder. The rest of wavepool does not depend on this package.

Documents have a ``text`` column, plus an integer ``doc_id`` for operators that work across documents.
Embeddings likewise have ``embedding`` and ``vec_id`` columns.
"""
