"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame,
and the thin query that applies it to the ``documents``, ``pages``,
``labels`` and ``benchmark`` tables of a source folder.
"""
