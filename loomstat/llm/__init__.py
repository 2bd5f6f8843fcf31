"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator on DataFrames plus thin entries that apply it to a folder of
Parquet tables. Work runs inside Spark tasks: column expressions where they can say it,
Arrow-batched numpy where they can't.
"""
