"""Operators that prepare text and embedding tables for training language models.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies each
to a folder of tables. Nothing outside this package depends on it.
"""
