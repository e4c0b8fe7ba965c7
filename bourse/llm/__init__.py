"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames; ``bourse.llm.queries``
applies them to a folder of Parquet tables.  Nothing else in the library
imports this package.
"""
