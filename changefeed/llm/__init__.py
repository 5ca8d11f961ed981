"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a folder. Nothing outside this subpackage imports it.
"""
