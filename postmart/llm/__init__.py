"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; :mod:`postmart.llm.queries`
applies them to whole tables.
"""
