"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns Spark DataFrames, plus
a thin query over the ``documents`` or ``pages`` table of a corpus folder.
"""
