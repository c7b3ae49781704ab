"""Operators that prepare text corpora for training language models.

Each operator has its own module, and ``seqgrid.llm.jobs`` applies them to stored tables.
Nothing else in the library depends on this package.
"""
