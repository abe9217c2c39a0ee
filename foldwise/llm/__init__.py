"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies
the operators to whole tables and derives compact, comparable results.
Nothing outside this package imports it.
"""
