"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its method in the docstring; ``queries`` applies the
operators to whole tables with production parameters.  Nothing outside this package
imports it.
"""
