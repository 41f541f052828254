"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames plus the job that applies
it to the landed tables. Nothing else in the library depends on this package.
"""
