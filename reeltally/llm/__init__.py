"""Prepare text corpora for training language models: extract, filter, deduplicate and tokenize.

The operators take DataFrames and read only the columns they need, so extra columns are allowed.
``queries`` applies each operator to a directory of stored tables. Nothing else in the library
depends on this package.
"""
