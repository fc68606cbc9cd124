"""Corpus preparation for language-model training: cleaning, dedup, scans, tokens, scoring and shards.

The modules read plain DataFrames and return DataFrames. Nothing else in the
library depends on this package.
"""
