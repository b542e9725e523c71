"""Corpus preparation for language-model training: filters, near-duplicate groups, mixing, sharding and formatting."""
