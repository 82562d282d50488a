"""Operators for preparing text corpora on Spark: filtering, deduplication, privacy, tokens, packing, search."""
