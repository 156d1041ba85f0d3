"""Operators for preparing text corpora: scanning, deduplication, scoring, encoding and sharding."""
