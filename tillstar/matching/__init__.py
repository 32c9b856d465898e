"""Fuzzy customer matching: typo tolerance, account deduplication and learned record linkage."""
