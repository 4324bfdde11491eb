"""Operators that prepare text for training language models: parsing, filtering, deduplication, scoring, packing."""
