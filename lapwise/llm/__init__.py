"""Operators for preparing text corpora: extraction, tokenizing, filtering, deduplication and packing."""
