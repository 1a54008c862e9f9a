"""Preparation of language-model training text: deduplication, filtering, mixing, packing."""
