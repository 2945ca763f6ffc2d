"""Preparation of language-model training text: sharding, cleaning, deduplication, tokens."""
