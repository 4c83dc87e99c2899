"""Preparation of language-model training text: archives, cleaning, deduplication, mixing and packing."""
