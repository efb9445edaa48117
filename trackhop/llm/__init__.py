"""Preparation of language-model training data: cleaning, deduplication, tokenization, archives."""
