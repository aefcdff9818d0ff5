"""Preparing text for language-model training: cleaning, deduplication, tokenization, packing and sharding."""
