"""Preparing text documents for language-model training: filtering, deduplication, tokenization and packing."""
