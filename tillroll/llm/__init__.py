"""Preparing text for language-model training: filtering, deduplication, tokens, search."""
