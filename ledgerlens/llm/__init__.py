"""Preparation of language-model training data: filtering, deduplication, scoring, tokens."""
