"""Preparation of language-model training data: deduplication, extraction, filters, tokens and archives."""
