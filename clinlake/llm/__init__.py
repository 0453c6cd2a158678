"""Preparation of language-model training data: deduplication, quality, decontamination, formatting and mixing."""
