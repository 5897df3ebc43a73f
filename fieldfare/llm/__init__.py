"""Preparation of language-model training data: filtering, de-duplication, tokenising and packing."""
