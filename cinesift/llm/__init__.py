"""Operators for preparing text corpora and embeddings for language-model training."""
