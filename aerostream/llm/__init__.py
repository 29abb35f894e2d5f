"""Operators that prepare text, pages, conversations and embeddings for model training."""
