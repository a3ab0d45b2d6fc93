"""Operators that prepare text, embeddings and pages as training data for language models."""
