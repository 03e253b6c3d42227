"""Embedding models and models trained on the corpus."""
