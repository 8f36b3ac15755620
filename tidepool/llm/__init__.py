"""Operators that turn raw documents, pages and embeddings into training data for language models."""
