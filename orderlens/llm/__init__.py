"""Operators that prepare text, web pages and embeddings as training data, and the jobs that apply them."""
