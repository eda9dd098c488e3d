"""Operators that prepare text, conversations and embeddings for training language models.

The rest of the library does not depend on this package.
"""
