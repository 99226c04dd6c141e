"""Operators for preparing text corpora and embeddings for language models.

Every module holds one operator over DataFrames. ``queries`` applies them to
the tables of a folder. Nothing else in the library imports this package.
"""
