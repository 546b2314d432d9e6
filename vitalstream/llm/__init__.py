"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; the functions that take
a folder read its ``documents``, ``embeddings``, ``pages``, ``labels`` or
``benchmark`` table.
"""
