"""Preparation of language-model training data: sharding, cleaning, scoring, search and packing.

Every module holds one operator with its own interface; ``jobs`` applies them
to the ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``
tables of a folder.
"""
