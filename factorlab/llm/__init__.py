"""Operators for preparing text corpora: filtering, de-duplication, sampling, tokenising, scoring and search.

Every module holds one operator with a general interface and one query over the
``documents``, ``conversations`` or ``embeddings`` table that applies it.
"""
