"""Preparation of training text: duplicates, tokens, scores, filters, packing and vector search.

Each module holds one operator that works on any DataFrame with the columns
it names; ``queries`` applies them to the tables under a root folder.
"""
