"""Preparation of language-model training data: filtering, de-duplication, packaging and tokenising.

Each module holds one operator taking and returning DataFrames; ``jobs`` applies
them to the tables of a folder.
"""
