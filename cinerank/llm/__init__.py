"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of documents or pages; ``queries`` applies
them to a folder of tables. Nothing outside this package imports it.
"""
