"""Preparing text corpora for training language models, at cluster scale.

Each module is one operation over a table of documents or embeddings:
finding near copies, scanning for licenses, encoding and storing token ids,
filtering by quality and toxicity, exact search, removing repeated passages
and packing documents into training sequences.  Nothing else in the library
imports this package.
"""
