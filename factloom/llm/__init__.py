"""Preparing text for language-model training: filtering, deduplication, scoring and packing of documents.

Each module holds one operator over DataFrames and the job that applies it to
the tables of a data folder.
"""
