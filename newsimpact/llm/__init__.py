"""Preparing text corpora for training: cleaning, deduplication, safety scans and packing.

Each module holds one operator over DataFrames; ``jobs`` applies them to the stored tables.
Nothing outside this package depends on it.
"""
