"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames: token
files, byte-level BPE, sequence packing, sharding, web archives, quality
and URL rules, quality classification, language-model scoring, near-duplicate
joins, nearest-neighbour and word search, and a comparison of sources.  ``jobs`` applies them to whole tables.
"""
