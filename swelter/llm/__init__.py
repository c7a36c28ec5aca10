"""Training-text operators: quality, deduplication, decontamination, tokens, packing.

Each module holds one operator with a general DataFrame interface and the
named job that applies it to a folder's whole tables. Nothing else in the
library imports this package.
"""
