"""Preparing text corpora for model training: filters, de-duplication, tokens, packing."""
