"""Preparing text for language-model training: dedup, mixing, packing, scoring, search."""
