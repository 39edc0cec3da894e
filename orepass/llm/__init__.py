"""Preparing text corpora for training: filtering, near-duplicates, scoring, formatting and packing."""
