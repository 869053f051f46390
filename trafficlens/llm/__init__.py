"""Preparing text corpora for training language models: cleaning, deduplicating, mixing and packing."""
