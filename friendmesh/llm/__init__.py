"""Preparing text corpora for training language models: cleaning, matching, mixing and sharding."""
