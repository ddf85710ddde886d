"""Preparation of text corpora for training: cleaning, scoring, deduplication, sharding, packing."""
