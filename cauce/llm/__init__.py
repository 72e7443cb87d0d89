"""Preparing text corpora for language-model training: deduplication, decontamination, filtering, mixing, sharding."""
