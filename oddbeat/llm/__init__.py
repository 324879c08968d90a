"""Corpus preparation for language model training: filtering, counting, search and packing."""
