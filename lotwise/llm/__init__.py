"""Corpus preparation for language-model training: packing, search, counting, deduplication, filtering and mixing."""
