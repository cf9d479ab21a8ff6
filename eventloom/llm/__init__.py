"""Corpus preparation for language-model training: filtering, de-duplication, mixing, packing, sharding, search."""
