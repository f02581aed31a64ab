"""Preparation of text corpora on Spark: scoring, language, copies, personal data, mixing, tokens, shards, search."""
