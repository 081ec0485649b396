"""Preparation of text and embedding corpora: filtering, deduplication, mixing, search and encoding."""
