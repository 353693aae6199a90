"""Preparing text for training language models: sharding, deduplication, filtering, scoring and tokenizing."""
