"""Structured Streaming versions of landing, deduplication and the daily tables."""
