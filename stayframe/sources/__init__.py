"""Readers for extracts, and writers for datasets and persisted tables."""
