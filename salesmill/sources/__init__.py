"""Readers and writers for feeds, delivered files, published outputs and stored tables."""
