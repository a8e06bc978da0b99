"""Readers for the raw feeds, and writers for landed files and published tables."""
