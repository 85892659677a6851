"""Readers, writers, catalog tables and their physical layout."""
