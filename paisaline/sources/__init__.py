"""Readers and writers of the landing formats and tables."""
