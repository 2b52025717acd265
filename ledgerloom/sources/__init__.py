"""Readers for landed tables and writers for reports, extracts and maintained tables."""
