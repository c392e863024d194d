"""Readers for feeds and files, and writers for tables, catalog entries and intermediate results."""
