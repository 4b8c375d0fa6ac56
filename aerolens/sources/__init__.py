"""Readers for the feed: landed Parquet tables, JSON-lines files and raw feed text."""
