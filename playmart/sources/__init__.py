"""Readers for the raw feeds: parquet tables and delivered JSON files."""
