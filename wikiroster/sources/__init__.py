"""Readers and writers: parquet tables, tab-separated files and wiki XML dumps."""
