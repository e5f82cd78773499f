"""Readers: parquet tables, landed feed text, topic records, the share table."""
