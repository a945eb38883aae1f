"""Readers for payload landing folders, topic records and the Parquet archive."""
