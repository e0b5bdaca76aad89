"""Readers: the Parquet tables, the chunk-file store, JSON files and the remote timing service."""
