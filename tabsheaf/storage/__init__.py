"""Parquet storage with atomic multi-table transactions."""
