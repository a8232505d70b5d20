"""Ingestion sources: manifests, package descriptors and CSV files, read from tables or a file system."""
