"""Readers and writers: Parquet table folders, header CSV, catalog tables."""
