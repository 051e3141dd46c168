"""Readers and writers for Parquet table directories, raw CSV exports and stored train/test splits."""
