"""Readers and writers: Parquet tables, CSV exports, delivered files and stored results."""
