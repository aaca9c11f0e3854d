"""Readers and writers for CSV files, Parquet tables and stored results."""
