"""Readers: Parquet tables, CSV files and uploaded CSV lines."""
