"""Readers and writers: Parquet tables, CSV files and stored web pages."""
